"""strata: layered (bronze, silver, gold) customer-account pipelines on Apache Spark.

The package is organised by what each part does:

* ``sources``   reading and writing tables: Parquet layer tables, versioned
  overwrites, idempotent batch partitions, JDBC databases and landing files.
* ``functions`` column expressions: data-quality rules, text normalisation,
  landing-line parsing.
* ``operators`` ``DataFrame -> DataFrame`` building blocks: cursors, latest row
  per key, distributed ranking, quarantine, upserts, gold summaries.
* ``plans``     the jobs that run the layers: bronze ingest, silver refresh,
  gold aggregate and the end-to-end pipeline.
* ``streaming`` Structured Streaming versions of ingest, merge and usage jobs.
* ``queries``   ready-made analytical queries over the layer tables, each a
  function of ``(spark, tables_dir)``.

Every operator returns a lazy DataFrame; only sinks and a few scalar lookups
(offsets, batch ids) run Spark actions.
"""

__version__ = "0.1.0"
