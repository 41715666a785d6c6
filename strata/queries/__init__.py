"""Ready-made queries over the layer tables.

Each public query is a function ``(spark, tables_dir) -> DataFrame`` where
``tables_dir`` holds the input tables as ``<name>.parquet``.  Queries that
run a writing job put their tables in a fresh folder under the session's
checkpoint root and return what they read back.  Where the result can be
stated in plain SQL, a DuckDB statement of it sits beside the query as a
``*_SQL`` constant; the tests compare the two.
"""
