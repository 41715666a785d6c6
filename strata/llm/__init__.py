"""Operators that prepare training text for language models, each a Spark job over a table of documents.

Import the modules directly: ``language_id``, ``quality``, ``simhash_dedup``, ``repeats``,
``decontamination``, ``packing``, ``sharding``, ``neighbours``, ``lm_scoring``, ``html_text``.
Ready-made queries over a folder of tables are in ``strata.llm.queries``.
"""
