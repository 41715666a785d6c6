"""Structured Streaming jobs: landing ingest, bronze-batch merges and usage streams.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into partitions keyed by the micro-batch id (or into Spark's
exactly-once file sink), so a micro-batch replayed after a failure replaces
its own output instead of adding a copy.  ``run_available`` processes what is
there and stops, which suits scheduled runs; the same queries run
continuously with a processing-time trigger.
"""
