"""The layer jobs: bronze ingest, silver refresh, gold aggregate and the pipeline that chains them."""
