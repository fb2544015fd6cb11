"""Structured Streaming jobs: CSV import, entry-form staging, live balances and statement.

Every job takes a streaming source DataFrame (for example
``spark.readStream.schema(...).parquet(landing_folder)``) and a checkpoint
location, so a restarted job resumes from its last committed batch: nothing is
lost and nothing is counted twice.
"""
