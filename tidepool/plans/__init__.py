"""Named jobs over a folder of landed tables.

Each job takes ``(spark, base_dir)``: ``base_dir`` is a folder holding one
Parquet table per name (``message_log.parquet``, ``cdc_feed.parquet``, ...).
Jobs return lazy DataFrames; callers decide where to write them.
"""
