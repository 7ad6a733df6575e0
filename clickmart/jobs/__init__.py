"""Batch jobs over a folder of delivered tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table per
name (``raw_browser_events.parquet`` and so on).  Each returns a DataFrame;
jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""
