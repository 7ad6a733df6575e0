"""Pipelines that load, store and maintain tables: ingestion, the versioned
table layout, incremental maintenance and the hourly batch job."""
