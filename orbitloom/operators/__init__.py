"""DataFrame transformations used by the ingest and processing pipelines."""
