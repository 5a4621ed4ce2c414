"""Output sinks: Parquet tables, a search index and the console."""
