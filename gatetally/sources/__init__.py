"""Data sources: stored tables, topics, the schema registry and the load generator."""
