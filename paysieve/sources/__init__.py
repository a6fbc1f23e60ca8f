"""Data sources and sinks: topics, tables, databases, search clusters and webhooks."""
