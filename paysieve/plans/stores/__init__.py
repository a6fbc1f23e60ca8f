"""Loading, maintaining, reading and auditing the history table and the search index."""
