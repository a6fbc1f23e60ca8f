"""The main screening job and its outputs: history, search index and debug log."""
