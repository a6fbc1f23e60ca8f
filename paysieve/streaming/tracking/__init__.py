"""Streaming jobs that maintain running aggregates and cases."""
