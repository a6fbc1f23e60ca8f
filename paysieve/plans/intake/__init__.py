"""Validation and parsing of incoming messages and records."""
