"""Fraud network analysis, model scoring and anomaly detection."""
