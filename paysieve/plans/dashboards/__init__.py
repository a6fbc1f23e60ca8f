"""Metrics for the overview, suspicious-payment and performance dashboards."""
