"""Streaming jobs that raise, throttle or enrich alerts."""
