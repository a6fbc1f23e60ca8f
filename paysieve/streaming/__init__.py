"""Structured Streaming jobs.

Each job is a ``StreamJob`` that stores its checkpoint and tables in one folder. A companion
function taking ``(spark, data_dir)`` replays a stored table through the job and returns the result.
"""
