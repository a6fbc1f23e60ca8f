"""Batch jobs and reports.

Most consist of two functions: a DataFrame transformation, and an entry point taking
``(spark, data_dir)`` that runs it on an export of the tables (see ``sources.datasets``).
"""
