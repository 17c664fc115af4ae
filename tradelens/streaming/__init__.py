"""Structured Streaming versions of the batch jobs.

Every job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint folder and can be stopped and restarted without losing or
repeating rows.
"""
