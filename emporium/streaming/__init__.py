"""Structured Streaming ingestion of the raw feeds.

Sources are folders of Parquet files that arrive over time; each job keeps a
checkpoint, so a stopped job restarts where it left off without losing or
repeating rows.
"""
