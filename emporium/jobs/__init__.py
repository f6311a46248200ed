"""Runnable jobs: each takes ``(spark, source_dir)``, reads the raw feeds there, returns a DataFrame."""
