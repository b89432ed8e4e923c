"""Runnable jobs: each takes (spark, table_dir) and returns the job's result DataFrame."""
