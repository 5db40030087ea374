"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``. The functions here
only wire sources to operators; the operators hold the logic.
"""
