"""Runnable jobs: each takes ``(spark, data_dir)``, reads the shop tables from ``data_dir`` and returns a DataFrame."""
