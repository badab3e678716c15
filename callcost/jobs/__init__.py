"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet`` datasets: ``webhook_files``,
``event_types``, ``spend_index``, ``spend_objects`` and ``spend_downloads``. Jobs that build
tables write them into fresh per-run databases under ``spark.checkpoint.dir``.
"""
