"""Runnable jobs: each reads the tables it needs from a folder and returns a DataFrame.

Functions take ``(spark, folder, ...)`` where ``folder`` holds the Parquet
tables (``trend_log.parquet``, ``trend_lines.parquet``, ``img_train.parquet``,
``img_test.parquet``, ``scored_lines.parquet``); further parameters have
the defaults of the original programs.
"""
