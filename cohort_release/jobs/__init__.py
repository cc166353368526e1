"""Predefined jobs for the care platform's tables.

Each job is a function ``job(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write output accept
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Each ``<topic>_sql`` module
holds the DuckDB reference queries that the tests compare with the results of ``<topic>``.
"""
