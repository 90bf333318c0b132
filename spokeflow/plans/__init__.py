"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the Parquet tables listed in ``sources.tables``. Queries never modify it: those
that run a job point it at fresh stores under ``spark.checkpoint.dir`` and return its output.
"""
