"""Batch job definitions.

Each job takes a SparkSession and a case store directory, and returns its result or report as a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``NAME_sql`` module holds the DuckDB reference queries that the tests use to verify the results of module ``NAME``.
"""
