"""Batch jobs.

Each job takes a SparkSession and the directory of input tables, and returns its main result as a
DataFrame. Jobs that also write results take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.

Each ``x_sql`` module holds DuckDB reference queries for the jobs in ``x``. They are not meant to
scale: the tests compare each job's output with that of its reference query.
"""
