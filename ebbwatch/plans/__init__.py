"""Batch jobs. Each takes a Spark session and a data directory and returns its main result.

Jobs that persist tables, reports or models write them to ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
