"""Batch jobs that write tables.

Each job takes a SparkSession, an input directory and an output directory, and returns a DataFrame read from
its output. If no output directory is given, the job writes to a new one under ``spark.checkpoint.dir``.
"""
