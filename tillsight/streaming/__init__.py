"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a Spark session, an input directory and an output directory. It processes the files that
have arrived since its last run with that output directory, stops, and returns the table it maintains.

Late rows are never dropped, so the jobs do not use watermarks. Small aggregates live in Spark's
state store. State that grows with the input lives in stored tables, where each batch reads and
rewrites only the partitions that may contain its keys.
"""
