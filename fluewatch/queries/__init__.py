"""Query entry points: functions that take a Spark session and a directory of input tables and return a result.

Queries that persist tables take an `output_dir`, which defaults to a new directory under the
session's `spark.checkpoint.dir`. Default dates match the sample tables and are meant to be
overridden. Queries that can be expressed in SQL have an equivalent of the same name in `sql/`.
"""
