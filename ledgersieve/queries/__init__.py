"""Predefined queries over a directory of standard tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that runs an operator or job with the default
settings. Job output is written to a new directory under ``spark.checkpoint.dir``; call the job directly
to set the output path. Queries that can be expressed in plain SQL have an equivalent in ``sql/<query>.sql``.
"""
