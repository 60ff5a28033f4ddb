"""Batch jobs and reports, organized by pipeline stage.

Each module provides DataFrame transformations and job entry points that take `(spark, data_dir)`
and read their input tables from that directory. Jobs that write data also take `out`, the output
directory, which defaults to a new directory under `spark.checkpoint.dir`.
Constants ending in `_SQL` are DuckDB reference queries that the tests compare job results against.
"""
