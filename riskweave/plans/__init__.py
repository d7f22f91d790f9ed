"""Batch jobs over a directory of loan tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also accept an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide DuckDB reference queries that the tests use to verify exact results.
"""
