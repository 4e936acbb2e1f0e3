"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables defined in :mod:`linemill.sources.tables`. Queries write any
output to a new directory under ``spark.checkpoint.dir``. Most queries have a reference SQL
statement of the same name in ``sql/``, which the tests use to verify their results.
"""
