"""Predefined queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each composes sources, operators and jobs with the default parameters. Queries that write output use a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB SQL equivalents of the exact
(non-approximate) queries, and the tests check that both implementations agree.
"""
