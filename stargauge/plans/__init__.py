"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules contain equivalent DuckDB SQL reference queries that the tests compare the jobs against.
"""
