"""Predefined jobs that run on a retail extract.

An *extract* is a directory with one ``<name>.parquet`` per input; :mod:`loadbay.queries.extract` lists them.
Every job takes ``(spark, extract)`` and returns a DataFrame. Any output is written to a new directory under
``spark.checkpoint.dir``, and the result is read back from there. Each job's ``*_SQL`` constant
defines the expected result in DuckDB SQL, and the tests compare the two.
"""
