"""Predefined jobs that apply the operators to the tables defined in ``sources.tables``.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also
accept an ``output`` directory, which defaults to shared scratch space that lasts for the lifetime of the
application. Each package's ``sql`` module holds the DuckDB reference queries used by the tests.
"""
