"""Batch jobs and reports.

Every job is a function ``job(spark, source, ...)`` that returns its result as a DataFrame.
``source`` holds the input tables; see ``starmill.sources.inputs``. Jobs that write output also take
``warehouse``; without one they perform a dry run in a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module defines equivalent DuckDB reference queries for the tests.
"""
