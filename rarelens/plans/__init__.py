"""Predefined jobs that run on the tables in a data directory with the default settings.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also publish results take ``output``, the
destination directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with reference DuckDB queries for the jobs that can be expressed in SQL.
The tests validate job output against those queries.
"""
