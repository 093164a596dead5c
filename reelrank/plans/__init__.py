"""Batch jobs.

Each job takes a Spark session and a ``source`` directory of tables and returns its result as a DataFrame.
Jobs that publish tables also take an ``output`` directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent reference queries in DuckDB SQL.
"""
