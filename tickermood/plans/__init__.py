"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that writes tables or runs a stream uses a new directory under ``spark.checkpoint.dir`` and
returns the data it wrote. The CLI runs the same jobs against persistent destinations.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL that the tests use as a reference.
"""
