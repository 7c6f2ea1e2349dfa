"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write tables also take an ``output_dir``, which defaults to a new scratch directory.
Most modules have a companion ``_sql`` module with equivalent DuckDB SQL for the default settings.
The tests validate each query against its reference SQL.
"""
