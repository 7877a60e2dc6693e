"""Predefined queries, each a function that takes ``(spark, data_root)`` and returns a DataFrame.

A query reads the raw tables under ``data_root`` and runs any jobs it depends on in scratch space.
Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module; the tests compare the results.
"""
