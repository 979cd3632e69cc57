"""Predefined queries. Each takes `(spark, data_dir)`, reads input tables from `data_dir` and returns a DataFrame.

A query's `*_SQL` constant is its reference implementation in DuckDB SQL. The tests compare the two results.
"""
