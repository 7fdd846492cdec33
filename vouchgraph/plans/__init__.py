"""Predefined queries. Each takes a SparkSession and a dataset folder and returns a DataFrame.

The dataset is never modified. Jobs that write tables run in a scratch folder, and the query reads
their output back. Companion ``*_sql`` modules define the same results in DuckDB SQL.
"""
