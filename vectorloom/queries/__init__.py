"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries use the hashing encoder and a fixed run time for reproducible results, and write only to their own
new folder. Queries that can be expressed in SQL have an equivalent DuckDB statement defined alongside them.
"""
