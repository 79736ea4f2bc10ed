"""Predefined queries over a directory of house-sale tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to set the output path,
call the underlying job directly. Each module has a companion ``*_sql`` module with equivalent DuckDB
SQL, used to verify the results independently.
"""
