"""Predefined queries over a folder of input tables.

Each query takes a SparkSession and the folder path, and returns a DataFrame. Queries that write
tables or models use a new folder under `spark.checkpoint.dir`. Where a query can be expressed in
SQL, an adjacent constant holds the equivalent DuckDB query, and the tests compare the two results.
"""
