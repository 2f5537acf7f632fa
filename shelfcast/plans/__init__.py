"""Named queries that run the operators and jobs against a directory of Parquet tables.

Every query takes a SparkSession and that directory and returns a DataFrame. Queries that publish
files write them to a new scratch directory. Queries that can be expressed in SQL have an equivalent
DuckDB statement, named after the query with the suffix ``_SQL``, and the tests compare the results.
"""
