"""Jobs: each takes a SparkSession and the folder of source tables and returns a DataFrame.

The reference SQL constants beside some jobs restate the result in plain SQL over the same
tables (registered as views under their names); the tests run them in DuckDB and compare.
"""
