"""Predefined queries. Each takes a SparkSession and a folder containing the bank's tables.

Queries that write tables use scratch space, which lasts for the lifetime of the application. To
persist them permanently, pass a folder to the jobs in `fraudloom.plans` and `fraudloom.streaming`.
Apart from those tables and its result, a query retains no intermediate data.

Each module has a `_sql` counterpart with reference implementations in DuckDB SQL, written for
clarity rather than scale. The tests compare the two.
"""
