"""Built-in queries over a directory of the lender's tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that run a job
write its output to scratch space and read it back. The companion ``*_sql`` modules provide
independent reference implementations in DuckDB SQL for the tests.
"""
