"""Named queries that run the library's jobs and analyses on the tables in a data directory.

Each query takes a SparkSession and a data directory and returns a DataFrame. Any writes go to a new
directory under `spark.checkpoint.dir`, so the input is never modified. In each topic package,
`queries` contains complete jobs and reports, and `steps` exposes their intermediate results.
A `.sql` file named after a query provides an independent reference implementation for DuckDB.
"""
