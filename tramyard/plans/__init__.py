"""Ready-to-run jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains named Parquet tables or is the root of a feed store. Jobs never modify it.
Most jobs that write take an `output` directory; if it is omitted, they write to a scratch directory
that exists for the lifetime of the application.

`sql/` contains DuckDB reference queries that define the expected output of many of the jobs. The
tests compare each of those jobs against its reference query.
"""
