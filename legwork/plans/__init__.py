"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries never modify their input directory. Those that run a job write to a new warehouse in the shared
scratch directory and read the result back. Where a query can be expressed in SQL, its reference
statement is stored under the query's name in the `sql` directory.
"""
