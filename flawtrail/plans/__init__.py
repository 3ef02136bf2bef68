"""Named queries over a data directory, grouped by subject area.

Every function in a ``queries`` module takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame.
Queries that wrap a job run it in a scratch folder and return its output. The accompanying ``.sql`` files
compute the same results in DuckDB, independently of the Spark code.
"""
