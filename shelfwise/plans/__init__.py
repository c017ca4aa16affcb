"""Named queries. Each takes a SparkSession and the directory containing the tables, and returns a DataFrame.

A query module's ``*_sql`` counterpart provides reference implementations in DuckDB SQL, written for clarity
rather than scale. The tests validate the query results against them.
"""
