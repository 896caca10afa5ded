"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that run a job create a fresh store in the session's shared directory and never modify their inputs.
To use a persistent store or other dates and thresholds, call ``plans``, ``streaming`` or ``operators``
directly; these functions serve as examples.

Where a result can be expressed in SQL, the sibling ``<module>_sql`` module holds a DuckDB reference query, and the
tests compare the two.
"""
