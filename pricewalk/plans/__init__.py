"""Predefined queries: each takes a SparkSession and a snapshot directory and returns a DataFrame.

They use the default config and the run date in :mod:`pricewalk.plans.defaults`. Jobs that modify
tables run in a sandbox, so the snapshot is never written to.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries, written independently
of the Spark plans. The tests check that both produce the same results.
"""
