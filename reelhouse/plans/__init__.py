"""Whole jobs: each reads the tables under a folder and returns a DataFrame.

Every job has the signature ``(spark, root) -> DataFrame``.  Jobs that publish a
table (the clean catalog, quarantines, exports, merged catalogs, histories,
models) write it below the session's ``spark.checkpoint.dir`` and return the
table read back.  Where a job's result can be stated in SQL, the module holds
that SQL as a constant (DuckDB dialect, over views named like the tables) so
tests can check the Spark plan against an independent engine.
"""
