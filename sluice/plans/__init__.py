"""Jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs with side
effects (landing files, staging tables, ledger versions, topic messages)
write below the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.

Where a job's result can be stated in plain SQL, the module keeps that SQL
beside it as a ``*_SQL`` constant, written for DuckDB over views named after
the input tables; the tests compare the job with it.
"""
