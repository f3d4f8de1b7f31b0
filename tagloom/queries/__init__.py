"""Entry points that run each job and report on a folder of input tables: `query(spark, data_dir)` returns a DataFrame.

Inputs are read-only. Queries that write tables use a new store under `spark.checkpoint.dir`. Arrays are returned as
comma-separated strings. Each module has a companion `<module>_sql` with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
