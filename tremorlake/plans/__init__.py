"""Named queries: functions of ``(spark, data_dir)`` that run an operator or job on the tables in a data directory.

Queries that write take a store's ``output`` directory. Rerunning with the same directory resumes from its state;
if it is omitted, a new directory under ``spark.checkpoint.dir`` is used. Each module has a matching ``*_sql`` module
with brute-force reference implementations in plain DuckDB SQL, and the tests compare their results.
"""
