"""End-to-end jobs over a data directory. Each is a function that takes ``(spark, data_dir)`` and returns its result.

A plan wires sources, operators and sinks together and runs any streaming query until all available
data is processed. Plans that write take a ``work_dir`` for their tables and checkpoints. Reusing a
``work_dir`` resumes the job; if it is omitted, a new directory is created under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL queries used by the tests.
"""
