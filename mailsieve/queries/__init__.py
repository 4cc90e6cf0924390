"""Built-in queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write also accept an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a query holds the equivalent
DuckDB SQL; the tests compare the two results.
"""
