"""Predefined queries over a directory of Parquet tables (see `sources.tables.SCHEMAS`).

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write files use a new
directory under `spark.checkpoint.dir`. If the result can be expressed in plain SQL, the function is
followed by a DuckDB reference query named `..._SQL`, and the tests check that the two agree.
"""
