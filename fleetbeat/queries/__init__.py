"""Predefined queries: each takes `(spark, data_dir)` and returns a DataFrame.

They apply the operators and jobs to the tables in `data_dir`, using the bus network's default
parameters. Queries that write output use a new directory under `spark.checkpoint.dir`; call the
job directly to choose the output path.
"""
