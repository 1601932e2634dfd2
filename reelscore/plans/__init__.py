"""Batch jobs.

Each job takes a SparkSession and a data directory and returns its result. Jobs that write output also accept
`output_dir`, which defaults to a new directory under spark.checkpoint.dir. Jobs that use a model also accept
`model_dir`, the path of a model saved by a training job; by default they use the model tables in the data directory.

The `*_sql` modules provide independent reference implementations in plain DuckDB SQL for the tests.
"""
