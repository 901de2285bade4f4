"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

A plan runs an operator or job on the stored tables with its default settings. Job output is
written to a new directory under `spark.checkpoint.dir`; the data directory is never modified.
"""
