"""Queries and jobs: each binds the stored tables to operators and takes ``(spark, data_dir)``."""
