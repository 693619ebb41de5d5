"""Batch jobs.

A job takes ``(spark, data_dir)``, reads its input tables from ``data_dir`` and returns its result. Jobs
that write files also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
