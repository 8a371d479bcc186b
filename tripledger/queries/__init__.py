"""Entry points that run each job or report on a data folder: ``query(spark, data_dir) -> DataFrame``.

A data folder contains ``<name>.parquet`` for each stored table and feed, and is treated as read-only.
Queries that need no feed also accept a warehouse path. A query that modifies tables writes to its own
new warehouse under ``spark.checkpoint.dir``, which makes it a full dry run of the job, and returns a
report of the results.
"""
