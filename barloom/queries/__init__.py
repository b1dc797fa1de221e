"""Named queries: functions taking ``(spark, data_dir)`` that run a job or report over a directory of input tables.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it. To
choose the output location, call the jobs in :mod:`barloom.plans` and :mod:`barloom.streaming` directly.
"""
