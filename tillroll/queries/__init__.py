"""Entry points for every report and job, each taking a SparkSession and a data directory.

Queries that write use a new directory under ``spark.checkpoint.dir``, then read back and
return the output. To choose the output directories, call :mod:`tillroll.jobs` directly.
"""
