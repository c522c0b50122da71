"""Ready-made jobs: each reads the tables it needs from a folder and returns one report DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``. Jobs whose report is a table others build on also write it
under the session's shared folder (``spark.checkpoint.dir``) and return the
written copy.
"""
