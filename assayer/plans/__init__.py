"""Named jobs: each reads the tables below a data folder and returns its result.

Every job takes ``(spark, data_dir)``; jobs that store a table write it below
the shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""
