"""Batch jobs: each takes ``(spark, data_dir)``, reads the tables it needs and returns its result.

Jobs that write tables put them in subdirectories of ``output_dir``. If it is not set, they use a
temporary directory that exists for the lifetime of the Spark application.
"""
