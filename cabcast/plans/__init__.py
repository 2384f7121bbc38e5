"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under the session's
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the corresponding
job module, and the tests compare their results with the job output.
"""
