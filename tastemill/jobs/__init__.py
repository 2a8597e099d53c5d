"""Batch jobs. Each takes a Spark session and a data directory and returns its result as a DataFrame.

Jobs that write tables also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent reference queries.
"""
