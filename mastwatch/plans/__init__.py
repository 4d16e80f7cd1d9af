"""Built-in plans: each takes a SparkSession and a data directory, runs one job and returns a DataFrame.

Plans that write data take an optional ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Streaming plans run until their input table is fully consumed; when rerun with
the same ``output``, they resume from its checkpoint.
"""
