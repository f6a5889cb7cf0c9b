"""Named queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write output also accept a ``folder``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
