"""Spark jobs. Each takes a session and the directory of input tables, and returns its result.

Jobs that write tables also take ``output_dir``. If it is omitted, they use a new subdirectory of the shared
directory set by ``spark.checkpoint.dir``.
"""
