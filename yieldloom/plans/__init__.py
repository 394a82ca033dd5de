"""Named queries. Each is called as ``query(spark, data_dir, output_dir=None)``.

``data_dir`` holds the input tables and is read-only. Jobs write to ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Queries given the same ``output_dir`` read the
output of earlier jobs and resume from that state.
"""
