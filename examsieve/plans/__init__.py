"""Job entry points. Each takes ``(spark, data_dir)``, reads input tables and returns a DataFrame.

Jobs that also write reports or tables accept an ``output_dir``. If it is omitted, they write to a
new directory under ``spark.checkpoint.dir`` and log the path. The ``sql`` directory contains plain
SQL reference implementations of most jobs, which the tests compare against.
"""
