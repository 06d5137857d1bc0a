"""Batch jobs and reports.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also accept an `output_dir`; if it is
omitted, they do a trial run that writes to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules contain reference implementations in plain DuckDB SQL, which the tests compare with the Spark jobs.
"""
