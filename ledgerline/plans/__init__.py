"""Named jobs. Each takes ``(spark, data_dir)`` and returns its result DataFrame.

``data_dir`` is the folder holding one Parquet file per table. Jobs that change
tables write the new tables under a fresh run folder in the shared folder
named by ``spark.checkpoint.dir`` and return their per-request outcomes.
"""
