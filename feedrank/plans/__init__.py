"""Jobs: each public function takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""
