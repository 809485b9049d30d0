"""Named jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder that holds one Parquet file (or folder) per input
table, named ``<table>.parquet``.
"""
