"""One function per report or job.

Each public job takes ``(spark, data_dir)`` (plus its own options), where
``data_dir`` holds the post tables as ``<table>.parquet``, and returns a lazy
DataFrame. The ``*_of`` functions beside them take DataFrames instead, for
callers that already hold the posts (a stream, a landed folder, a test).
"""
