"""The post tables as Spark reads them.

A *data folder* holds one Parquet dataset per table, named ``<table>.parquet``:
``tweets`` (post records as landed), ``raw_files`` (the landing drop as a
binary file listing) and ``landed_lines`` (the JSON Lines text written by
landing). Plans select only the columns they use, so Parquet column and nested
field pruning keep the scans narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEETS = "tweets"
RAW_FILES = "raw_files"
LANDED_LINES = "landed_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post records as landed: repeats and re-scrapes included, no unique key."""
    return read_table(spark, data_dir, TWEETS)


def raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing drop as ``(path, modificationTime, length, content)``."""
    return read_table(spark, data_dir, RAW_FILES)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON Lines text as ``(path, line_no, line)``."""
    return read_table(spark, data_dir, LANDED_LINES)
