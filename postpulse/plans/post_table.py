"""A typed post table straight from the archives, with the fields that the caller names.

A field is a column with a type and the place of its value in the record. A
value of another JSON type gives null and leaves the other fields as they are,
so one changed field at the source never loses a record. Lines that are no JSON
object are kept in a quarantine table with the place they came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from postpulse.session import Workspace, scratch_path
from postpulse.sources.archives import expand_archives, is_archive
from postpulse.sources.landed import typed_field, with_records
from postpulse.sources.results import read_result, write_result
from postpulse.sources.tables import raw_files

#: Column name: (type, path in the record). Types: STRING, BIGINT, DOUBLE, BOOLEAN and arrays of them.
POST_FIELDS = {
    "id": ("BIGINT", "id"),
    "date": ("STRING", "date"),
    "content": ("STRING", "content"),
    "userId": ("BIGINT", "user.id"),
    "username": ("STRING", "user.username"),
    "followersCount": ("BIGINT", "user.followersCount"),
    "likeCount": ("BIGINT", "likeCount"),
    "retweetCount": ("BIGINT", "retweetCount"),
    "replyCount": ("BIGINT", "replyCount"),
    "quoteCount": ("BIGINT", "quoteCount"),
    "conversationId": ("BIGINT", "conversationId"),
    "inReplyToTweetId": ("BIGINT", "inReplyToTweetId"),
    "lang": ("STRING", "lang"),
    "hashtags": ("ARRAY<STRING>", "hashtags"),
    "longitude": ("DOUBLE", "coordinates.longitude"),
    "latitude": ("DOUBLE", "coordinates.latitude"),
}
_ORIGIN = ["archive", "member", "line_no"]


def typed_fields(record: Column, fields: dict[str, tuple[str, str]]) -> list[Column]:
    """The named fields of a record that was parsed into a ``VARIANT``. Names match in exact case."""
    return [typed_field(record, path, DataType.fromDDL(kind)).alias(name) for name, (kind, path) in fields.items()]


def store_post_table(
    files: DataFrame, table_dir: str, quarantine_dir: str, fields: dict[str, tuple[str, str]] = POST_FIELDS
) -> DataFrame:
    """Read the archives among ``files`` (``path``, ``content``) into the post table at ``table_dir``.

    All archives are read before a table is replaced: one that cannot be read
    fails the run and leaves both tables as they were. Returns the stored table:
    ``archive``, ``member``, ``line_no`` and the fields.
    """
    space = Workspace(files.sparkSession, "post-table")
    lines = space.store(expand_archives(files.where(is_archive("path"))))
    judged = with_records(lines, "line")
    write_result(judged.where("record IS NOT NULL").select(*_ORIGIN, *typed_fields(F.col("record"), fields)), table_dir)
    write_result(judged.where("record IS NULL").select(*_ORIGIN, "line"), quarantine_dir)
    space.drop(lines)
    return read_result(files.sparkSession, table_dir)


def archives_to_post_table(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """The post table of the archives in the ``raw_files`` drop listing."""
    table = table_dir or scratch_path(spark, "posts")
    return store_post_table(raw_files(spark, data_dir), table, quarantine_dir or scratch_path(spark, "quarantine"))
