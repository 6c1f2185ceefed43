"""Deletion requests: take accounts out of the stored posts.

An account's own posts go, under every handle it used, and its handles are
blanked in the posts of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import mentions
from postpulse.session import Workspace
from postpulse.sources.results import read_result, write_result

#: What stands in a text where an erased account was mentioned.
ERASED_MENTION = "@deleted"


def _accounts_in(posts: DataFrame) -> DataFrame:
    """``(id, username)`` of every author and listed mention."""
    authors = posts.select("user.id", "user.username")
    return authors.unionByName(posts.select(F.explode("mentionedUsers").alias("m")).select("m.id", "m.username"))


def without_accounts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``posts`` without the accounts whose ``id`` is in ``accounts``; other columns stay as they are.

    An erased handle is any username that stands beside such an id; case does
    not matter. Posts by an erased id or handle are dropped. In the others,
    mentions of erased handles become ``@deleted`` and erased accounts leave
    ``mentionedUsers``. Both lists are joined, not broadcast: they may be long.
    """
    space = Workspace(posts.sparkSession, "erasure")
    erased = accounts.select("id").where("id IS NOT NULL").distinct()
    handles = _accounts_in(posts).join(erased, "id", "left_semi").where("username IS NOT NULL")
    handles = space.store(handles.select(F.lower("username").alias("handle")).distinct())
    rows = space.store(posts.withColumn("_row", F.monotonically_increasing_id()))

    texts = F.transform(mentions("content"), lambda m: F.substring(m, 2, 1 << 30))
    listed = F.col("mentionedUsers.username")
    nothing = F.array().cast("array<string>")
    names = F.array_distinct(F.concat(F.coalesce(texts, nothing), F.coalesce(listed, nothing), F.array("user.username")))
    named = rows.select("_row", F.explode(names).alias("name")).withColumn("handle", F.lower("name"))
    bad_names = named.join(handles, "handle", "left_semi").groupBy("_row").agg(F.collect_set("name").alias("_names"))
    ids = F.array_distinct(F.concat(F.coalesce(F.col("mentionedUsers.id"), F.array().cast("array<bigint>")), F.array("user.id")))
    bad_ids = rows.select("_row", F.explode(ids).alias("id")).join(erased, "id", "left_semi")
    bad_ids = bad_ids.groupBy("_row").agg(F.collect_set("id").alias("_ids"))

    marked = rows.join(bad_names, "_row", "left").join(bad_ids, "_row", "left")

    def is_erased(account):
        by_id = F.array_contains("_ids", account["id"])
        return F.coalesce(by_id, F.lit(False)) | F.coalesce(F.array_contains("_names", account["username"]), F.lit(False))

    # A mention holds letters, numbers and '_' only, so such names need no quoting in a pattern.
    mentioned = F.filter("_names", lambda name: name.rlike(r"^[\p{L}\p{N}_]+$"))
    pattern = F.concat(F.lit("@("), F.array_join(mentioned, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    blanked = F.when(F.size(mentioned) > 0, F.regexp_replace("content", pattern, F.lit(ERASED_MENTION)))
    blanked = blanked.otherwise(F.col("content"))
    kept = marked.where(~is_erased(F.col("user"))).withColumns(
        {"content": blanked, "mentionedUsers": F.filter("mentionedUsers", lambda m: ~is_erased(m))}
    )
    cleaned = space.store(kept.select(*posts.columns))
    space.drop(handles, rows)
    return cleaned


def erase_accounts(spark: SparkSession, table_dir: str, accounts: DataFrame) -> DataFrame:
    """Replace the post table that ``write_result`` stored at ``table_dir`` with one without ``accounts``, and return it.

    A failure leaves the old table. Afterwards its files are emptied and the working copies deleted, so no
    older version of the erased posts stays. Repeating it changes nothing.
    """
    write_result(without_accounts(read_result(spark, table_dir), accounts), table_dir, keep_previous=False)
    return read_result(spark, table_dir)
