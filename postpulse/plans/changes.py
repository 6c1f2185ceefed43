"""Edits and deletions of stored posts, and report counts that follow them.

The store holds the current posts in one table per range of ids (about three
days of posting) and the counts behind the three reports in another. A batch of changes
rewrites only the ranges it touches. It takes the old counts of the changed posts off
the stored ones and adds their new counts, and no other post is counted again. All
touched tables are replaced at the same moment, so counts and posts always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.reference_sql import CURRENT_TWEETS, EMOJI, INSTANT, MENTION, UTC_DAY
from postpulse.plans.daily_run import partial_counts
from postpulse.plans.posts import current_posts
from postpulse.plans.store import ID_RANGE_BITS
from postpulse.session import Workspace, delete_folder, scratch_path
from postpulse.sources.results import read_result, stored_tables, write_results
from postpulse.sources.tables import read_table, tweets

_POSTS, _COUNTS = "posts_", "report_counts"


def _id_range(post_id: str = "id"):
    return F.shiftright(post_id, ID_RANGE_BITS).cast("string")


def store_posts(posts: DataFrame, home: str) -> None:
    """Store the current version of every post, and the report counts of all of them, under ``home``."""
    spark = posts.sparkSession
    aside = scratch_path(spark, "posts-by-range")
    current = current_posts(posts).withColumn("edited_by", F.lit(None).cast("bigint")).withColumn("id_range", _id_range())
    current.hint("rebalance", "id_range").write.partitionBy("id_range").parquet(aside)
    stored = spark.read.schema(current.schema).parquet(aside)
    ranges = [r[0] for r in stored.select("id_range").distinct().collect()]  # one per three days of posts
    tables = {f"{home}/{_POSTS}{r}": stored.where(F.col("id_range").eqNullSafe(F.lit(r))).drop("id_range") for r in ranges}
    write_results({**tables, f"{home}/{_COUNTS}": partial_counts(stored)})
    delete_folder(spark, aside)


def net_changes(changes: DataFrame) -> DataFrame:
    """What a batch of changes does to each post: ``(id, deleted, last_edit, new_content)``.

    A deletion holds whatever else happens to the post. Of several edits the one with the greatest
    ``change_id`` counts, in whatever order they arrive. Other kinds of changes do nothing.
    """
    edit = F.when(F.col("kind") == "edit", F.col("change_id"))
    return changes.where(F.col("kind").isin("edit", "delete")).groupBy(F.col("post_id").alias("id")).agg(
        F.bool_or(F.col("kind") == "delete").alias("deleted"),
        F.max(edit).alias("last_edit"),
        F.max_by("content", edit).alias("new_content"),
    )


def _changed(posts: DataFrame, net: DataFrame) -> DataFrame:
    """The posts after the changes; deleted ones are gone."""
    newer = F.col("last_edit") > F.coalesce("edited_by", F.lit(-1 << 63))
    left = posts.join(net, "id", "left").where(~F.coalesce("deleted", F.lit(False)))
    values = {"content": F.when(newer, F.col("new_content")).otherwise(F.col("content")),
              "edited_by": F.when(newer, F.col("last_edit")).otherwise(F.col("edited_by"))}
    return left.select(*(values.get(name, F.col(name)).alias(name) for name in posts.columns))


def apply_changes(changes: DataFrame, home: str) -> None:
    """Bring the posts and counts under ``home`` up to date with ``(change_id, post_id, kind, content)``.

    Changes may come in any number of batches and more than once. Changes to posts that aren't stored do nothing.
    No text of a deleted post stays in the store, also not in earlier versions of its tables.
    """
    spark = changes.sparkSession
    space = Workspace(spark, "post-changes")
    net = space.store(net_changes(changes).withColumn("id_range", _id_range()))
    known = [name.removeprefix(_POSTS) for name in stored_tables(spark, home) if name.startswith(_POSTS)]
    touched = [r[0] for r in net.select("id_range").where(F.col("id_range").isin(known)).distinct().collect()]
    counts = read_result(spark, f"{home}/{_COUNTS}")
    tables = {}
    for id_range in touched:
        path = f"{home}/{_POSTS}{id_range}"
        posts, due = read_result(spark, path), net.where(F.col("id_range") == id_range).drop("id_range")
        tables[path] = _changed(posts, due)
        before = posts.join(due, "id", "left_semi")
        counts = counts.unionByName(partial_counts(before).withColumn("n", -F.col("n")))
        counts = counts.unionByName(partial_counts(_changed(before, due)))
    if touched:
        summed = counts.groupBy("report", "item", "username").agg(F.sum("n").alias("n")).where("n <> 0")
        write_results({**tables, f"{home}/{_COUNTS}": summed}, keep_previous=False)
    space.drop(net)


def stored_posts(spark: SparkSession, home: str) -> DataFrame:
    """All posts in the store, with ``edited_by``: the last edit that each one took."""
    parts = [read_result(spark, f"{home}/{name}") for name in stored_tables(spark, home) if name.startswith(_POSTS)]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def report_counts(spark: SparkSession, home: str) -> DataFrame:
    """The counts behind the reports, not cut to ten: ``(report, item, username, count)``."""
    return read_result(spark, f"{home}/{_COUNTS}").select("report", "item", "username", F.col("n").alias("count"))


def apply_post_changes(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Store the posts of ``tweets``, apply ``post_changes`` and return the counts that result."""
    home = home or scratch_path(spark, "changed-posts")
    store_posts(tweets(spark, data_dir), home)
    apply_changes(read_table(spark, data_dir, "post_changes"), home)
    return report_counts(spark, home)


# -- reference SQL: a full recount of the posts that remain ---------------------

APPLY_POST_CHANGES_SQL = (
    "WITH " + CURRENT_TWEETS + ", c AS (SELECT post_id, bool_or(kind = 'delete') AS gone, "
    "max(change_id) FILTER (kind = 'edit') AS last FROM post_changes GROUP BY 1), "
    "e AS (SELECT DISTINCT change_id, content FROM post_changes WHERE kind = 'edit'), "
    'p AS (SELECT cur."user".username AS username, ' + UTC_DAY.format(col=INSTANT.format(col="cur.date")) + " AS day, "
    "CASE WHEN c.last IS NULL THEN cur.content ELSE e.content END AS content FROM cur LEFT JOIN c ON cur.id = c.post_id "
    "LEFT JOIN e ON c.last = e.change_id WHERE c.gone IS NOT TRUE), "
    "t AS (SELECT 'top_emojis' AS report, unnest(regexp_extract_all(content, " + EMOJI + ")) AS item FROM p "
    "UNION ALL SELECT 'top_mentions', unnest(regexp_extract_all(content, " + MENTION + ")) FROM p) "
    "SELECT 'busiest_days' AS report, CAST(day AS VARCHAR) AS item, username, count(*) AS count FROM p "
    "WHERE day IS NOT NULL GROUP BY ALL UNION ALL SELECT report, item, NULL, count(*) FROM t GROUP BY ALL"
)
