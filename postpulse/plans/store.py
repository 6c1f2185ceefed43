"""Stored post tables kept up to date: a deduplicated store merged by id, a
table partitioned by posting day, and running daily counts.

There is no transactional table format here, so every update rewrites whole
partitions with dynamic partition overwrite: only partitions present in the
new data are replaced, each by a complete new version. New partition contents
are computed and stored aside before anything is replaced, so a failure while
computing leaves the stored table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postpulse.functions import post_day
from postpulse.plans.posts import current_posts
from postpulse.session import Workspace, cut_lineage, scratch_path
from postpulse.sources.tables import tweets

#: Low bits of a post id that one partition of the store spans. Ids count
#: milliseconds above their lowest 22 bits, so 50 bits are about three days.
ID_RANGE_BITS = 50


def _overwrite_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace the partitions that ``df`` holds; each is written by one task, a large one by several."""
    (
        df.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# -- deduplicated store merged by id -----------------------------------------

def _with_range(df: DataFrame) -> DataFrame:
    return df.withColumn("id_range", F.shiftright("id", ID_RANGE_BITS))


def create_store(posts: DataFrame, path: str) -> None:
    """Write the current version of every post to ``path``, partitioned by ranges of the id."""
    current = _with_range(current_posts(posts)).hint("rebalance", "id_range")
    current.write.mode("overwrite").partitionBy("id_range").parquet(path)


def merge_into_store(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge a landed batch into the store at ``path`` by id, in place.

    New ids are inserted; a stored post is replaced when the batch holds a
    version landed later (latest ``landed_at``, then greatest ``archive``).
    Ids follow posting time, so a batch of recent posts reads and rewrites only
    the few ranges it touches. Its repeats collapse to one version, so no id
    appears twice and merging the same batch again changes nothing. Returns the
    stored table.
    """
    space = Workspace(spark, "merge")
    incoming = space.store(_with_range(current_posts(batch)))
    touched = [r[0] for r in incoming.select("id_range").distinct().collect()]  # at most one per three days of posts
    if touched:
        is_touched = F.col("id_range").isin([t for t in touched if t is not None])
        if None in touched:
            is_touched = is_touched | F.col("id_range").isNull()
        stored = spark.read.parquet(path).where(is_touched)
        merged = space.store(current_posts(stored.unionByName(incoming)))
        _overwrite_partitions(merged, path, "id_range")
        space.drop(merged)
    space.drop(incoming)
    return spark.read.parquet(path)


def upsert_tweet_store_of(store_path: str, batch: DataFrame) -> DataFrame:
    """The merged store as ``(id, likeCount, archive, landed_at)``."""
    spark = batch.sparkSession
    return merge_into_store(spark, store_path, batch).select("id", "likeCount", "archive", "landed_at")


# -- posts partitioned by day -------------------------------------------------

def write_tweets_by_day_of(posts: DataFrame, path: str) -> DataFrame:
    """Write the current posts partitioned by UTC posting day and report rows per written partition.

    Posts without a day go to the partition of a null day. Rewriting replaces
    only the days present in the new data. Returns ``(day, rows)`` read back
    from the written table.
    """
    spark = posts.sparkSession
    space = Workspace(spark, "posts-by-day")
    current = space.store(current_posts(posts).withColumn("day", post_day("date")))
    _overwrite_partitions(current, path, "day")
    written = space.store(current.select("day").distinct())
    space.drop(current)
    counts = spark.read.parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(written, counts["day"].eqNullSafe(written["day"]), "left_semi")


def write_tweets_by_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return write_tweets_by_day_of(tweets(spark, data_dir), path or scratch_path(spark, "tweets_by_day"))


# -- running daily counts -----------------------------------------------------

def daily_counts_by_batch(posts: DataFrame) -> DataFrame:
    """Posts per UTC day of every landed archive, as ``(batch, date, posts)``.

    ``batch`` is the archive's earliest landing time and its name; batches sort in landing order.
    """
    per_day = posts.groupBy("archive", post_day("date").alias("date")).agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("posts")
    )
    first = per_day.groupBy(F.col("archive").alias("name")).agg(F.min("landed_at").alias("first_landed"))
    named = per_day.where(F.col("date").isNotNull()).join(first, F.col("archive").eqNullSafe(F.col("name")))
    return named.select(F.struct("first_landed", "archive").alias("batch"), "date", "posts")


def apply_daily_counts(spark: SparkSession, path: str, batches: DataFrame) -> DataFrame:
    """Add batches of ``(batch, date, posts)`` to the running daily post counts stored at ``path``.

    Batches must be applied in order; one call takes one or several. Every day
    stores its count and the last batch counted in it, and skips batches up to
    that one. Applying a batch again after a restart therefore counts nothing
    twice, even if the stop came between two days. Only the days that
    the batches touch are read and rewritten. Returns ``(date, posts)``.
    """
    touched = [r[0] for r in batches.select("date").distinct().collect()]
    stored = _read_or_none(spark, path)
    if stored is None:
        stored = batches.select("posts", F.col("batch").alias("last"), "date").limit(0)
    if touched:
        old = stored.where(F.col("date").isin(touched)).select("posts", "last", "date")
        fresh = batches.join(old.select("date", "last"), "date", "left").where("last IS NULL OR batch > last")
        added = fresh.select("posts", F.col("batch").alias("last"), "date")
        updated = old.unionByName(added).groupBy("date").agg(F.sum("posts").alias("posts"), F.max("last").alias("last"))
        _overwrite_partitions(cut_lineage(updated.select("posts", "last", "date")), path, "date")
        stored = spark.read.parquet(path)
    return stored.select("date", "posts")
