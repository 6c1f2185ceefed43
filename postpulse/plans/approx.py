"""Approximate reports: distinct counts, quantiles and heavy hitters from sketches.

All of them aggregate with fixed-size partial states (HyperLogLog++,
Greenwald-Khanna quantile summaries, frequent-items and count-min sketches),
so memory per task does not grow with the data and skewed keys cost nothing
extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import mentions, post_day
from postpulse.operators import explode_tokens
from postpulse.operators.sketches import count_min_estimates, frequent_candidates
from postpulse.plans.posts import current_posts
from postpulse.sources.tables import tweets


def approx_distinct_authors_per_day_of(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact rows and a HyperLogLog++ estimate of distinct author ids.

    With ``rsd`` = 1% the estimate is within a few percent on large days;
    small cardinalities are counted almost exactly by the sparse encoding.
    """
    rows = posts.select(post_day("date").alias("date"), F.col("user.id").alias("user_id")).where(
        F.col("date").isNotNull() & F.col("user_id").isNotNull()
    )
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("user_id", rsd).alias("authors")
    )


def approx_distinct_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_authors_per_day_of(tweets(spark, data_dir))


def approx_distinct_handles_of(posts: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Exact mention occurrences and an estimate of distinct mentions (case kept)."""
    flat = explode_tokens(posts, mentions("content"), "m")
    return flat.agg(
        F.count(F.lit(1)).alias("mentions"), F.approx_count_distinct("m", rsd).alias("distinct_estimate")
    )


def approx_distinct_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_handles_of(tweets(spark, data_dir))


def approx_like_quantiles_by_day_of(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of current posts with likes: rows, and the median and 95th
    percentile of likes from ``percentile_approx`` (rank error 1/``accuracy``).

    The returned values are always values present in the day's data.
    """
    current = current_posts(posts.select("id", "date", "likeCount", "landed_at", "archive"))
    rows = current.select(post_day("date").alias("date"), "likeCount").where(
        F.col("date").isNotNull() & F.col("likeCount").isNotNull()
    )
    q = F.percentile_approx("likeCount", [0.5, 0.95], accuracy)
    return rows.groupBy("date").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "date", "posts", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")
    )


def approx_like_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_like_quantiles_by_day_of(tweets(spark, data_dir))


def approx_mention_counts_of(posts: DataFrame, support: float = 0.01, epsilon: float = 0.0005) -> DataFrame:
    """Heavy-hitter mentions with bounded over-estimates: ``(username, estimate)``.

    Candidates come from a frequent-items sketch; their counts from a
    count-min sketch, which never under-counts and over-counts by at most
    ``epsilon`` x (all mention occurrences) with high probability. A mention
    is returned when its estimate reaches ``support`` x (all occurrences), so
    every mention at least that frequent is returned and none far below it.
    """
    flat = explode_tokens(posts, mentions("content"), "username")
    total = flat.count()
    if total == 0:
        return flat.select("username", F.lit(0).cast("long").alias("estimate")).limit(0)
    candidates = frequent_candidates(flat, "username", k=int(2 / support) + 10)
    estimates = count_min_estimates(flat, "username", candidates, epsilon=epsilon)
    return estimates.where(F.col("estimate") >= support * total).select(
        "username", F.col("estimate").cast("long").alias("estimate")
    )


def approx_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_mention_counts_of(tweets(spark, data_dir))
