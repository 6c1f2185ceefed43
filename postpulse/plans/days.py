"""Reports keyed by posting day or hour.

Every report here reads ``tweets`` with all rows counted (repeats and
re-scrapes included) and takes the day from ``date`` with
``postpulse.functions.post_day``; rows whose text names no instant are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import day_in_zone, post_day, post_instant, utc_day, utc_hour
from postpulse.functions.reference_sql import DATED_TWEETS, UTC_DAY, UTC_HOUR
from postpulse.operators import count_by, group_leaders, top_k
from postpulse.sources.tables import tweets


def parse_post_day_of(posts: DataFrame) -> DataFrame:
    """``(id, date, day)`` for every row: the UTC day its ``date`` text names, or null."""
    return posts.select("id", "date", post_day("date").alias("day"))


def parse_post_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_post_day_of(tweets(spark, data_dir))


def _authored_days(posts: DataFrame) -> DataFrame:
    """``(date, username)`` per row that has a day; a null user gives a null username."""
    days = posts.select(post_day("date").alias("date"), F.col("user.username").alias("username"))
    return days.where(F.col("date").isNotNull())


def daily_post_counts_of(posts: DataFrame) -> DataFrame:
    """Rows per UTC day: ``(date, posts)``."""
    days = posts.select(post_day("date").alias("date")).where(F.col("date").isNotNull())
    return count_by(days, ["date"], "posts")


def daily_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_post_counts_of(tweets(spark, data_dir))


def daily_author_counts_of(posts: DataFrame) -> DataFrame:
    """Rows per UTC day and author: ``(date, username, posts)``; null authors form one group."""
    return count_by(_authored_days(posts), ["date", "username"], "posts")


def daily_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_author_counts_of(tweets(spark, data_dir))


def daily_leaders_of(posts: DataFrame) -> DataFrame:
    """Per UTC day: ``(date, posts, username, user_posts)`` for the day's most active author.

    Two aggregations and no join: counts per (day, author), then one pass per
    day that sums them and picks the leader. A tie goes to the smallest
    username; a null author can lead but loses ties.
    """
    per_author = daily_author_counts_of(posts)
    leaders = group_leaders(per_author, "date", "username", "posts", total="day_posts", leader_n="user_posts")
    return leaders.select("date", F.col("day_posts").alias("posts"), "username", "user_posts")


def daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_leaders_of(tweets(spark, data_dir))


def busiest_days_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the most rows, each with its most active author: ``(date, username)``.

    Ordered by the day's total, descending; equal totals go by date.
    """
    leaders = daily_leaders_of(posts)
    return top_k(leaders, "posts", ["date"], k).select("date", "username")


def busiest_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return busiest_days_of(tweets(spark, data_dir), k)


def busiest_days_local_time_of(posts: DataFrame, zone: str = "Asia/Kolkata", k: int = 10) -> DataFrame:
    """The busiest-days report with days taken in ``zone``: ``(date, posts, username)``."""
    days = posts.select(
        day_in_zone(post_instant("date"), zone).alias("date"),
        F.col("user.username").alias("username"),
    ).where(F.col("date").isNotNull())
    per_author = count_by(days, ["date", "username"], "n")
    leaders = group_leaders(per_author, "date", "username", "n", total="posts")
    return top_k(leaders, "posts", ["date"], k).select("date", "posts", "username")


def busiest_days_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Kolkata", k: int = 10
) -> DataFrame:
    return busiest_days_local_time_of(tweets(spark, data_dir), zone, k)


def hourly_post_counts_of(posts: DataFrame) -> DataFrame:
    """Per UTC hour with rows: ``(hour, posts, authors)``; authors are distinct non-null usernames."""
    hours = posts.select(utc_hour(post_instant("date")).alias("hour"), F.col("user.username").alias("u"))
    return (
        hours.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("posts"), F.countDistinct("u").alias("authors"))
    )


def hourly_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_post_counts_of(tweets(spark, data_dir))


def language_share_by_day_of(posts: DataFrame) -> DataFrame:
    """Per (day, lang): ``posts`` and ``share`` of the day's rows; null lang is its own group.

    The share divides by a per-day total taken with a window over the
    already-aggregated (day, lang) rows, which are few per day.
    """
    days = posts.select(post_day("date").alias("date"), "lang").where(F.col("date").isNotNull())
    counts = count_by(days, ["date", "lang"], "posts")
    day_total = F.sum("posts").over(Window.partitionBy("date"))
    return counts.withColumn("share", F.col("posts") / day_total)


def language_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_share_by_day_of(tweets(spark, data_dir))


def client_share_by_day_of(posts: DataFrame) -> DataFrame:
    """Per (day, posting client): ``posts`` and distinct non-null author ids."""
    days = posts.select(
        post_day("date").alias("date"),
        F.col("sourceLabel").alias("source_label"),
        F.col("user.id").alias("user_id"),
    ).where(F.col("date").isNotNull())
    return days.groupBy("date", "source_label").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors")
    )


def client_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_share_by_day_of(tweets(spark, data_dir))


def late_arrivals_of(posts: DataFrame, late_hours: int = 48) -> DataFrame:
    """Per UTC landing day: rows landed, rows without a posting instant, rows
    landed ``late_hours`` or more after posting, and the largest delay in whole hours."""
    instant = post_instant("date")
    delay = F.unix_seconds(F.col("landed_at")) - F.unix_seconds(instant)
    rows = posts.select(
        utc_day("landed_at").alias("landing_day"),
        instant.isNull().alias("undated"),
        delay.alias("delay"),
    )
    return rows.groupBy("landing_day").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if("undated").alias("undated"),
        F.count_if(F.col("delay") >= late_hours * 3600).alias("late"),
        F.max(F.floor(F.col("delay") / 3600)).cast("long").alias("max_delay_hours"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_of(tweets(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views) for the reports above.

PARSE_POST_DAY_SQL = "WITH " + DATED_TWEETS + " SELECT id, date, day FROM dated"

DAILY_POST_COUNTS_SQL = (
    "WITH " + DATED_TWEETS + " SELECT day AS date, count(*) AS posts FROM dated WHERE day IS NOT NULL GROUP BY 1"
)

DAILY_AUTHOR_COUNTS_SQL = (
    "WITH " + DATED_TWEETS + ' SELECT day AS date, "user".username AS username, count(*) AS posts '
    "FROM dated WHERE day IS NOT NULL GROUP BY 1, 2"
)

_LEADERS = (
    "WITH " + DATED_TWEETS + ', c AS (SELECT day AS date, "user".username AS username, count(*) AS n '
    "FROM dated WHERE day IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY date) AS BIGINT) AS posts, "
    "row_number() OVER (PARTITION BY date ORDER BY n DESC, username ASC NULLS LAST) AS rk FROM c) "
)

DAILY_LEADERS_SQL = _LEADERS + "SELECT date, posts, username, n AS user_posts FROM r WHERE rk = 1"

BUSIEST_DAYS_SQL = (
    _LEADERS + "SELECT date, username FROM r WHERE rk = 1 ORDER BY posts DESC, date LIMIT 10"
)

BUSIEST_DAYS_LOCAL_TIME_SQL = (
    "WITH " + DATED_TWEETS + ", z AS (SELECT CAST(timezone('Asia/Kolkata', instant) AS DATE) AS date, "
    '"user".username AS username FROM dated WHERE instant IS NOT NULL), '
    "c AS (SELECT date, username, count(*) AS n FROM z GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY date) AS BIGINT) AS posts, "
    "row_number() OVER (PARTITION BY date ORDER BY n DESC, username ASC NULLS LAST) AS rk FROM c) "
    "SELECT date, posts, username FROM r WHERE rk = 1 ORDER BY posts DESC, date LIMIT 10"
)

HOURLY_POST_COUNTS_SQL = (
    "WITH " + DATED_TWEETS + " SELECT " + UTC_HOUR.format(col="instant") + " AS hour, count(*) AS posts, "
    'count(DISTINCT "user".username) AS authors FROM dated WHERE instant IS NOT NULL GROUP BY 1'
)

LANGUAGE_SHARE_BY_DAY_SQL = (
    "WITH " + DATED_TWEETS + ", c AS (SELECT day AS date, lang, count(*) AS posts FROM dated "
    "WHERE day IS NOT NULL GROUP BY 1, 2) "
    "SELECT date, lang, posts, posts / sum(posts) OVER (PARTITION BY date) AS share FROM c"
)

CLIENT_SHARE_BY_DAY_SQL = (
    "WITH " + DATED_TWEETS + ' SELECT day AS date, sourceLabel AS source_label, count(*) AS posts, '
    'count(DISTINCT "user".id) AS authors FROM dated WHERE day IS NOT NULL GROUP BY 1, 2'
)

LATE_ARRIVALS_SQL = (
    "WITH " + DATED_TWEETS + " SELECT " + UTC_DAY.format(col="landed_at") + " AS landing_day, "
    "count(*) AS landed, count(*) FILTER (WHERE instant IS NULL) AS undated, "
    "count(*) FILTER (WHERE landed_at >= instant + INTERVAL 48 HOUR) AS late, "
    "CAST(max(floor((epoch(landed_at) - epoch(instant)) / 3600)) AS BIGINT) AS max_delay_hours "
    "FROM dated GROUP BY 1"
)
