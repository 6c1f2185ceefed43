"""Author activity: profiles, handle history, streaks, sessions, rolling actives.

An author is ``user.id`` unless a report says otherwise, so a renamed account
stays one author. Window functions here never run over an author's raw rows:
they run over (author, day) pairs, bounded by the number of days, or over
(author, hour) slices, so the automated account that writes a tenth of all
rows cannot pile up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import post_day, post_instant, utc_hour
from postpulse.functions.reference_sql import CURRENT_TWEETS, DATED_TWEETS, INSTANT
from postpulse.operators import top_k
from postpulse.plans.posts import current_posts
from postpulse.sources.tables import tweets


def latest_author_profiles_of(posts: DataFrame) -> DataFrame:
    """Per author id, the newest profile snapshot and the author's row count.

    Newest = latest ``landed_at``, then latest posting instant (rows without
    one come last). ``max_by`` keeps one candidate per task and author.
    """
    rows = posts.where(F.col("user").isNotNull() & F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.struct(
            F.col("user.username").alias("username"),
            F.col("user.displayname").alias("displayname"),
            F.col("user.followersCount").alias("followers_count"),
            F.col("user.location").alias("location"),
            F.col("user.verified").alias("verified"),
        ).alias("profile"),
        F.struct(
            F.col("landed_at"),
            post_instant("date").isNotNull().alias("dated"),
            post_instant("date").alias("instant"),
        ).alias("order"),
    )
    latest = rows.groupBy("user_id").agg(
        F.max_by("profile", "order").alias("p"), F.count(F.lit(1)).alias("posts")
    )
    return latest.select(
        "user_id", "p.username", "p.displayname", "p.followers_count", "p.location", "p.verified", "posts"
    )


def latest_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_author_profiles_of(tweets(spark, data_dir))


def username_history_of(posts: DataFrame) -> DataFrame:
    """Per (author id, username): first and last posting instant and rows."""
    rows = posts.select(
        F.col("user.id").alias("user_id"), F.col("user.username").alias("username"),
        post_instant("date").alias("instant"),
    ).where(F.col("user_id").isNotNull() & F.col("username").isNotNull() & F.col("instant").isNotNull())
    return rows.groupBy("user_id", "username").agg(
        F.min("instant").alias("first_seen"),
        F.max("instant").alias("last_seen"),
        F.count(F.lit(1)).alias("posts"),
    )


def username_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return username_history_of(tweets(spark, data_dir))


def most_active_authors_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` usernames with most rows, with their number of distinct posting days."""
    rows = posts.select(F.col("user.username").alias("username"), post_day("date").alias("day")).where(
        F.col("username").isNotNull()
    )
    per_author = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("day").alias("active_days")
    )
    return top_k(per_author, "posts", ["username"], k)


def most_active_authors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return most_active_authors_of(tweets(spark, data_dir), k)


def _author_days(posts: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs of rows with an author id and a posting day."""
    rows = posts.select(F.col("user.id").alias("user_id"), post_day("date").alias("day"))
    return rows.where(F.col("user_id").isNotNull() & F.col("day").isNotNull()).distinct()


def new_authors_per_day_of(posts: DataFrame) -> DataFrame:
    """Per day: authors whose first posting day it is, and how many of them post on a later day."""
    spans = _author_days(posts).groupBy("user_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return spans.groupBy(F.col("first").alias("date")).agg(
        F.count(F.lit(1)).alias("new_authors"),
        F.count_if(F.col("last") > F.col("first")).alias("returning"),
    )


def new_authors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_authors_per_day_of(tweets(spark, data_dir))


def author_activity_streaks_of(posts: DataFrame) -> DataFrame:
    """Per author: active days, the longest run of consecutive days and where it starts.

    Gaps and islands: within an author's sorted distinct days, ``day - row
    number`` is constant along a run of consecutive days.
    """
    days = _author_days(posts)
    ordinal = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    islands = days.withColumn("island", F.date_sub(F.col("day"), ordinal))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    best = F.min_by(F.col("start"), F.struct((-F.col("length")).alias("l"), F.col("start").alias("s")))
    return runs.groupBy("user_id").agg(
        F.sum("length").alias("active_days"),
        F.max("length").alias("longest_streak"),
        best.alias("streak_start"),
    )


def author_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_activity_streaks_of(tweets(spark, data_dir))


def posting_sessions_of(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per author over current posts: a new session starts where the gap
    to the author's previous post exceeds ``gap_minutes`` (an equal gap stays).

    Two levels keep the work bounded: sessions are first cut inside each
    (author, UTC hour) slice, then the slice sessions of an author are merged
    across slice borders. An author has at most one session per
    ``gap_minutes`` of time span plus one per slice, so the second window is
    small whatever the author's post count.
    """
    gap = gap_minutes * 60
    current = current_posts(posts.select("id", F.col("user.id").alias("user_id"), "date", "landed_at", "archive"))
    rows = current.select("user_id", post_instant("date").alias("t")).where(
        F.col("user_id").isNotNull() & F.col("t").isNotNull()
    ).withColumn("slice", utc_hour("t"))
    by_slice = Window.partitionBy("user_id", "slice").orderBy("t")
    seconds = F.unix_seconds(F.col("t"))
    starts = (F.lag(seconds).over(by_slice).isNull()) | (seconds - F.lag(seconds).over(by_slice) > gap)
    local = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_sid", F.sum("_start").over(by_slice.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = local.groupBy("user_id", "slice", "_sid").agg(
        F.min("t").alias("s"), F.max("t").alias("e"), F.count(F.lit(1)).alias("n")
    )
    by_author = Window.partitionBy("user_id").orderBy("s")
    prev_end = F.lag(F.unix_seconds(F.col("e"))).over(by_author)
    merged = pieces.withColumn(
        "_start", (prev_end.isNull() | (F.unix_seconds(F.col("s")) - prev_end > gap)).cast("int")
    ).withColumn("_session", F.sum("_start").over(by_author.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("user_id", "_session").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("posts")
    ).select("user_id", "session_start", "session_end", "posts")


def posting_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    return posting_sessions_of(tweets(spark, data_dir), gap_minutes)


def rolling_7day_active_authors_of(posts: DataFrame, days: int = 7) -> DataFrame:
    """Per calendar day from the first to the last posting day: distinct authors
    that day and distinct authors over the ``days`` days ending that day.

    Exact, without exploding every author into every window: each (author,
    day) covers the days ``day .. day+days-1``; only the part not already
    covered by the author's previous active day opens (+1 at its start, -1
    after its end). Summing these deltas per day and running them over the
    calendar gives the number of authors whose coverage holds each day.
    """
    pairs = _author_days(posts)
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    opened = pairs.withColumn(
        "open_at", F.when(prev.isNull(), F.col("day")).otherwise(F.greatest(F.col("day"), F.date_add(prev, days)))
    )
    deltas = opened.select(F.col("open_at").alias("date"), F.lit(1).alias("d")).unionByName(
        opened.select(F.date_add(F.col("day"), days).alias("date"), F.lit(-1).alias("d"))
    ).groupBy("date").agg(F.sum("d").alias("delta"))
    daily = pairs.groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("daily_authors"))
    span = pairs.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # The calendar has one row per day of the span, so the running sum below
    # is a window over a table of a few thousand rows at most.
    timeline = calendar.join(deltas, "date", "left").join(daily, "date", "left")
    running = F.sum(F.coalesce("delta", F.lit(0))).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.select(
        "date",
        F.coalesce("daily_authors", F.lit(0)).cast("long").alias("daily_authors"),
        running.cast("long").alias("active_authors"),
    )


def rolling_7day_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_7day_active_authors_of(tweets(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views) for the reports above.

LATEST_AUTHOR_PROFILES_SQL = (
    "WITH " + DATED_TWEETS + ', a AS (SELECT "user".id AS user_id, "user".username AS username, '
    '"user".displayname AS displayname, "user".followersCount AS followers_count, "user".location AS location, '
    '"user".verified AS verified, count(*) OVER (PARTITION BY "user".id) AS posts, '
    'row_number() OVER (PARTITION BY "user".id ORDER BY landed_at DESC, instant DESC NULLS LAST) AS rk '
    'FROM dated WHERE "user" IS NOT NULL AND "user".id IS NOT NULL) '
    "SELECT user_id, username, displayname, followers_count, location, verified, posts FROM a WHERE rk = 1"
)

USERNAME_HISTORY_SQL = (
    "WITH " + DATED_TWEETS + ' SELECT "user".id AS user_id, "user".username AS username, '
    "make_timestamp(epoch_us(min(instant))) AS first_seen, make_timestamp(epoch_us(max(instant))) AS last_seen, "
    'count(*) AS posts FROM dated WHERE "user".id IS NOT NULL AND "user".username IS NOT NULL '
    "AND instant IS NOT NULL GROUP BY 1, 2"
)

MOST_ACTIVE_AUTHORS_SQL = (
    "WITH " + DATED_TWEETS + ' SELECT "user".username AS username, count(*) AS posts, '
    'count(DISTINCT day) AS active_days FROM dated WHERE "user".username IS NOT NULL GROUP BY 1 '
    "ORDER BY posts DESC, username LIMIT 10"
)

_AUTHOR_DAYS = (
    "WITH " + DATED_TWEETS + ', ad AS (SELECT DISTINCT "user".id AS user_id, day FROM dated '
    'WHERE "user".id IS NOT NULL AND day IS NOT NULL) '
)

NEW_AUTHORS_PER_DAY_SQL = (
    _AUTHOR_DAYS + ", s AS (SELECT user_id, min(day) AS f, max(day) AS l FROM ad GROUP BY 1) "
    "SELECT f AS date, count(*) AS new_authors, count(*) FILTER (WHERE l > f) AS returning FROM s GROUP BY 1"
)

AUTHOR_ACTIVITY_STREAKS_SQL = (
    _AUTHOR_DAYS + ", i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) "
    "AS INTEGER) AS island FROM ad), "
    "runs AS (SELECT user_id, island, count(*) AS len, min(day) AS start FROM i GROUP BY 1, 2), "
    "best AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rk, "
    "sum(len) OVER (PARTITION BY user_id) AS active FROM runs) "
    "SELECT user_id, CAST(active AS BIGINT) AS active_days, len AS longest_streak, start AS streak_start "
    "FROM best WHERE rk = 1"
)

ROLLING_7DAY_ACTIVE_AUTHORS_SQL = (
    _AUTHOR_DAYS + ", span AS (SELECT min(day) AS lo, max(day) AS hi FROM ad), "
    "cal AS (SELECT CAST(d AS DATE) AS date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d)) "
    "SELECT date, (SELECT count(*) FROM ad WHERE ad.day = cal.date) AS daily_authors, "
    "(SELECT count(DISTINCT user_id) FROM ad WHERE ad.day BETWEEN cal.date - 6 AND cal.date) AS active_authors "
    "FROM cal"
)

POSTING_SESSIONS_SQL = (
    "WITH " + CURRENT_TWEETS + ', p AS (SELECT "user".id AS user_id, ' + INSTANT.format(col="date")
    + ' AS t FROM cur WHERE "user".id IS NOT NULL), '
    "q AS (SELECT user_id, t, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 1800 "
    "THEN 1 ELSE 0 END AS s FROM p WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)), "
    "r AS (SELECT user_id, t, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM q) "
    "SELECT user_id, make_timestamp(epoch_us(min(t))) AS session_start, "
    "make_timestamp(epoch_us(max(t))) AS session_end, count(*) AS posts FROM r GROUP BY user_id, sid"
)
