"""Reports over the current version of each post.

A post can be landed many times (exact repeats and later re-scrapes with newer
counters). ``current_posts`` keeps, per id, the row with the latest
``landed_at`` and then the greatest ``archive`` path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import link_host, post_day, post_instant, squash_spaces
from postpulse.functions.reference_sql import CURRENT_TWEETS, INSTANT, UTC_DAY
from postpulse.operators import latest_versions, top_k
from postpulse.sources.tables import tweets


def current_posts(posts: DataFrame) -> DataFrame:
    """One row per post id: its latest landed version, unchanged."""
    return latest_versions(posts, "id", ("landed_at", "archive"))


def dedupe_tweets_of(posts: DataFrame) -> DataFrame:
    """``(id, date, content, username, likeCount, retweetCount, archive, landed_at)`` per distinct id."""
    narrow = posts.select(
        "id", "date", "content", F.col("user.username").alias("username"),
        "likeCount", "retweetCount", "archive", "landed_at",
    )
    return current_posts(narrow)


def dedupe_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_tweets_of(tweets(spark, data_dir))


def engagement_by_day_of(posts: DataFrame) -> DataFrame:
    """Per UTC day of the current versions: posts and summed likes, retweets, replies, quotes."""
    current = current_posts(
        posts.select("id", "date", "likeCount", "retweetCount", "replyCount", "quoteCount", "landed_at", "archive")
    )
    days = current.withColumn("date", post_day("date")).where(F.col("date").isNotNull())

    def total(c: str, name: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name)

    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        total("likeCount", "likes"),
        total("retweetCount", "retweets"),
        total("replyCount", "replies"),
        total("quoteCount", "quotes"),
    )


def engagement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_by_day_of(tweets(spark, data_dir))


def most_liked_posts_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` current posts with the most likes: ``(id, username, likes, retweets, content)``."""
    current = current_posts(
        posts.select("id", F.col("user.username").alias("username"), "likeCount", "retweetCount", "content",
                     "landed_at", "archive")
    )
    liked = current.where(F.col("likeCount").isNotNull()).select(
        "id", "username", F.col("likeCount").alias("likes"), F.col("retweetCount").alias("retweets"), "content"
    )
    return top_k(liked, "likes", ["id"], k)


def most_liked_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return most_liked_posts_of(tweets(spark, data_dir), k)


def link_domain_counts_of(posts: DataFrame) -> DataFrame:
    """Per web host linked from current posts: ``(host, posts, links)``.

    Each post's hosts are tallied inside the row (array functions), so one
    aggregation gives both posts linking to a host and link elements.
    """
    current = current_posts(posts.select("id", "outlinks", "landed_at", "archive"))
    hosts = current.select(F.filter(F.transform(F.col("outlinks"), link_host), lambda h: h.isNotNull()).alias("_h"))
    tallies = F.transform(
        F.array_distinct(F.col("_h")),
        lambda h: F.struct(h.alias("host"), F.size(F.filter(F.col("_h"), lambda x: x == h)).alias("n")),
    )
    flat = hosts.select(F.explode(tallies).alias("t"))
    return flat.groupBy(F.col("t.host").alias("host")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("t.n").cast("long").alias("links")
    )


def link_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_domain_counts_of(tweets(spark, data_dir))


def conversation_sizes_of(posts: DataFrame) -> DataFrame:
    """Size and span of every thread, over current versions with a conversation id.

    ``root_present`` comes from a left join of the per-thread rows (one per
    thread) with the distinct post ids; both sides are keyed, so the join is a
    plain shuffle join with no fan-out.
    """
    current = current_posts(
        posts.select("id", "conversationId", "inReplyToTweetId", F.col("user.id").alias("user_id"), "date",
                     "landed_at", "archive")
    )
    threads = (
        current.where(F.col("conversationId").isNotNull())
        .withColumn("instant", post_instant("date"))
        .groupBy(F.col("conversationId").alias("conversation_id"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.countDistinct("user_id").alias("authors"),
            F.count("inReplyToTweetId").alias("replies"),
            F.min("instant").alias("first_post"),
            F.max("instant").alias("last_post"),
        )
    )
    roots = current.select(F.col("id").alias("conversation_id"), F.lit(True).alias("root_present"))
    joined = threads.join(roots, "conversation_id", "left")
    return joined.select(
        "conversation_id", "posts", "authors", "replies",
        F.coalesce(F.col("root_present"), F.lit(False)).alias("root_present"),
        "first_post", "last_post",
    )


def conversation_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_sizes_of(tweets(spark, data_dir))


def repeated_texts_of(posts: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Copy-paste campaigns: normalised texts posted by at least ``min_accounts`` accounts.

    Returns ``(text, accounts, posts, first_id)``. Normalising trims white space
    (no-break spaces, tabs and newlines included) and squashes inner runs to
    one space; case is kept.
    """
    current = current_posts(
        posts.select("id", "content", F.col("user.id").alias("user_id"), "landed_at", "archive")
    )
    texts = current.where(F.col("content").isNotNull() & F.col("user_id").isNotNull()).select(
        "id", "user_id", squash_spaces(F.col("content")).alias("text")
    )
    grouped = texts.where(F.col("text") != "").groupBy("text").agg(
        F.countDistinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("posts"),
        F.min("id").alias("first_id"),
    )
    return grouped.where(F.col("accounts") >= min_accounts)


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_texts_of(tweets(spark, data_dir))


def sample_posts_per_day_of(posts: DataFrame, per_day: int = 100, seed: int = 42) -> DataFrame:
    """A uniform sample of ``min(per_day, posts that day)`` current posts per UTC day.

    Every post gets a pseudo-random key from a hash of its id and ``seed``;
    each day keeps the ``per_day`` smallest keys, which is a uniform sample
    without replacement and the same again for the same seed. The ranking
    window plans as a ``WindowGroupLimit``, so each task keeps at most
    ``per_day`` rows per day before the shuffle, however large the day.
    """
    current = current_posts(
        posts.select("id", "date", F.col("user.username").alias("username"), "content", "landed_at", "archive")
    )
    keyed = current.select(
        post_day("date").alias("date"), "id", "username", "content",
        F.xxhash64(F.col("id"), F.lit(seed)).alias("_key"),
    ).where(F.col("date").isNotNull())
    window = Window.partitionBy("date").orderBy("_key", "id")
    picked = keyed.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") <= per_day)
    return picked.select("date", "id", "username", "content")


def sample_posts_per_day(spark: SparkSession, data_dir: str, per_day: int = 100, seed: int = 42) -> DataFrame:
    return sample_posts_per_day_of(tweets(spark, data_dir), per_day, seed)


# Reference SQL (DuckDB, tables registered as views) for the reports above.

DEDUPE_TWEETS_SQL = (
    "WITH " + CURRENT_TWEETS + ' SELECT id, date, content, "user".username AS username, likeCount, retweetCount, '
    "archive, landed_at FROM cur"
)

ENGAGEMENT_BY_DAY_SQL = (
    "WITH " + CURRENT_TWEETS + ", d AS (SELECT *, " + UTC_DAY.format(col=INSTANT.format(col="date"))
    + " AS day FROM cur) SELECT day AS date, count(*) AS posts, "
    "CAST(coalesce(sum(likeCount), 0) AS BIGINT) AS likes, CAST(coalesce(sum(retweetCount), 0) AS BIGINT) AS retweets, "
    "CAST(coalesce(sum(replyCount), 0) AS BIGINT) AS replies, CAST(coalesce(sum(quoteCount), 0) AS BIGINT) AS quotes "
    "FROM d WHERE day IS NOT NULL GROUP BY 1"
)

MOST_LIKED_POSTS_SQL = (
    "WITH " + CURRENT_TWEETS + ' SELECT id, "user".username AS username, likeCount AS likes, '
    "retweetCount AS retweets, content FROM cur WHERE likeCount IS NOT NULL ORDER BY likes DESC, id LIMIT 10"
)

LINK_DOMAIN_COUNTS_SQL = (
    "WITH " + CURRENT_TWEETS + ", l AS (SELECT id, unnest(outlinks) AS url FROM cur), "
    "h AS (SELECT id, lower(regexp_extract(url, '(?i)^https?://([^/?#:]*)', 1)) AS host FROM l "
    "WHERE regexp_matches(url, '(?i)^https?://')) "
    "SELECT host, count(DISTINCT id) AS posts, count(*) AS links FROM h GROUP BY 1"
)

CONVERSATION_SIZES_SQL = (
    "WITH " + CURRENT_TWEETS + ", d AS (SELECT *, " + INSTANT.format(col="date") + " AS instant FROM cur) "
    'SELECT conversationId AS conversation_id, count(*) AS posts, count(DISTINCT "user".id) AS authors, '
    "count(inReplyToTweetId) AS replies, "
    "conversationId IN (SELECT id FROM cur) AS root_present, "
    "make_timestamp(epoch_us(min(instant))) AS first_post, make_timestamp(epoch_us(max(instant))) AS last_post "
    "FROM d WHERE conversationId IS NOT NULL GROUP BY conversationId"
)

REPEATED_TEXTS_SQL = (
    "WITH " + CURRENT_TWEETS + ", n AS (SELECT id, \"user\".id AS user_id, regexp_replace(regexp_replace(content, "
    "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\p{Z}]+', ' ', 'g'), '^ | $', '', 'g') AS text FROM cur "
    "WHERE content IS NOT NULL AND \"user\".id IS NOT NULL) "
    "SELECT text, count(DISTINCT user_id) AS accounts, count(*) AS posts, min(id) AS first_id FROM n "
    "WHERE text <> '' GROUP BY text HAVING count(DISTINCT user_id) >= 3"
)
