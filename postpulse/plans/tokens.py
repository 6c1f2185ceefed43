"""Emoji, mention and hashtag reports over post text.

Tokens come from the native regular expressions in
``postpulse.functions.tokens``; every occurrence counts, repeated rows
included. Counts are hash aggregates whose partial step absorbs very common
tokens (one emoji takes about a quarter of all uses) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import emojis, hashtags, mentions, post_day
from postpulse.functions.reference_sql import DATED_TWEETS, EMOJI, HASHTAG, MENTION
from postpulse.operators import count_by, explode_tokens, token_tallies, top_k, top_k_per_group
from postpulse.sources.tables import tweets


def emoji_counts_of(posts: DataFrame) -> DataFrame:
    """Occurrences of every emoji code point: ``(emoji, count)``, not cut."""
    flat = explode_tokens(posts, emojis("content"), "emoji")
    return count_by(flat, ["emoji"], "count")


def emoji_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return emoji_counts_of(tweets(spark, data_dir))


def top_emojis_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used emojis: ``(emoji, count)``, count descending, ties by emoji."""
    return top_k(emoji_counts_of(posts), "count", ["emoji"], k)


def top_emojis(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_emojis_of(tweets(spark, data_dir), k)


def mention_counts_of(posts: DataFrame) -> DataFrame:
    """Occurrences of every mention, '@' and case kept: ``(username, count)``, not cut."""
    flat = explode_tokens(posts, mentions("content"), "username")
    return count_by(flat, ["username"], "count")


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_counts_of(tweets(spark, data_dir))


def top_mentions_of(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned handles: ``(username, count)``, ties by username."""
    return top_k(mention_counts_of(posts), "count", ["username"], k)


def top_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_mentions_of(tweets(spark, data_dir), k)


def top_hashtags_of(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags in the text (not the source's list): ``(hashtag, count)``."""
    flat = explode_tokens(posts, hashtags("content"), "hashtag")
    return top_k(count_by(flat, ["hashtag"], "count"), "count", ["hashtag"], k)


def top_hashtags(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return top_hashtags_of(tweets(spark, data_dir), k)


def emoji_occurrences_of(posts: DataFrame) -> DataFrame:
    """One row per emoji occurrence: ``(id, archive, pos, emoji)``, ``pos`` 1-based in its text."""
    return explode_tokens(posts, emojis("content"), "emoji", keep=["id", "archive"], position="pos")


def emoji_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return emoji_occurrences_of(tweets(spark, data_dir))


def mention_occurrences_of(posts: DataFrame) -> DataFrame:
    """One row per mention occurrence: ``(id, archive, pos, username)``."""
    return explode_tokens(posts, mentions("content"), "username", keep=["id", "archive"], position="pos")


def mention_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_occurrences_of(tweets(spark, data_dir))


def _daily_token_counts(posts: DataFrame, tokens, name: str) -> DataFrame:
    days = posts.select(post_day("date").alias("date"), tokens.alias("_t")).where(F.col("date").isNotNull())
    flat = explode_tokens(days, F.col("_t"), name, keep=["date"])
    return count_by(flat, ["date", name], "count")


def top_emojis_per_day_of(posts: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` most used emojis: ``(date, rank, emoji, count)``."""
    ranked = top_k_per_group(_daily_token_counts(posts, emojis("content"), "emoji"), ["date"], "count", ["emoji"], k)
    return ranked.select("date", F.col("rank").cast("int"), "emoji", "count")


def top_emojis_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_emojis_per_day_of(tweets(spark, data_dir), k)


def top_mentions_per_day_of(posts: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC day, the ``k`` most mentioned handles: ``(date, rank, username, count)``."""
    counts = _daily_token_counts(posts, mentions("content"), "username")
    ranked = top_k_per_group(counts, ["date"], "count", ["username"], k)
    return ranked.select("date", F.col("rank").cast("int"), "username", "count")


def top_mentions_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return top_mentions_per_day_of(tweets(spark, data_dir), k)


def emoji_pairs_of(posts: DataFrame) -> DataFrame:
    """How many rows hold both emojis of a pair: ``(emoji_a, emoji_b, posts)``, ``emoji_a < emoji_b``.

    Pairs are formed inside each row's own set of distinct emojis with array
    functions, so no rows are joined to each other. Strings compare by code
    point (UTF-8 byte order), which orders the pair.
    """
    sets = posts.select(F.array_sort(F.array_distinct(emojis("content"))).alias("_s"))
    distinct = F.col("_s")
    pairs = F.flatten(
        F.transform(
            distinct,
            lambda a, i: F.transform(
                F.slice(distinct, i + 2, F.greatest(F.size(distinct) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("emoji_a"), b.alias("emoji_b")),
            ),
        )
    )
    flat = sets.select(F.explode(pairs).alias("p")).select("p.emoji_a", "p.emoji_b")
    return count_by(flat, ["emoji_a", "emoji_b"], "posts")


def emoji_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return emoji_pairs_of(tweets(spark, data_dir))


def emoji_counts_by_language_of(posts: DataFrame) -> DataFrame:
    """Per (lang, emoji): occurrences and rows holding the emoji; null lang is one group."""
    found = posts.select("lang", emojis("content").alias("_e"))
    flat = found.select("lang", F.explode(token_tallies(F.col("_e"))).alias("t"))
    return flat.groupBy("lang", F.col("t.token").alias("emoji")).agg(
        F.sum("t.n").alias("count"), F.count(F.lit(1)).alias("posts")
    )


def emoji_counts_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return emoji_counts_by_language_of(tweets(spark, data_dir))


def emoji_daily_spikes_of(posts: DataFrame, sigmas: float = 3.0, min_count: int = 10) -> DataFrame:
    """Days on which an emoji was used far above its usual level.

    Each emoji's daily counts run over every day from the table's first to its
    last day, zeros included. A (day, emoji) is a spike when its count exceeds
    mean + ``sigmas`` x population standard deviation and is at least
    ``min_count``. The zero days are not materialised: the per-emoji sums of
    counts and of squares are divided by the number of days in the span, whose
    two ends come from one small global aggregate.
    """
    daily = _daily_token_counts(posts, emojis("content"), "emoji")
    bounds = posts.select(post_day("date").alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return daily.select("date", "emoji", "count", F.lit(None).cast("double").alias("mean"),
                            F.lit(None).cast("double").alias("stddev")).limit(0)
    days = (bounds["hi"] - bounds["lo"]).days + 1
    mean = F.col("s") / days
    times = F.col("count").cast("double")  # squares of counts outgrow whole numbers in large tables
    stats = daily.groupBy("emoji").agg(F.sum(times).alias("s"), F.sum(times * times).alias("ss")).select(
        "emoji",
        mean.alias("mean"),
        F.sqrt(F.greatest(F.col("ss") / days - mean * mean, F.lit(0.0))).alias("stddev"),
    )
    joined = daily.join(stats, "emoji")
    spikes = joined.where(
        (F.col("count") > F.col("mean") + sigmas * F.col("stddev")) & (F.col("count") >= min_count)
    )
    return spikes.select("date", "emoji", "count", "mean", "stddev")


def emoji_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return emoji_daily_spikes_of(tweets(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views) for the reports above.

_EMOJI_ROWS = f"(SELECT unnest(regexp_extract_all(content, {EMOJI})) AS emoji FROM tweets)"
_MENTION_ROWS = f"(SELECT unnest(regexp_extract_all(content, {MENTION})) AS username FROM tweets)"

EMOJI_COUNTS_SQL = f"SELECT emoji, count(*) AS count FROM {_EMOJI_ROWS} GROUP BY 1"
TOP_EMOJIS_SQL = EMOJI_COUNTS_SQL + " ORDER BY count DESC, emoji LIMIT 10"
MENTION_COUNTS_SQL = f"SELECT username, count(*) AS count FROM {_MENTION_ROWS} GROUP BY 1"
TOP_MENTIONS_SQL = MENTION_COUNTS_SQL + " ORDER BY count DESC, username LIMIT 10"
TOP_HASHTAGS_SQL = (
    f"SELECT hashtag, count(*) AS count FROM (SELECT unnest(regexp_extract_all(content, {HASHTAG})) AS hashtag "
    "FROM tweets) GROUP BY 1 ORDER BY count DESC, hashtag LIMIT 20"
)


def _occurrences_sql(pattern: str, name: str) -> str:
    return (
        "SELECT id, archive, CAST(o.p AS INTEGER) AS pos, o.v AS " + name + " FROM ("
        f"SELECT id, archive, unnest(list_transform(regexp_extract_all(content, {pattern}), "
        "lambda v, i: {'v': v, 'p': i})) AS o FROM tweets)"
    )


EMOJI_OCCURRENCES_SQL = _occurrences_sql(EMOJI, "emoji")
MENTION_OCCURRENCES_SQL = _occurrences_sql(MENTION, "username")


def _per_day_top_sql(pattern: str, name: str) -> str:
    return (
        "WITH " + DATED_TWEETS + f", u AS (SELECT day AS date, unnest(regexp_extract_all(content, {pattern})) AS {name} "
        f"FROM dated WHERE day IS NOT NULL), c AS (SELECT date, {name}, count(*) AS count FROM u GROUP BY 1, 2), "
        f"r AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY count DESC, {name}) AS rk FROM c) "
        f"SELECT date, CAST(rk AS INTEGER) AS rank, {name}, count FROM r WHERE rk <= 3"
    )


TOP_EMOJIS_PER_DAY_SQL = _per_day_top_sql(EMOJI, "emoji")
TOP_MENTIONS_PER_DAY_SQL = _per_day_top_sql(MENTION, "username")

_EMOJI_SETS = (
    f"r AS (SELECT row_number() OVER () AS rid, lang, regexp_extract_all(content, {EMOJI}) AS e FROM tweets), "
    "u AS (SELECT rid, lang, unnest(list_distinct(e)) AS emoji FROM r) "
)

EMOJI_PAIRS_SQL = (
    "WITH " + _EMOJI_SETS + "SELECT a.emoji AS emoji_a, b.emoji AS emoji_b, count(*) AS posts "
    "FROM u a JOIN u b ON a.rid = b.rid AND a.emoji < b.emoji GROUP BY 1, 2"
)

EMOJI_COUNTS_BY_LANGUAGE_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, lang, regexp_extract_all(content, {EMOJI}) AS e FROM tweets), "
    "u AS (SELECT rid, lang, unnest(e) AS emoji FROM r) "
    "SELECT lang, emoji, count(*) AS count, count(DISTINCT rid) AS posts FROM u GROUP BY 1, 2"
)

EMOJI_DAILY_SPIKES_SQL = (
    "WITH " + DATED_TWEETS + f", u AS (SELECT day, unnest(regexp_extract_all(content, {EMOJI})) AS emoji "
    "FROM dated WHERE day IS NOT NULL), "
    "span AS (SELECT min(day) AS lo, max(day) AS hi FROM dated), "
    "cal AS (SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d)), "
    "e AS (SELECT DISTINCT emoji FROM u), "
    "grid AS (SELECT cal.day, e.emoji, (SELECT count(*) FROM u WHERE u.day = cal.day AND u.emoji = e.emoji) AS n "
    "FROM cal, e), "
    "s AS (SELECT emoji, avg(n) AS mean, stddev_pop(n) AS sd FROM grid GROUP BY 1) "
    "SELECT grid.day AS date, grid.emoji, grid.n AS count, s.mean, s.sd AS stddev FROM grid JOIN s USING (emoji) "
    "WHERE grid.n > s.mean + 3 * s.sd AND grid.n >= 10"
)
