"""Stored tables: merging, partitioned writes and running counts agree with
the batch reports over the whole table."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from postpulse.plans import store
from postpulse.plans.days import daily_post_counts
from postpulse.plans.posts import dedupe_tweets
from postpulse.sources.tables import tweets


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="postpulse-test-"), name)


def test_merge_equals_dedupe_and_is_idempotent(spark, mid_dir):
    posts = tweets(spark, mid_dir)
    cutoff = F.lit("2023-03-15 00:00:00").cast("timestamp")
    path = _fresh("store")
    store.create_store(posts.where(F.col("landed_at") < cutoff), path)
    batch = posts.where(F.col("landed_at") >= cutoff)
    first = store.upsert_tweet_store_of(path, batch).collect()
    whole = spark.read.parquet(path).collect()
    again = store.merge_into_store(spark, path, batch).collect()
    want = dedupe_tweets(spark, mid_dir).select("id", "likeCount", "archive", "landed_at").collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, want), key=repr)
    assert sorted(map(repr, again)) == sorted(map(repr, whole))
    assert len({r["id"] for r in first}) == len(first)


def test_write_by_day_rows_sum_to_distinct_ids(spark, odd_dir):
    path = _fresh("by_day")
    rows = store.write_tweets_by_day(spark, odd_dir, path).collect()
    distinct_ids = tweets(spark, odd_dir).select("id").distinct().count()
    assert sum(r["rows"] for r in rows) == distinct_ids
    assert any(r["day"] is None for r in rows)
    # Rewriting one day replaces that partition only.
    table = spark.read.parquet(path)
    one_day = rows[0]["day"] if rows[0]["day"] is not None else rows[1]["day"]
    part = table.where(F.col("day") == F.lit(one_day)).limit(1)
    part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    after = spark.read.parquet(path)
    assert after.where(F.col("day") == F.lit(one_day)).count() == 1
    assert after.count() == distinct_ids - [r["rows"] for r in rows if r["day"] == one_day][0] + 1


def test_running_counts_match_batch_counts_after_replays(spark, mid_dir):
    counts = store.daily_counts_by_batch(tweets(spark, mid_dir)).cache()
    path = _fresh("counts")
    middle = counts.agg(F.percentile_approx("batch.first_landed", 0.5)).first()[0]
    early = F.col("batch.first_landed") <= F.lit(middle)
    for part in (early, early, ~early, early):
        result = store.apply_daily_counts(spark, path, counts.where(part))
    got = sorted(map(tuple, result.collect()))
    want = sorted(map(tuple, daily_post_counts(spark, mid_dir).collect()))
    counts.unpersist()
    assert got == want


def test_a_merge_rewrites_only_the_id_ranges_it_touches(spark):
    def posts(rows):
        return spark.createDataFrame(rows, "id BIGINT, landed_at TIMESTAMP, archive STRING, likeCount BIGINT")

    def files():
        return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/*/*.parquet")}

    day = dt.datetime(2023, 3, 1)
    later = day + dt.timedelta(days=1)
    path, step = _fresh("ranges"), 1 << store.ID_RANGE_BITS
    store.create_store(posts([(1, day, "a", 1), (step, day, "a", 1), (None, day, "a", 1)]), path)
    before = files()
    merged = store.merge_into_store(spark, path, posts([(step, later, "b", 2), (None, later, "b", 3), (None, day, "b", 4)]))
    assert {(r["id"], r["likeCount"]) for r in merged.collect()} == {(1, 1), (step, 2), (None, 3)}
    assert [p for p in before if before[p] == files().get(p)] == [p for p in before if "id_range=0/" in p]
