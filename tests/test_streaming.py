"""Streaming jobs end equal to the batch reports, and landing survives a stop."""

from __future__ import annotations

import os
import tempfile
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from postpulse.functions import mentions, post_instant
from postpulse.plans.days import daily_post_counts
from postpulse.plans.tokens import top_emojis, top_mentions
from postpulse.sources.tables import tweets
from postpulse.streaming import posts as post_streams


def _posts_in_files(spark, data_dir, parts=6):
    folder = os.path.join(tempfile.mkdtemp(prefix="postpulse-stream-"), "in")
    posts = tweets(spark, data_dir)
    posts.repartitionByRange(parts, "landed_at").write.parquet(folder)
    names = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for i, name in enumerate(names):
        stamp = time.time() - 100 + i
        os.utime(os.path.join(folder, name), (stamp, stamp))
    return post_streams.post_stream(spark, folder, posts.schema, max_files_per_trigger=2)


def _scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="postpulse-stream-"), name)


def test_stream_counts_equal_batch_counts(spark, mid_dir):
    got = post_streams.stream_daily_counts(_posts_in_files(spark, mid_dir), _scratch("r"), _scratch("c"))
    want = daily_post_counts(spark, mid_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_top_emojis_equal_batch(spark, mid_dir):
    got = post_streams.stream_top_emojis(_posts_in_files(spark, mid_dir), _scratch("r"), _scratch("c"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in top_emojis(spark, mid_dir).collect()]


def test_stream_mention_reports_equal_batch(spark, mid_dir):
    got = post_streams.stream_top_mentions(_posts_in_files(spark, mid_dir), _scratch("r"), _scratch("c"))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in top_mentions(spark, mid_dir).collect()]
    hours = post_streams.stream_hourly_mention_counts(_posts_in_files(spark, mid_dir), _scratch("r"), _scratch("c"))
    posts = tweets(spark, mid_dir).select(F.date_trunc("hour", post_instant("date")).alias("hour"), F.explode(mentions("content")).alias("m"))
    want = posts.where("hour IS NOT NULL").groupBy("hour", "m").count()
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, want.collect()))


def test_stream_dedupe_emits_each_id_once(spark, mid_dir):
    got = post_streams.stream_dedupe_tweets(_posts_in_files(spark, mid_dir), _scratch("r"), _scratch("c"))
    raw = tweets(spark, mid_dir)
    assert got.count() == raw.select("id").distinct().count() == got.select("id").distinct().count()
    first = raw.groupBy("id").agg(F.min(F.struct("landed_at", "archive")).alias("m"))
    wrong = got.join(first, "id").where(F.col("landed_at") != F.col("m.landed_at"))
    assert wrong.count() == 0


@pytest.mark.parametrize(
    "report",
    ["top_emojis", "top_mentions", "hourly_mention_counts", "daily_counts", "daily_counts_late_cutoff", "dedupe_tweets"]
)
def test_many_small_files_need_few_batches(spark, small_dir, report):
    folder, result = _scratch("in"), _scratch("r")
    posts = tweets(spark, small_dir)
    posts.repartition(40).write.parquet(folder)
    stream = post_streams.post_stream(spark, folder, posts.schema)
    assert getattr(post_streams, f"stream_{report}")(stream, result, _scratch("c")).count() > 0
    assert spark.read.parquet(result).select("batch_id").distinct().count() == 1
