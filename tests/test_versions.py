"""Current-version selection on the odd tables, checked by its properties."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from postpulse.plans.posts import dedupe_tweets
from postpulse.sources.tables import tweets


def test_dedupe_keeps_one_latest_row_per_id(spark, data_root):
    folder = os.path.join(data_root, "odd")
    raw = tweets(spark, folder)
    out = dedupe_tweets(spark, folder)
    assert out.count() == raw.select("id").distinct().count()
    assert out.groupBy("id").count().where("count > 1").count() == 0
    latest = raw.groupBy("id").agg(F.max(F.struct("landed_at", "archive")).alias("m"))
    joined = out.join(latest, "id")
    wrong = joined.where((F.col("landed_at") != F.col("m.landed_at")) | (F.col("archive") != F.col("m.archive")))
    assert wrong.count() == 0
    # Each kept row is one of the input rows, never a merge of several.
    cols = ["id", "date", "content", "likeCount", "retweetCount", "archive", "landed_at"]
    assert out.select(*cols).exceptAll(raw.select(*cols)).count() == 0
