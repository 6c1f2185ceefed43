"""Edits and deletions: any order, any batches, no trace of deleted texts, counts as in a recount."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from postpulse.plans import changes
from postpulse.plans.daily_run import partial_counts
from tests.compare import bag, rows_of_spark

POSTS = "id BIGINT, date STRING, content STRING, user STRUCT<username: STRING>, landed_at INT, archive STRING"
CHANGES = "change_id BIGINT, post_id BIGINT, kind STRING, content STRING"
FAR = 1 << 51  # an id in another range of the store


def _posts(spark):
    day = "2023-03-05T10:00:00+00:00"
    rows = [(i, day, f"post {i} 🙂 @kalo", ("ann" if i % 2 else None,), 1, "a") for i in (1, 2, 3, FAR)]
    return spark.createDataFrame(rows + [(4, None, None, None, 1, "a")], POSTS)


BATCHES = [
    [(12, 1, "edit", "newer @mi"), (10, 2, "edit", "gone soon"), (11, 2, "delete", None), (12, 1, "edit", "newer @mi")],
    [(9, 1, "edit", "older 🙂🙂"), (13, 2, "edit", "too late"), (14, 3, "edit", None), (15, 77, "edit", "unknown post")],
    [(16, FAR, "delete", None), (17, 4, "edit", "🙂"), (18, 1, "hide", None), (19, 5 * FAR, "delete", None)],
]


@pytest.mark.parametrize("batches", [BATCHES, [sum(BATCHES, [])], BATCHES[::-1], BATCHES + BATCHES])
def test_batches_of_changes_in_any_order(spark, batches):
    home = tempfile.mkdtemp(prefix="postpulse-changes-")
    changes.store_posts(_posts(spark), home)
    for batch in batches:
        changes.apply_changes(spark.createDataFrame(batch, CHANGES), home)
    left = changes.stored_posts(spark, home)
    assert {r["id"]: r["content"] for r in left.collect()} == {1: "newer @mi", 3: None, 4: "🙂"}
    assert bag(rows_of_spark(changes.report_counts(spark, home))) == bag(rows_of_spark(partial_counts(left)))
    stored = glob.glob(f"{home}/posts_*/*/*.parquet")
    texts = spark.read.parquet(*stored).where(F.col("content").isNotNull()).select("content").distinct()
    assert {r[0] for r in texts.collect()} == {"newer @mi", "🙂"}
