"""Distinct authors of any span of days, from the stored summaries."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from postpulse.functions.reference_sql import DATED_TWEETS
from postpulse.plans import author_spans
from tests.compare import duck

EXACT = (
    "WITH " + DATED_TWEETS + ', p AS (SELECT day, "user".id AS author FROM dated WHERE day IS NOT NULL AND "user".id IS NOT NULL), '
    "d AS (SELECT DISTINCT day FROM p) SELECT a.day AS from_day, b.day AS to_day, count(*) AS posts, count(DISTINCT author) AS authors "
    "FROM d a JOIN d b ON a.day <= b.day JOIN p ON p.day BETWEEN a.day AND b.day GROUP BY ALL"
)


def test_every_span_is_close_to_the_exact_count_and_late_rows_can_be_added(spark, mid_dir):
    posts = spark.read.parquet(f"{mid_dir}/tweets.parquet")
    late = F.dayofmonth("landed_at") % 3 == 0
    home = tempfile.mkdtemp(prefix="postpulse-spans-")
    found = author_spans.authors_over_any_span([posts.where(~late), posts.where(late)], f"{home}/parts").collect()
    at_once = author_spans.authors_over_any_span([posts], f"{home}/whole").collect()
    assert sorted(found) == sorted(at_once)
    exact = {(a, b): (posts, authors) for a, b, posts, authors in duck(mid_dir).sql(EXACT).fetchall()}
    assert {(r.from_day, r.to_day) for r in found} == set(exact) and len(found) == len(exact)
    for row in found:
        rows, authors = exact[row.from_day, row.to_day]
        assert row.posts == rows and abs(row.authors - authors) <= (0.05 * authors if authors >= 100 else 10)


def test_no_posts_give_no_spans(spark):
    nothing = spark.createDataFrame([], "date STRING, user STRUCT<id: BIGINT>")
    assert author_spans.authors_over_any_span([nothing], tempfile.mkdtemp(prefix="postpulse-spans-")).count() == 0
