"""Keywords of a day against a count by hand."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.plans.keywords import day_keywords_of, log_likelihood_ratio


def test_keywords_equal_a_plain_count(spark):
    # Made-up posts: the second day is about rain.
    texts = [(1, "Sun  sun today")] * 30 + [(2, "rain today")] * 25 + [(2, "sun")] * 5 + [(3, "today"), (3, ""), (3, None)]
    rows = [(f"2023-03-{day:02}T10:00:00+00:00", text) for day, text in texts] + [("unknown", "rain")]
    found = {(r["date"].day, r["word"]): r for r in day_keywords_of(spark.createDataFrame(rows, "date STRING, content STRING")).collect()}
    posts = [(day, set(text.lower().split())) for day, text in texts if text is not None]
    days, expected = Counter(day for day, _ in posts), {}
    for day, size in days.items():
        for word in {w for _, ws in posts for w in ws}:
            a = sum(d == day and word in ws for d, ws in posts)
            b = sum(d != day and word in ws for d, ws in posts)
            n, cells = len(posts), [[a, b], [size - a, len(posts) - size - b]]
            score = 2 * sum(o * math.log(o * n / (sum(row) * (cells[0][j] + cells[1][j]))) for row in cells for j, o in enumerate(row) if o)
            if a / size > b / (n - size) and score >= 10.83:
                expected[day, word] = (a, b, pytest.approx(score))
    assert {k: (r["day_posts"], r["other_posts"], r["score"]) for k, r in found.items()} == expected and expected


def test_the_score_takes_counts_of_ten_billion(spark):
    cells = [20_000_000_000, 10_000_000_000, 30_000_000_000, 40_000_000_000]
    score = spark.range(1).select(log_likelihood_ratio(*(F.lit(cell) for cell in cells))).first()[0]
    small = spark.range(1).select(log_likelihood_ratio(*(F.lit(cell // 10**10) for cell in cells))).first()[0]
    assert score == pytest.approx(small * 10**10)
