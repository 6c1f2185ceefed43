"""Sketches, samples, ranks and learned reports against exact values computed here."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions import mentions, post_day
from postpulse.operators import topics
from postpulse.plans import approx, learning
from postpulse.plans.mentions import mention_edges, mention_pagerank
from postpulse.plans.posts import current_posts, sample_posts_per_day
from postpulse.sources.tables import tweets


@pytest.fixture(scope="module")
def mention_counts(spark, mid_dir) -> Counter:
    rows = tweets(spark, mid_dir).select(F.explode(mentions("content")).alias("m")).groupBy("m").count().collect()
    return Counter({r["m"]: r["count"] for r in rows})


def test_distinct_authors_are_close(spark, mid_dir):
    authors, rows = defaultdict(set), Counter()
    for r in tweets(spark, mid_dir).select(post_day("date").alias("day"), F.col("user.id").alias("author")).collect():
        if r["day"] and r["author"] is not None:
            authors[r["day"]].add(r["author"])
            rows[r["day"]] += 1
    found = approx.approx_distinct_authors_per_day(spark, mid_dir).collect()
    assert {r["date"]: r["posts"] for r in found} == rows
    for r in found:
        exact = len(authors[r["date"]])
        assert abs(r["authors"] - exact) <= (0.05 * exact if exact >= 100 else 10)


def test_distinct_and_frequent_mentions_are_close(spark, mid_dir, mention_counts):
    total = sum(mention_counts.values())
    row = approx.approx_distinct_handles(spark, mid_dir).first()
    assert row["mentions"] == total
    assert abs(row["distinct_estimate"] - len(mention_counts)) <= 0.02 * len(mention_counts)
    found = {r["username"]: r["estimate"] for r in approx.approx_mention_counts(spark, mid_dir).collect()}
    assert {m for m, n in mention_counts.items() if n >= 0.01 * total} <= set(found)
    for mention, estimate in found.items():
        assert mention_counts[mention] >= 0.005 * total
        assert 0 <= estimate - mention_counts[mention] <= 0.001 * total


def test_like_quantiles_have_nearly_the_right_rank(spark, mid_dir):
    likes = defaultdict(list)
    for r in current_posts(tweets(spark, mid_dir)).select(post_day("date").alias("day"), "likeCount").collect():
        if r["day"] and r["likeCount"] is not None:
            likes[r["day"]].append(r["likeCount"])
    found = approx.approx_like_quantiles_by_day(spark, mid_dir).collect()
    assert {r["date"]: r["posts"] for r in found} == {day: len(values) for day, values in likes.items()}
    for r in found:
        values = sorted(likes[r["date"]])
        for share, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            slack = 0.01 * len(values) + 1
            assert value in values
            assert bisect_left(values, value) - slack <= share * len(values) <= bisect_right(values, value) + slack


def test_samples_hold_a_hundred_posts_of_each_day(spark, mid_dir):
    current = {r["id"]: r for r in current_posts(tweets(spark, mid_dir)).select("id", "content", post_day("date").alias("day")).collect()}
    sizes = Counter(r["day"] for r in current.values() if r["day"])
    first, again = (sample_posts_per_day(spark, mid_dir).collect() for _ in range(2))
    assert Counter(r["date"] for r in first) == {day: min(100, n) for day, n in sizes.items()}
    assert len({r["id"] for r in first}) == len(first)
    assert all((current[r["id"]]["day"], current[r["id"]]["content"]) == (r["date"], r["content"]) for r in first)
    assert sorted(r["id"] for r in first) == sorted(r["id"] for r in again)


def test_page_rank_equals_plain_iteration(spark, small_dir):
    out = defaultdict(dict)
    found = {r["handle"]: r["rank"] for r in mention_pagerank(spark, small_dir).collect()}
    for r in mention_edges(spark, small_dir).collect():
        if r["source"] != r["target"]:
            out[r["source"]][r["target"]] = r["mentions"]
    ranks = dict.fromkeys(found, 1 / len(found))
    for _ in range(200):
        loose = sum(rank for node, rank in ranks.items() if node not in out)
        fresh = dict.fromkeys(found, (0.15 + 0.85 * loose) / len(found))
        for node, targets in out.items():
            for target, weight in targets.items():
                fresh[target] += 0.85 * ranks[node] * weight / sum(targets.values())
        ranks = fresh
    assert sum(found.values()) == pytest.approx(1, abs=1e-3)
    assert all(found[node] == pytest.approx(rank, rel=0.01) for node, rank in ranks.items())


def test_topics_cover_every_post_with_words(spark, small_dir):
    found = learning.post_topic_clusters(spark, small_dir).collect()
    assert len({r["id"] for r in found}) == len(found) > 0
    assert {r["topic"] for r in found} <= set(range(8))
    assert all(0 < r["weight"] <= 1 and 0 < len(set(r["terms"])) <= 10 for r in found)


def test_topics_of_a_long_text_settle_in_few_steps(monkeypatch):
    """Topics that are nearly alike need thousands of plain steps for a text of 2,000 words."""
    draw, steps, exp_digamma = np.random.default_rng(1), [], topics.exp_digamma
    weights, filled, prior = draw.gamma(100, 0.01, (8, 2000, 1)), np.ones((2000, 1)), np.full(8, 1 / 8)
    monkeypatch.setattr(topics, "exp_digamma", lambda x: steps.append(1) or exp_digamma(x))
    found = topics._infer(weights, filled, prior)
    assert len(steps) <= 100
    plain = np.ones((8, 1))
    for _ in range(5000):
        shares = exp_digamma(plain)
        plain = prior[:, None] + shares * np.einsum("knd,nd->kd", weights, filled / np.einsum("knd,kd->nd", weights, shares))
    assert found == pytest.approx(plain, rel=0.01, abs=0.01)


def test_topics_separate_texts_without_common_words(spark):
    """Made-up texts that take their words from one of two sets."""
    texts = [(i, [i % 2 * 10 + (i + j) % 10 for j in range(8)]) for i in range(200)]
    rows = spark.createDataFrame(texts, "id BIGINT, features ARRAY<INT>")
    model = topics.fit_topics(rows, 20, topics=2, passes=20, seed=1)
    found = {r["id"] % 2: r["topic"] for r in model.topics_of(rows).where("weight > 0.8").collect()}
    assert model.topics_of(rows).where("weight > 0.8").count() == 200
    assert set(found) == set(found.values()) == {0, 1}


def test_languages_of_held_out_posts(spark, mid_dir):
    found = learning.language_classifier(spark, mid_dir).collect()
    assert all(r["id"] % 5 == 0 for r in found)
    assert sum(r["lang"] == r["predicted"] for r in found) >= 0.85 * len(found) > 0


def test_language_model_is_fitted_on_stored_counts(spark, small_dir, tmp_path, monkeypatch):
    """Each of some fifty passes would otherwise start from the texts."""
    fitted, fit = [], learning.Pipeline.fit

    def noted(pipeline, rows):
        fitted.append((rows.columns, len(rows.inputFiles())))
        return fit(pipeline, rows)

    monkeypatch.setattr(learning.Pipeline, "fit", noted)
    learning.train_language_model(tweets(spark, small_dir), str(tmp_path / "model"))
    ((columns, files),) = fitted
    assert columns == ["lang", "counts"] and files > 0


def test_account_vectors_place_accounts_near_those_they_talk_to(spark):
    """Two made-up groups of accounts that only mention each other."""
    rows = [(f"{group}{i}",) for group in "ab" for i in range(6)]
    posts = [((name,), " ".join(f"@{other}" for (other,) in rows if other[0] == name[0])) for (name,) in rows]
    vectors = learning.author_mention_embeddings_of(spark.createDataFrame(posts, "user STRUCT<username: STRING>, content STRING"), rank=4)
    near = learning.similar_accounts(vectors, "a0", 5).collect()
    assert vectors.count() == 12
    assert {r["handle"][0] for r in near} == {"a"}
