"""Shards, exact search, running totals and near copies against brute force."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postpulse.llm import top_k as search
from postpulse.llm.near_copies import drop_near_copies, fingerprint, near_copy_groups, simhash
from postpulse.llm.running import with_total_before
from postpulse.llm.shards import greedy_starts, minimax_cuts, shard_rows, smallest_capacity
from postpulse.llm.top_k import top_k

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_running_total_follows_the_order_over_all_runs(spark):
    rows = [(g, i // 3, i, v) for g in (None, "a") for i, v in enumerate([5, 1, 7, 2, 2, 9, 4])]
    df = spark.createDataFrame(rows, "g STRING, stretch INT, i INT, v INT")
    out = with_total_before(df, ["g"], "stretch", ["i"], F.col("v"), "before").orderBy("g", "i").collect()
    assert [r["before"] for r in out] == 2 * [0, 5, 6, 13, 15, 17, 26]


def test_greedy_filling_and_capacity_by_hand():
    totals = [0, *accumulate([4, 3, 3, 2, 6])]
    assert greedy_starts(totals, 7, 3) == [0, 2, 4]
    assert greedy_starts(totals, 6, 3) is None
    assert smallest_capacity(totals, 6, 3) == 7


@pytest.mark.parametrize("groups,shards", [(700, 24), (30, 24), (3, 5), (0, 4)])
def test_cuts_have_the_smallest_feasible_capacity(spark, groups, shards):
    random = np.random.default_rng(groups)
    rows = [(int(k), int(s)) for k, s in zip(random.integers(-(2**63), 2**63 - 1, groups), random.integers(1, 900, groups))]
    cuts = minimax_cuts(spark.createDataFrame(rows, "key BIGINT, size BIGINT"), shards)
    sizes = np.zeros(shards, dtype=int)
    for key, size in rows:
        sizes[sum(key >= c for c in cuts)] += size
    totals = [0, *accumulate(s for _, s in sorted(rows))]
    low = max([1, math.ceil(totals[-1] / shards), *(s for _, s in rows)])
    assert sizes.max(initial=0) <= smallest_capacity(totals, low, shards)
    assert sizes.sum() == totals[-1]


def test_shards_keep_groups_whole_and_slots_gapless(spark):
    # One group holds a third of all rows; some rows repeat exactly.
    rows = [(7 if i % 3 == 0 else i // 2, 10) for i in range(600)]
    out = shard_rows(spark.createDataFrame(rows, "key BIGINT, size BIGINT").repartition(5), 4).toPandas()
    assert len(out) == 600 and out.groupby("key").shard.nunique().max() == 1
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    others = out[out.key != 7].groupby("shard")["size"].sum()
    assert len(others) == 3 and others.max() - others.min() <= 60


def test_top_k_equals_brute_force_with_ties_repeats_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VECTORS", 40)
    random = np.random.default_rng(1)
    rows = [(i, [int(x) for x in random.integers(-3, 4, 6)]) for i in range(150)]
    rows += [(20, rows[20][1]), (500, [0] * 6), (520, [1, 2]), (521, [3, 4]), (540, [])]
    df = spark.createDataFrame(rows, "id BIGINT, vector ARRAY<BIGINT>")
    got = {}
    for r in top_k(df, F.col("id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for place, (query, vector) in enumerate(rows):
        if query % 20 == 0 and query != 20:
            others = [(i, int(np.dot(vector, v))) for at, (i, v) in enumerate(rows) if at != place and len(v) == len(vector)]
            assert got.get(query, []) == sorted(others, key=lambda x: (-x[1], x[0]))[:5]
    assert len(got[20]) == 10  # the repeated row asks too


def test_top_k_stays_exact_for_large_components(spark):
    rows = [(0, [2**29, 1]), (1, [2**29, 0]), (2, [2**29, 1]), (3, [-(2**29), 5])]
    out = top_k(spark.createDataFrame(rows, "id BIGINT, vector ARRAY<BIGINT>"), F.col("id") == 0, 3).orderBy("rank")
    assert [(r["vec_id"], r["score"]) for r in out.collect()] == [(2, 2**58 + 1), (1, 2**58), (3, -(2**58) + 5)]


def test_top_k_stays_exact_for_a_query_much_larger_than_other_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_VECTORS", 40)
    random = np.random.default_rng(4)
    rows = [(i, [int(x) for x in random.integers(-37, 38, 16)]) for i in range(1, 200)]
    query = [int(x) for x in random.integers(6_000_000, 6_800_000, 16)]
    out = top_k(spark.createDataFrame([(0, query), *rows], "id BIGINT, vector ARRAY<BIGINT>"), F.col("id") == 0, 50).orderBy("rank")
    expected = sorted(((i, int(np.dot(query, v))) for i, v in rows), key=lambda x: (-x[1], x[0]))[:50]
    assert [(r["vec_id"], r["score"]) for r in out.collect()] == expected


def test_queries_of_different_lengths_have_their_own_ranks(spark):
    rows = [(i, [i] * (2 + i % 2)) for i in range(1, 31)]
    out = top_k(spark.createDataFrame(rows, "id BIGINT, vector ARRAY<BIGINT>"), F.lit(True), 5).toPandas()
    ranks = out.groupby("query_id")["rank"].apply(sorted)
    assert len(ranks) == 30 and all(own == [1, 2, 3, 4, 5] for own in ranks)


def test_simhash_by_definition():
    text = "One two  THREE\tfour five one two three four É"
    words = ["one", "two", "three", "four", "five", "one", "two", "three", "four", "É"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(7)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 7)
    assert simhash(text.encode(), 4) % 2**64 == bits
    assert simhash(b" \n", 4) == 0
    assert simhash(b"a b", 4) % 2**64 == xxhash.xxh64_intdigest(b"a b", 42)


def test_near_copy_groups_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = [int(x) for x in random.integers(-(2**63), 2**63 - 1, 30)]
    prints = []
    for centre in centres:
        for _ in range(int(random.integers(1, 12))):
            prints.append(centre ^ sum({1 << int(b) for b in random.integers(0, 63, int(random.integers(0, 5)))}))
    # A dense group: far more near fingerprints at one anchor than are compared at once.
    prints += [centres[0] ^ (1 << a) ^ (1 << b) for a in range(40, 60) for b in range(a)]
    rows = [(1000 - i, p) for i, p in enumerate(prints)]
    found = near_copy_groups(spark.createDataFrame(rows, "id BIGINT, print BIGINT"))
    got = {r["id"]: r["component_id"] for r in found.collect()}
    expected = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, p in rows:
            for j, q in rows:
                if expected[i] > expected[j] and ((p ^ q) % 2**64).bit_count() <= 4:
                    expected[i], changed = expected[j], True
    assert got == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text, "en", "s", 1), (1, text, "en", "s", 1), (2, text.upper().lower(), None, "s", 1), (3, "other words", "en", None, 2), (None, None, None, None, None), (4, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = drop_near_copies(spark, docs, "").collect()
    assert len(kept) == 3 and kept[0].asDict().keys() == set(docs.columns)
    assert drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_fingerprint_of_null_text(spark):
    assert spark.sql("SELECT CAST(NULL AS STRING) AS text").select(fingerprint(F.col("text"))).first()[0] == 0
