"""Near-duplicate posts against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import itertools

from postpulse.plans.similarity import near_duplicate_posts_of
from postpulse.session import Workspace

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def _runs(text: str) -> set[str]:
    words = text.lower().split()
    return {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def _texts() -> list[str]:
    """Made-up posts: copies, texts that differ in one or two words, and very short ones."""
    base = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(4)]
    longer = " ".join(f"word{i}" for i in range(40))
    changed = [longer.replace(f"word{i} ", "other ") for i in (0, 1, 20)] + [longer + " tail", longer + " tail end more"]
    return [*base, *base, base[0] + " thirteen", "Hi", "hi", "hi there", "", "  ", longer, *changed]


def test_every_near_duplicate_pair_of_different_authors_is_found(spark):
    day = dt.datetime(2023, 3, 1)
    posts = [(i, i % 3 or None, text, day, "a") for i, text in enumerate(_texts() * 3)]
    rows = [(i, (user,), text, landed, archive) for i, user, text, landed, archive in posts]
    rows += [(900, (5,), None, day, "a"), (None, (5,), "hi", day, "a"), rows[0]]
    schema = "id BIGINT, user STRUCT<id: BIGINT>, content STRING, landed_at TIMESTAMP, archive STRING"
    want = {}
    for (a, ua, ta, *_), (b, ub, tb, *_) in itertools.combinations(posts, 2):
        x, y = _runs(ta), _runs(tb)
        if ua and ub and ua != ub and x and y and len(x & y) / len(x | y) >= 0.8:
            want[a, b] = len(x & y) / len(x | y)
    found = near_duplicate_posts_of(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(want)
    assert {(r["id_a"], r["id_b"]): r["similarity"] for r in found} == want


def test_pairs_of_copies_are_not_stored(spark, monkeypatch):
    stored, store = [], Workspace.store

    def counted(space, df):
        copy = store(space, df)
        stored.append(copy.count())
        return copy

    monkeypatch.setattr(Workspace, "store", counted)
    rows = [(i, (i,), "the same words for all", dt.datetime(2023, 3, 1), "a") for i in range(200)]
    schema = "id BIGINT, user STRUCT<id: BIGINT>, content STRING, landed_at TIMESTAMP, archive STRING"
    found = near_duplicate_posts_of(spark.createDataFrame(rows, schema))
    assert found.count() == 200 * 199 // 2
    assert max(stored) <= 200
