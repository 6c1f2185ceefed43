"""Token and day rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.functions import emojis, mentions, post_day
from postpulse.plans.days import busiest_days_of

TEXTS = [
    ("🙏🙏 ok 🚜", ["🙏", "🙏", "🚜"], []),
    ("🇮🇳", ["🇮", "🇳"], []),
    ("🙏🏽", ["🙏", "🏽"], []),
    ("\U0001F468‍\U0001F33E", ["\U0001F468", "\U0001F33E"], []),
    ("❤️ ✊ 🤔 🥰", [], []),
    ("@Ana @ana @Ana", [], ["@Ana", "@ana", "@Ana"]),
    ("bob@mail.example", [], ["@mail"]),
    ("@@x @a@b @ @a_1's", [], ["@x", "@a", "@b", "@a_1"]),
    ("@josé @किसान @x²", [], ["@josé", "@क", "@x²"]),
    ("@josé x", [], ["@jose"]),
    ("", [], []),
]


def test_emoji_and_mention_tokens(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXTS] + [(None,)], "content string")
    rows = df.select(emojis("content").alias("e"), mentions("content").alias("m")).collect()
    for (text, want_e, want_m), row in zip(TEXTS, rows):
        assert row["e"] == want_e, text
        assert row["m"] == want_m, text
    assert rows[-1]["e"] is None and rows[-1]["m"] is None


DATES = [
    ("2021-02-12T10:00:00+00:00", dt.date(2021, 2, 12)),
    ("2021-02-12T10:00:00Z", dt.date(2021, 2, 12)),
    ("2021-02-13T02:00:00+05:30", dt.date(2021, 2, 12)),
    ("2021-02-12T22:00:00-05:00", dt.date(2021, 2, 13)),
    ("2021-02-12T10:00:00.123+00:00", None),
    ("2021-02-30T10:00:00+00:00", None),
    ("2021-02-12", None),
    ("junk", None),
    ("", None),
    (None, None),
    ("2021-02-12T10:00:00+00:00 x", dt.date(2021, 2, 12)),
    ("2021-2-3T10:00:00+00:00", dt.date(2021, 2, 3)),
    ("2021-02-12T24:00:00+00:00", None),
]


def test_post_day_independent_of_session_zone(spark):
    df = spark.createDataFrame(DATES, "date string, want date")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for row in df.select("date", "want", post_day("date").alias("got")).collect():
                assert row["got"] == row["want"], (zone, row["date"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_busiest_days_ties_and_null_authors(spark):
    def post(day, user):
        return (f"2021-03-{day:02d}T12:00:00+00:00", None if user is None else (user,))

    rows = (
        [post(1, "bo")] * 2 + [post(1, "ana")] * 2 + [post(1, "cy")]
        + [post(2, "cy")] * 4
        + [post(3, None)] * 3 + [post(3, "ana")]
        + [post(4, None), post(4, "bo")]
        + [("not a date", ("ana",))] * 9
    )
    df = spark.createDataFrame(rows, "date string, user struct<username: string>")
    got = [(r["date"].day, r["username"]) for r in busiest_days_of(df).collect()]
    assert got == [(1, "ana"), (2, "cy"), (3, None), (4, "bo")]
    assert busiest_days_of(df.where(F.lit(False))).count() == 0
