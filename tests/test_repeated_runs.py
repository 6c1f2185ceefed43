"""Landing and reports that run again, fail part-way, or read what a stream has landed."""

from __future__ import annotations

import json
import zipfile
from datetime import datetime, timezone

import pytest

from postpulse.plans.learning import numbered
from postpulse.plans.reports import archives_to_reports, busiest_days_report, top_emojis_report, top_mentions_report
from postpulse.session import Workspace
from postpulse.sources.landed import records_of
from postpulse.streaming.posts import stream_daily_counts_late_cutoff


def write_archive(path, days):
    """A ZIP of made-up posts, one for each of the given days of March."""
    posts = [{"id": d, "date": f"2023-03-{d:02}T10:00:00+00:00", "content": "hi @ann \U0001f600", "user": {"username": "bo"}} for d in days]
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("posts.json", "\n".join(json.dumps(p) for p in posts))


def test_only_whole_json_objects_with_fitting_types_give_fields(spark):
    lines = ['{"id":1,"date":"d","content":"c","user":{"username":"u"}}', '{"id":2,"content":"a"} junk', '{"id":3,"date":5,"content":{"a":1}}',
             '{"id":4},{"id":5}', "[1]", '{"id":6,"user":{"username":7}}', "{}", '{"id":7}]', '{"id":8,"id":9}', '{"id":"1"}']
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    found = [(r["id"], r["date"], r["content"], r["user"] and r["user"]["username"]) for r in records_of(df).collect()]
    nothing = (None, None, None, None)
    repeated = (9, None, None, None)  # the last value of a name counts
    assert found == [(1, "d", "c", "u"), nothing, (3, None, None, None), nothing, nothing, (6, None, None, None), nothing, nothing, repeated, nothing]


def test_a_caller_may_ask_for_other_fields(spark):
    df = spark.createDataFrame([('{"likeCount":3,"content":"x"}',)], "line STRING")
    assert [tuple(r) for r in records_of(df, schema="likeCount BIGINT, lang STRING").collect()] == [(3, None)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_late_cutoff_is_the_same_in_every_session_zone(spark, tmp_path, zone):
    day_end = datetime(2023, 3, 2, tzinfo=timezone.utc).timestamp()
    rows = [("2023-03-01T12:00:00+00:00", day_end + hours * 3600) for hours in (1, 47.5, 48.5)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        table = spark.createDataFrame(rows, "date STRING, at DOUBLE").selectExpr("date", "timestamp_seconds(at) AS landed_at")
        table.write.parquet(str(tmp_path / "rows"))
        stream = spark.readStream.schema(table.schema).parquet(str(tmp_path / "rows"))
        counts = stream_daily_counts_late_cutoff(stream, str(tmp_path / "result"), str(tmp_path / "progress")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r["posts"], r["dropped"]) for r in counts] == [(2, 1)]


def test_numbers_have_no_gaps(spark):
    stored = Workspace(spark, "numbers").store(spark.range(100).repartition(7))
    assert sorted(r["number"] for r in numbered(stored).collect()) == list(range(100))
