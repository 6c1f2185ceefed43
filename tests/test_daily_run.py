"""The daily run: repeated, stopped half-way, and against one run over everything. Archives and posts are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from postpulse.plans import daily_run
from postpulse.plans.daily_run import current_report, report_history, run_day, run_days
from tests.test_repeated_runs import write_archive

FIRST = dt.date(2023, 3, 5)
LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


@pytest.fixture
def drop(spark, tmp_path):
    rows = []
    arrivals = (("a.zip", 0, [1, 2, 2]), ("b.zip", 0, [3]), ("c.zip", 3, [1, 1, 3]), ("d.ZIP", 1, [4]), ("e.zip.part", 6, [4]))
    for name, day, posts in arrivals:
        write_archive(tmp_path / name, posts)
        content = (tmp_path / name).read_bytes()
        rows.append((name, dt.datetime(2023, 3, 5 + day, 23, 59, tzinfo=dt.timezone.utc), len(content), bytearray(content)))
    return spark.createDataFrame(rows, LISTING)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_stopped_run_leaves_the_reports_and_can_be_repeated(spark, drop, tmp_path, monkeypatch):
    home = str(tmp_path / "home")
    run_day(drop, home, FIRST)
    before = rows(current_report(spark, home, "top_emojis"))
    with monkeypatch.context() as patched:
        patched.setattr(daily_run, "write_results", lambda tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_day(drop, home, FIRST + dt.timedelta(days=3))
    assert rows(current_report(spark, home, "top_emojis")) == before
    run_days(drop, home)
    assert [row["count"] for row in current_report(spark, home, "top_emojis").collect()] == [7]
    assert report_history(spark, home).count() > 0


def test_a_drop_without_archives_has_no_history(spark, drop, tmp_path):
    assert run_days(drop.where("path = 'none'"), str(tmp_path / "home")).count() == 0
