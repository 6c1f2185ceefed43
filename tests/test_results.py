"""Stored tables that are replaced while something fails, and schemas found in landed records. All posts are made up."""

from __future__ import annotations

import pytest
from postpulse.plans.reports import archives_to_reports
from postpulse.sources.landed import records_of


def test_a_schema_is_found_in_the_records(spark):
    lines = ['{"id":1,"user":{"name":"ann","more":{"x":1.50}},"tags":["a"],"odd":5,"none":null}',
             '{"id":2.5,"user":{"name":null,"flag":true},"tags":[],"odd":{"k": 1.0},"late":[{"n":1},{"m":"x"}]}', '{"id":3', "", "[1]", '{"odd":"text"}']
    found = records_of(spark.createDataFrame([(line,) for line in lines], "line STRING"), schema=None)
    assert found.schema.simpleString() == (
        "struct<id:double,late:array<struct<m:string,n:bigint>>,none:string,odd:string,tags:array<string>,"
        "user:struct<flag:boolean,more:struct<x:double>,name:string>>"
    )
    rows = found.collect()
    assert len(rows) == 5 and sum(all(value is None for value in row) for row in rows) == 2
    assert {row["odd"] for row in rows} == {"5", '{"k":1.0}', "text", None}
    assert records_of(spark.createDataFrame([("[1]",)], "line STRING"), schema=None).columns == []
