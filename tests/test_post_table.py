"""Typed post tables and the field inventory. All records here are made up for the tests."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import pytest

from postpulse.plans.fields import landed_field_inventory_of

LINES = [
    '{"id": 1, "content": "a\\n\\u00e9", "user": {"id": 7, "username": "Ann"}, "hashtags": ["x", 2, null, "x"]}',
    '{"id": 2.0, "ID": 5, "content": 3, "user": "Ann", "hashtags": "x", "coordinates": {"longitude": 1, "latitude": 1.5}}',
    '{"id": 99999999999999999999, "likeCount": 1e2, "coordinates": {"longitude": 1e2, "latitude": "1"}, "lang": null}',
    "",
    '{"id": 4} tail',
    '{"id": 5',
    "[1]",
    "{}",
]


def _zip(lines: list[str]) -> bytearray:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("p.json", "\n".join(lines))
    return bytearray(data.getvalue())


def test_field_inventory_counts_records(spark):
    lines = [*LINES, '{"n": NaN}', None, json.dumps({"a": [[1, 2], {"b": True}], "\ud800": 1})]
    frame = spark.createDataFrame([(line,) for line in lines], "line STRING")
    found = {(r["field"], r["type"]): r["records"] for r in landed_field_inventory_of(frame).collect()}
    assert found["id", "integer"] == 2
    assert found["id", "number"] == found["ID", "integer"] == found["lang", "null"] == 1
    assert found["hashtags[]", "string"] == found["hashtags[]", "null"] == found["hashtags[]", "integer"] == 1
    assert found["user", "object"] == found["user", "string"] == found["user.id", "integer"] == 1
    assert found["a[]", "list"] == found["a[][]", "integer"] == found["a[].b", "boolean"] == found["?", "integer"] == 1
    assert not any(field == "n" for field, _ in found)
