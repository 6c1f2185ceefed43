"""Which fields the landed JSON has, of which types, and in how many records.

The inventory helps to choose a read schema and shows when the source changes.
Records may nest to any depth, which no fixed schema can describe, so each
line is walked in Python; every task adds up its own counts before the shuffle.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import landed_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "list", type(None): "null"}


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def fields_of(line: str) -> set[tuple[str, str]]:
    """``(field, type)`` of every value in a record; empty if the line is not one JSON object.

    The names that lead to a value are joined by '.', and '[]' stands for the elements of a list.
    """
    try:
        # Only the type of a number counts, so numbers of any length are read as 0.
        record = json.loads(line, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_reject)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(record, dict):
        return set()
    found, open_values = set(), [("", record)]
    while open_values:
        name, value = open_values.pop()
        if name:
            found.add((name, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += [(f"{name}.{key}" if name else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            open_values += [(f"{name}[]", inner) for inner in value]
    return found


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(pair for line in batch["line"].dropna() for pair in fields_of(line))
        # Half of a surrogate pair can stand in JSON, but not in UTF-8.
        names = [name.encode("utf-8", "replace").decode() for name, _ in counts]
        if counts:
            yield pd.DataFrame({"field": names, "type": [kind for _, kind in counts], "records": list(counts.values())})


def landed_field_inventory_of(lines: DataFrame) -> DataFrame:
    """``(field, type, records)`` for the JSON objects among the rows of ``line``."""
    counts = lines.select("line").mapInPandas(_count, "field STRING, type STRING, records BIGINT")
    return counts.groupBy("field", "type").agg(F.sum("records").alias("records"))


def landed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_field_inventory_of(landed_lines(spark, data_dir))
