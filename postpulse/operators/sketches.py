"""Small-memory summaries with stated error bounds, built from native aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_min_estimates(
    items: DataFrame,
    item: str,
    candidates: DataFrame,
    epsilon: float = 0.0005,
    delta: float = 0.001,
    seed: int = 7,
) -> DataFrame:
    """Count-min sketch estimates for ``candidates`` (one column ``item``).

    The sketch is a table of ``depth x width`` counters (width = e/epsilon,
    depth = ln(1/delta)) filled by one grouped count; each task's partial
    aggregate holds at most that many counters, whatever the number of
    distinct items. For every candidate the estimate is the smallest of its
    ``depth`` counters: never below the true count, and above it by at most
    ``epsilon`` x (total items) with probability ``1 - delta``.
    Returns ``(item, estimate)``.
    """
    width = int(math.ceil(math.e / epsilon))
    depth = int(math.ceil(math.log(1.0 / delta)))
    rows = F.sequence(F.lit(0), F.lit(depth - 1))

    def bucket(value: Column, row: Column) -> Column:
        return F.pmod(F.xxhash64(value, row, F.lit(seed)), F.lit(width))

    cells = items.select(F.explode(rows).alias("row"), F.col(item).alias("_v")).select(
        "row", bucket(F.col("_v"), F.col("row")).alias("cell")
    )
    counters = cells.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("n"))
    probes = candidates.select(F.col(item), F.explode(rows).alias("row")).withColumn(
        "cell", bucket(F.col(item), F.col("row"))
    )
    hits = probes.join(counters, ["row", "cell"], "left")
    return hits.groupBy(item).agg(F.min(F.coalesce("n", F.lit(0))).alias("estimate"))


def frequent_candidates(items: DataFrame, item: str, k: int = 1000, tracked: int = 20000) -> DataFrame:
    """Up to ``k`` frequent items from a frequent-items sketch (``approx_top_k``)."""
    top = items.agg(F.expr(f"approx_top_k(`{item}`, {k}, {tracked})").alias("t"))
    return top.select(F.explode("t").alias("x")).select(F.col("x.item").alias(item))
