"""Grouped counts, token flattening and top-k rankings.

Every count here is a hash aggregate with a partial (map-side) step, so a key
that holds a third of the rows is reduced inside each input task before the
shuffle. Top-k orders by the measure and then by the key, which makes ties
deterministic; ``orderBy`` directly before ``limit`` plans as
``TakeOrderedAndProject`` (no global sort), and a ranking per group plans as a
``WindowGroupLimit`` that trims each group before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key combination, as ``keys + [name BIGINT]``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _ordering(measure: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties go to the smaller key."""
    return df.orderBy(*_ordering(measure, keys)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    measure: str,
    keys: Sequence[str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` largest rows of each group, numbered 1..k in ``rank``."""
    window = Window.partitionBy(*group).orderBy(*_ordering(measure, keys))
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def explode_tokens(
    df: DataFrame,
    tokens: Column,
    name: str,
    keep: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """One row per array element (none for an empty or null array).

    With ``position`` the 1-based place of the element in its array is kept.
    """
    if position is None:
        return df.select(*keep, F.explode(tokens).alias(name))
    flat = df.select(*keep, F.posexplode(tokens).alias("_pos", name))
    return flat.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), name)


def token_tallies(tokens: Column) -> Column:
    """For one row's token array, an array of ``struct(token, n)``: each distinct
    token with its number of occurrences in the row.

    Flattening this instead of the raw tokens lets one aggregation count both
    occurrences (``sum(n)``) and rows holding the token (``count(*)``) without
    needing a row identity. Pass a column computed in an earlier projection:
    an expression captured inside a lambda is evaluated again for every
    element, which would rerun the extraction once per token.
    """
    distinct = F.array_distinct(tokens)
    return F.transform(
        distinct,
        lambda t: F.struct(
            t.alias("token"),
            F.size(F.filter(tokens, lambda x: x == t)).cast("long").alias("n"),
        ),
    )
