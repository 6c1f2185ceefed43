"""Keep the current version of every record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(
    df: DataFrame,
    key: str = "id",
    order: Sequence[str] = ("landed_at", "archive"),
) -> DataFrame:
    """One row per ``key``: the row that is greatest by ``order``, whole and unmerged.

    Planned as a grouped ``max_by`` rather than a ranking window: the partial
    aggregate keeps one candidate per key in each input task, so a post landed
    thousands of times never lands in one task as a whole group. Rows with a
    null ``key`` are kept as one group, like any other value.
    """
    columns = df.columns
    latest = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(key).agg(latest.alias("_row")).select("_row.*")
