"""The leading member of each group, found without a ranking window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_leaders(
    counts: DataFrame,
    group: str,
    member: str,
    n: str,
    total: str = "total",
    leader_n: str = "leader_n",
) -> DataFrame:
    """Per ``group``: ``total`` = sum of ``n``, ``member`` = the member with the
    largest ``n`` and ``leader_n`` = its ``n``.

    Ties for the lead go to the smallest member, a null member losing ties.
    One hash aggregate with ``min_by`` replaces rank-filter-join, so the plan
    has a single shuffle on ``group`` after the counts.
    """
    order = F.struct((-F.col(n)).alias("neg_n"), F.col(member).isNull().alias("is_null"), F.col(member).alias("m"))
    return counts.groupBy(group).agg(
        F.sum(n).alias(total),
        F.min_by(F.col(member), order).alias(member),
        F.max(n).alias(leader_n),
    )
