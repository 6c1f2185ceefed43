"""Running totals over long ordered groups, without one task reading a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(df: DataFrame, group: list[str], stretch: str, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that stand before each row.

    ``stretch`` cuts a group into ordered runs of bounded size; the order is by
    ``stretch``, then by ``order``. Totals of whole runs are summed first, so a
    window only ever holds one run. ``df`` is read twice.
    """
    until_here = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = df.groupBy(*group, stretch).agg(F.sum(value).alias("_run_total"))
    before = F.coalesce(F.sum("_run_total").over(until_here.partitionBy(*group).orderBy(stretch)), F.lit(0))
    runs = runs.select(*[F.col(c).alias(f"_{c}") for c in [*group, stretch]], before.alias("_before"))
    within = F.coalesce(F.sum(value).over(until_here.partitionBy(*group, stretch).orderBy(*order)), F.lit(0))
    same = [df[c].eqNullSafe(runs[f"_{c}"]) for c in [*group, stretch]]
    joined = df.join(runs, same).withColumn(name, F.col("_before") + within)
    return joined.select(*df.columns, name)
