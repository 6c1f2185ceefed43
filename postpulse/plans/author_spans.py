"""How many different authors posted in any span of days, from one small stored summary per day.

A day's summary holds its number of posts and a HyperLogLog sketch of its
authors, which never grows beyond 16 KB. Sketches can be united, and uniting a day
twice changes nothing. So every span is answered by two overlapping blocks of
1, 2, 4, 8, ... days that were united once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import post_day
from postpulse.sources.results import read_result, write_result

#: 2**14 registers: a standard error of 0.8 %.
REGISTER_BITS = 14


def summarise_days(posts: DataFrame) -> DataFrame:
    """``(day, posts, authors)`` with a sketch of the author ids; rows without a day or an author are left out."""
    known = posts.select(post_day("date").alias("day"), F.col("user.id").alias("user_id")).dropna()
    return known.groupBy("day").agg(F.count("*").alias("posts"), F.hll_sketch_agg("user_id", REGISTER_BITS).alias("authors"))


def add_to_summaries(posts: DataFrame, path: str) -> DataFrame:
    """Add posts to the summaries stored at ``path``, which are created if there are none; returns them.

    Posts that come late change only the summary of their day. Authors can be added
    again without effect; the number of posts grows each time.
    """
    spark = posts.sparkSession
    summaries = summarise_days(posts)
    try:
        summaries = read_result(spark, path).unionByName(summaries)
    except AnalysisException:
        pass  # nothing is stored yet
    merged = summaries.groupBy("day").agg(F.sum("posts").alias("posts"), F.hll_union_agg("authors").alias("authors"))
    write_result(merged.coalesce(1), path)
    return read_result(spark, path)


def authors_over_spans(summaries: DataFrame) -> DataFrame:
    """``(from_day, to_day, posts, authors)`` for every pair of summarised days, single days included.

    The summaries are as few as the days of the calendar, so they are put in order in one task.
    """
    in_order = Window.orderBy("day")
    days = summaries.select(
        "day", "posts", "authors", F.row_number().over(in_order).alias("place"), F.sum("posts").over(in_order).alias("so_far")
    )
    levels = max(summaries.count(), 1).bit_length()
    blocks = days.withColumn("block_0", F.col("authors"))
    for level in range(1, levels):
        half = F.col(f"block_{level - 1}")
        blocks = blocks.withColumn(f"block_{level}", F.hll_union(half, F.lead(half, 1 << (level - 1)).over(in_order)))
    blocks = blocks.select("place", F.posexplode(F.array(*(f"block_{i}" for i in range(levels)))).alias("level", "block"))

    ends = days.select(F.col("day").alias("to_day"), F.col("place").alias("last"), F.col("so_far").alias("until"))
    starts = days.select("day", "place", (F.col("so_far") - F.col("posts")).alias("before"))
    pairs = ends.select("*", F.explode(F.sequence(F.lit(1), "last")).alias("place")).join(starts, "place")
    level = F.length(F.bin(F.col("last") - F.col("place") + 1)) - 1
    spans = pairs.withColumn("level", level).withColumn("second", F.expr("last + 1 - shiftleft(1, level)"))
    second = blocks.select(F.col("place").alias("second"), "level", F.col("block").alias("second_block"))
    both = spans.join(blocks, ["level", "place"]).join(second, ["level", "second"])
    return both.select(
        F.col("day").alias("from_day"), "to_day", (F.col("until") - F.col("before")).alias("posts"),
        F.hll_sketch_estimate(F.hll_union("block", "second_block")).alias("authors"),
    )


def authors_over_any_span(batches: list[DataFrame], path: str) -> DataFrame:
    """Add batches of posts to the summaries at ``path``, one after another, and answer every span from these."""
    for posts in batches:
        add_to_summaries(posts, path)
    return authors_over_spans(read_result(batches[0].sparkSession, path))
