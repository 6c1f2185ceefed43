"""What made a day different: the words that its posts used more than those of other days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import post_day
from postpulse.sources.tables import tweets

#: White space of any script, with the separators that Unicode counts as white space.
_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+"
#: The log-likelihood ratio at a significance of 0.001.
LEAST_SCORE = 10.83


def log_likelihood_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """The ratio of a 2x2 table with rows ``(a, b)`` and ``(c, d)``; an empty cell adds nothing."""
    a, b, c, d = (cell.cast("double") for cell in (a, b, c, d))
    total = a + b + c + d
    cells = ((a, a + b, a + c), (b, a + b, b + d), (c, c + d, a + c), (d, c + d, b + d))
    return 2 * sum((F.when(o > 0, o * F.log(o * total / (row * column))).otherwise(0.0) for o, row, column in cells), F.lit(0.0))


def day_keywords_of(posts: DataFrame) -> DataFrame:
    """``(date, word, day_posts, other_posts, score)`` for the words that are typical of a UTC day.

    A post counts once for each different word, lower-cased and split at white
    space. Counts are summed per day and word before anything is joined.
    """
    dated = posts.where(F.col("content").isNotNull()).select(post_day("date").alias("date"), "content").where("date IS NOT NULL")
    words = F.array_distinct(F.array_remove(F.split(F.lower("content"), _SPACE), ""))
    used = dated.select("date", F.explode(words).alias("word")).groupBy("date", "word").agg(F.count("*").alias("day_posts"))
    all_days = used.groupBy("word").agg(F.sum("day_posts").alias("posts"))
    sizes = dated.groupBy("date").agg(F.count("*").alias("day_rows"))
    rows = sizes.agg(F.sum("day_rows").alias("rows"))
    table = used.join(all_days, "word").join(sizes.join(F.broadcast(rows)), "date")  # rows is a single number
    # Products of counts outgrow whole numbers in large tables.
    day, other, day_rows, rows = (c.cast("double") for c in (F.col("day_posts"), F.col("posts") - F.col("day_posts"), F.col("day_rows"), F.col("rows")))
    other_rows = rows - day_rows
    scored = table.where(day * other_rows > other * day_rows).select(
        "date", "word", "day_posts", (F.col("posts") - F.col("day_posts")).alias("other_posts"),
        log_likelihood_ratio(day, other, day_rows - day, other_rows - other).alias("score"),
    )
    return scored.where(F.col("score") >= LEAST_SCORE)


def day_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_keywords_of(tweets(spark, data_dir))
