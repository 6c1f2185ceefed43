"""The whole run on a daily schedule, with a history of what the reports said.

Each run lands the archives that arrived on its day and adds their counts to a
ledger: one partition of partial counts for each day of arrival. The reports come
from the ledger's sums, so no earlier archive is opened or counted again. Every
step replaces only what belongs to the run's own day, so a run can be repeated,
also after it was stopped half-way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import emojis, mentions, post_day, utc_day
from postpulse.operators import group_leaders, top_k_per_group
from postpulse.plans.reports import BUSIEST_DAYS, REPORTS, TOP_EMOJIS, TOP_MENTIONS
from postpulse.session import Workspace, scratch_path
from postpulse.sources.archives import expand_archives, is_archive
from postpulse.sources.landed import records_of
from postpulse.sources.results import read_result, result_path, write_results
from postpulse.sources.tables import read_table

COUNTS = "report STRING, item STRING, username STRING, n BIGINT"
HISTORY = "report STRING, rank INT, item STRING, username STRING, count BIGINT"


def partial_counts(records: DataFrame) -> DataFrame:
    """What all three reports need to know of some records, as counts that can be added up.

    For the busiest days these are posts per day and author, for the others
    occurrences per emoji and mention.
    """
    nobody, nothing = F.lit(None).cast("string"), F.array().cast(f"array<struct<{COUNTS.rpartition(',')[0]}>>")

    def cell(report: str, item: Column, username: Column = nobody) -> Column:
        return F.struct(F.lit(report).alias("report"), item.alias("item"), username.alias("username"))

    parsed = records.select(
        post_day("date").cast("string").alias("day"), F.col("user.username").alias("username"),
        emojis("content").alias("emojis"), mentions("content").alias("mentions"),
    )
    cells = F.concat(
        F.when(F.col("day").isNotNull(), F.array(cell(BUSIEST_DAYS, F.col("day"), F.col("username")))).otherwise(nothing),
        F.coalesce(F.transform("emojis", lambda e: cell(TOP_EMOJIS, e)), nothing),
        F.coalesce(F.transform("mentions", lambda m: cell(TOP_MENTIONS, m)), nothing),
    )
    found = parsed.select(F.explode(cells).alias("cell")).select("cell.*")
    return found.groupBy("report", "item", "username").agg(F.count("*").alias("n"))


def rank_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items of each report with the highest counts, and each day's most active author.

    Equal counts go to the smaller item or username; a null username comes last.
    """
    summed = counts.groupBy("report", "item", "username").agg(F.sum("n").alias("n"))
    keyed = summed.withColumn("key", F.struct("report", "item"))
    items = group_leaders(keyed, "key", "username", "n", total="count").select("key.report", "key.item", "username", "count")
    return top_k_per_group(items, ["report"], "count", ["item"], k).select("report", "rank", "item", "username", "count")


def _replace_day(df: DataFrame, path: str, column: str, day: dt.date) -> None:
    """Replace one day's partition of the table at ``path``; one without rows is emptied."""
    df.write.mode("overwrite").parquet(f"{path}/{column}={day}")


def _days(spark: SparkSession, path: str, schema: str, column: str) -> DataFrame:
    return spark.read.schema(f"{schema}, {column} DATE").parquet(path)


def run_day(files: DataFrame, home: str, day: dt.date, k: int = 10) -> None:
    """Land the archives among ``files`` that arrived on the UTC day ``day`` and bring the reports up to date.

    ``files`` is a ``binaryFile`` listing. Under ``home``, ``landed`` takes the JSON Lines,
    ``counts`` the ledger, ``history`` the reports of every run, and ``output`` the three
    current reports, which are replaced together as the last step. They are those of the latest
    day that was run, so repeating an earlier day doesn't turn them back.
    """
    spark = files.sparkSession
    arrived = files.where(is_archive("path") & (utc_day("modificationTime") == F.lit(day)))
    space = Workspace(spark, "daily-run")
    lines = space.store(expand_archives(arrived).select("line"))
    lines.write.mode("overwrite").text(f"{home}/landed/arrived={day}")
    _replace_day(partial_counts(records_of(lines)), f"{home}/counts", "arrived", day)
    space.drop(lines)
    known = _days(spark, f"{home}/counts", COUNTS, "arrived").where(F.col("arrived") <= F.lit(day))
    _replace_day(rank_counts(known, k).coalesce(1), f"{home}/history", "run_day", day)
    history = report_history(spark, home)
    latest = history.where(F.col("run_day") == F.lit(max(day, last_run(spark, home) or day))).drop("run_day")
    write_results({result_path(home, name): latest.where(F.col("report") == name).drop("report").coalesce(1) for name in REPORTS})


def last_run(spark: SparkSession, home: str) -> dt.date | None:
    """The latest day that has a report in the history."""
    return report_history(spark, home).agg(F.max("run_day")).first()[0]


def report_history(spark: SparkSession, home: str) -> DataFrame:
    """What the reports said on each day, if any was run: ``(run_day, report, rank, item, username, count)``."""
    try:
        history = _days(spark, f"{home}/history", HISTORY, "run_day")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        history = spark.createDataFrame([], f"{HISTORY}, run_day DATE")
    return history.select("run_day", "report", "rank", "item", "username", "count")


def current_report(spark: SparkSession, home: str, name: str) -> DataFrame:
    """One of the three current reports: ``(rank, item, username, count)``."""
    return read_result(spark, result_path(home, name))


def run_days(files: DataFrame, home: str, k: int = 10) -> DataFrame:
    """One run for every day from the archives' first to their last, continued after the last run that ended.

    Returns the history.
    """
    spark = files.sparkSession
    arrivals = files.where(is_archive("path")).select(utc_day("modificationTime").alias("day"))
    first, last = arrivals.agg(F.min("day"), F.max("day")).first()
    done = last_run(spark, home)
    while first is not None and first <= last:
        if done is None or first >= done:  # the last one may have stopped before its reports were replaced
            run_day(files, home, first, k)
        first += dt.timedelta(days=1)
    return report_history(spark, home)


def scheduled_archive_reports(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """A run for each day on which the archives of ``drop_files`` may have arrived; returns the history."""
    return run_days(read_table(spark, data_dir, "drop_files"), home or scratch_path(spark, "daily"))
