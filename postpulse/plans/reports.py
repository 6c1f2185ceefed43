"""The stored reports: busiest days, top emojis and top mentions over landed JSON.

Each report takes the landed JSON Lines folder as its only input, computes its
ranking (malformed lines count as records with null fields) and overwrites
one result table under ``<landed folder>/output``; the stored table is read
back and returned. Errors are raised, never swallowed, and an empty result is
stored as an empty typed table.

``archives_to_reports`` is the whole run: land the archives, then, only if
landing succeeded, compute and store all three reports from what was landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans.days import busiest_days_of
from postpulse.plans.landing import land_archives
from postpulse.plans.tokens import top_emojis_of, top_mentions_of
from postpulse.session import cut_lineage
from postpulse.sources.landed import read_landed_records
from postpulse.sources.results import DEFAULT_FORMAT, read_result, result_path, write_result, write_results

BUSIEST_DAYS = "busiest_days"
BUSIEST_DAYS_CACHED = "busiest_days_cached"
TOP_EMOJIS = "top_emojis"
TOP_MENTIONS = "top_mentions"
REPORTS = (BUSIEST_DAYS, TOP_EMOJIS, TOP_MENTIONS)


def _store(spark: SparkSession, result: DataFrame, folder: str, name: str, fmt: str) -> DataFrame:
    path = result_path(folder, name)
    write_result(result, path, fmt)
    return read_result(spark, path, fmt)


def busiest_days_report(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT, k: int = 10) -> DataFrame:
    """The ``k`` busiest UTC days with their leaders, stored as ``busiest_days_result``."""
    records = read_landed_records(spark, landed_dir)
    return _store(spark, busiest_days_of(records, k), landed_dir, BUSIEST_DAYS, fmt)


def busiest_days_cached_report(
    spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT, k: int = 10
) -> DataFrame:
    """The busiest-days report for repeated runs, stored as ``busiest_days_cached_result``.

    The landed JSON is parsed once into a narrow ``(date, username)`` table
    that is persisted for the duration of the run; the ranking then reads that
    table instead of parsing JSON again. The cache is released when the result
    is stored.
    """
    records = read_landed_records(spark, landed_dir)
    narrow = records.select("date", F.struct(F.col("user.username").alias("username")).alias("user")).persist()
    try:
        return _store(spark, busiest_days_of(narrow, k), landed_dir, BUSIEST_DAYS_CACHED, fmt)
    finally:
        narrow.unpersist()


def top_emojis_report(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT, k: int = 10) -> DataFrame:
    """The ``k`` most used emojis with counts, stored as ``top_emojis_result``."""
    records = read_landed_records(spark, landed_dir)
    return _store(spark, top_emojis_of(records, k), landed_dir, TOP_EMOJIS, fmt)


def top_mentions_report(spark: SparkSession, landed_dir: str, fmt: str = DEFAULT_FORMAT, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned handles with counts, stored as ``top_mentions_result``."""
    records = read_landed_records(spark, landed_dir)
    return _store(spark, top_mentions_of(records, k), landed_dir, TOP_MENTIONS, fmt)


def reports_of(records: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The three rankings over post records, keyed by report name."""
    return {
        BUSIEST_DAYS: busiest_days_of(records, k),
        TOP_EMOJIS: top_emojis_of(records, k),
        TOP_MENTIONS: top_mentions_of(records, k),
    }


def combined_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """The three report tables as one ``(report, item, username, count)`` table."""
    days = tables[BUSIEST_DAYS].select(
        F.lit(BUSIEST_DAYS).alias("report"),
        F.date_format("date", "yyyy-MM-dd").alias("item"),
        "username",
        F.lit(None).cast("long").alias("count"),
    )
    emojis = tables[TOP_EMOJIS].select(
        F.lit(TOP_EMOJIS).alias("report"), F.col("emoji").alias("item"),
        F.lit(None).cast("string").alias("username"), "count",
    )
    mentions = tables[TOP_MENTIONS].select(
        F.lit(TOP_MENTIONS).alias("report"), F.col("username").alias("item"),
        F.lit(None).cast("string").alias("username"), "count",
    )
    return days.unionByName(emojis).unionByName(mentions)


def archives_to_reports(
    spark: SparkSession,
    drop_root: str,
    landing_dir: str,
    output_dir: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    k: int = 10,
) -> DataFrame:
    """Land every archive under ``drop_root`` into ``landing_dir``, then store the three reports.

    The landed records are parsed once and checkpointed; the three rankings
    read that copy. All three tables are replaced at the same moment, so a
    failure leaves every previous table in place.
    Tables go to ``<output_dir>/<report>_result`` (default: under the landing
    folder). Returns the stored tables as one ``(report, item, username, count)`` table.
    """
    land_archives(spark, drop_root, landing_dir)
    records = cut_lineage(
        read_landed_records(spark, landing_dir).select(
            "date", F.struct(F.col("user.username").alias("username")).alias("user"), "content"
        )
    )
    paths = {name: result_path(output_dir or landing_dir, name) for name in REPORTS}
    write_results({paths[name]: report for name, report in reports_of(records, k).items()}, fmt)
    return combined_reports({name: read_result(spark, path, fmt) for name, path in paths.items()})
