"""Running reports over a stream of landed post records.

The input is any streaming DataFrame of post rows in the ``tweets`` shape,
for example ``spark.readStream.schema(...).parquet(folder)`` over landed
batches. Each function starts one query, runs it to the end of the available
input and returns the published result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import emojis, mentions, post_day, post_instant
from postpulse.operators import top_k
from postpulse.streaming.sinks import changelog_sink, read_batches, read_latest, run_to_end, write_batch


#: Bytes of input for each state partition in a micro-batch.
BYTES_PER_PARTITION = 1 << 21


def post_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Post records from Parquet files appearing in ``folder``, oldest files first.

    Every micro-batch runs one task per state partition, however little it
    holds. So it takes files up to a size that grows with the session's shuffle
    partitions, and a backlog of many small files needs few batches.
    ``max_files_per_trigger`` limits the number of files instead.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return reader.option("maxBytesPerTrigger", partitions * BYTES_PER_PARTITION).parquet(folder)


def _published(counts: DataFrame, result: str, checkpoint: str, schema: str, keys: list[str]) -> DataFrame:
    """Run a query that updates one row per key, and return the newest row of every key."""
    sink = changelog_sink(result, keys)
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return read_latest(counts.sparkSession, result, schema, keys)


def stream_daily_counts(stream: DataFrame, result: str, checkpoint: str) -> DataFrame:
    """Daily post counts kept in checkpointed aggregation state; every update of
    a day's count is published, and the result is the latest count per day."""
    days = stream.select(post_day("date").alias("date")).where(F.col("date").isNotNull())
    counts = days.groupBy("date").agg(F.count(F.lit(1)).alias("posts"))
    return _published(counts, result, checkpoint, "date DATE, posts BIGINT", ["date"])


def stream_daily_counts_late_cutoff(
    stream: DataFrame, result: str, checkpoint: str, allowed_hours: int = 48
) -> DataFrame:
    """Daily counts that skip rows landing more than ``allowed_hours`` after
    their day ended, and report how many were skipped.

    Each row is judged on its own ``landed_at``. State is keyed by (day,
    deadline) with a watermark on the deadline, which follows the landing
    progress of the stream: a day's counting state is dropped once rows
    landed two days after its deadline have been seen, when no later row can
    count for it. Too-late rows are keyed by the deadline of their landing day
    instead, so the watermark never discards them silently; they show up as
    ``dropped``. Rows dated after their landing day are keyed by the landing
    deadline too, so a wrong future date cannot move the watermark.
    """
    hold = allowed_hours + 48
    day = post_day("date")
    rows = stream.select(day.alias("date"), "landed_at").where(F.col("date").isNotNull())
    # Days are counted in UTC from 1970, so that the session's time zone plays no part.
    landing_day = F.floor(F.unix_seconds("landed_at") / 86400)
    day_deadline, landing_deadline = (
        F.timestamp_seconds((number + 1) * 86400 + allowed_hours * 3600) for number in (F.unix_date("date"), landing_day)
    )
    too_late = F.col("landed_at") > day_deadline
    keyed = rows.select(
        "date",
        too_late.alias("late"),
        F.when(too_late, landing_deadline).otherwise(F.least(day_deadline, landing_deadline)).alias("deadline"),
    ).withWatermark("deadline", f"{hold} hours")
    counts = keyed.groupBy("date", "deadline").agg(
        F.count_if(~F.col("late")).alias("posts"), F.count_if("late").alias("dropped")
    )
    schema = "date DATE, deadline TIMESTAMP, posts BIGINT, dropped BIGINT"
    latest = _published(counts, result, checkpoint, schema, ["date", "deadline"])
    per_day = latest.groupBy("date").agg(
        F.sum("posts").cast("long").alias("posts"), F.sum("dropped").cast("long").alias("dropped")
    )
    return per_day.where(F.col("posts") > 0)


def _token_counts_stream(stream: DataFrame, tokens, name: str, result: str, checkpoint: str) -> DataFrame:
    flat = stream.select(F.explode(tokens).alias(name))
    counts = flat.groupBy(name).agg(F.count(F.lit(1)).alias("count"))
    return _published(counts, result, checkpoint, f"{name} STRING, count BIGINT", [name])


def stream_top_emojis(stream: DataFrame, result: str, checkpoint: str, k: int = 10) -> DataFrame:
    """Full per-emoji counts in checkpointed state; the ranking is read from the published counts."""
    counts = _token_counts_stream(stream, emojis("content"), "emoji", result, checkpoint)
    return top_k(counts, "count", ["emoji"], k)


def stream_top_mentions(stream: DataFrame, result: str, checkpoint: str, k: int = 10) -> DataFrame:
    """Full per-mention counts in checkpointed state; the ranking is read from the published counts."""
    counts = _token_counts_stream(stream, mentions("content"), "username", result, checkpoint)
    return top_k(counts, "count", ["username"], k)


def stream_hourly_mention_counts(stream: DataFrame, result: str, checkpoint: str) -> DataFrame:
    """Mentions per one-hour window of posting time; late rows still update their window."""
    rows = stream.select(post_instant("date").alias("t"), F.explode(mentions("content")).alias("username"))
    counts = rows.where(F.col("t").isNotNull()).groupBy(F.window("t", "1 hour"), "username").agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.col("window.start").alias("window_start"), "username", "count")
    schema = "window_start TIMESTAMP, username STRING, count BIGINT"
    return _published(counts, result, checkpoint, schema, ["window_start", "username"])


def stream_dedupe_tweets(stream: DataFrame, result: str, checkpoint: str) -> DataFrame:
    """Pass each post id on once: the first row seen, in ``landed_at`` then ``archive`` order.

    The seen ids are keyed streaming state, so a micro-batch only touches the
    ids it holds and never reads what was emitted before. ``current_timestamp``
    is the start time of the micro-batch, which the checkpoint remembers and a
    replay repeats: an id is new if it was first seen in the batch that saw it last.
    """
    row = F.struct("id", "landed_at", "archive", "likeCount")
    timed = stream.select("id", row.alias("row"), F.current_timestamp().alias("seen"))
    ids = timed.groupBy("id").agg(
        F.min_by("row", F.struct("row.landed_at", "row.archive")).alias("row"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
    new = ids.where("first_seen = last_seen").select("row.*")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, result, batch_id)

    run_to_end(new.writeStream.outputMode("update").foreachBatch(emit), checkpoint)
    schema = "id BIGINT, landed_at TIMESTAMP, archive STRING, likeCount BIGINT"
    return read_batches(stream.sparkSession, result, schema).drop("batch_id")
