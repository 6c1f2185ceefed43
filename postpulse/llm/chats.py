"""Perspective rotation: each dialogue told once for every participant.

In a participant's version that participant speaks as the assistant, all others
are users with their names, and a mask marks what the assistant says. System
messages belong to no participant and stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.running import with_total_before
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

#: Messages per run when offsets are summed up, so that no task holds a whole long dialogue.
RUN_TURNS = 1000


def without_marks(text: Column) -> Column:
    """The text with one more backslash between each ``<`` and ``|``; taking one away restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(messages: DataFrame) -> DataFrame:
    """One row for each message of each version of a dialogue.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and
    ``text``. Returns ``(conv_id, perspective, turn, role, name, rendered,
    start, mask_start, mask_length)``: joined in the order of ``start``, the
    ``rendered`` texts are the dialogue. The loss mask covers ``mask_length``
    characters from ``mask_start`` on, counted from the dialogue's beginning:
    the assistant's words and their end mark. A null text is empty, a null
    role is a speaker named ``unknown``, and a dialogue with only system
    messages has no version. Messages of one turn follow each other by speaker
    and text; rows that repeat are repeated. A message without a ``conv_id`` is a
    dialogue by itself. What looks like a mark in a text or name gets a backslash
    after its ``<``, so no speaker can begin or end a turn.
    """
    speaker = F.translate(without_marks(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ")
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("_alone")
    text = without_marks(F.coalesce("text", F.lit(""))).alias("text")
    told = Workspace(messages.sparkSession, "chats").store(messages.select("conv_id", alone, "turn", speaker.alias("speaker"), text))
    views = told.where("speaker != 'system'").select(F.col("conv_id").alias("_conv"), F.col("_alone").alias("_one"), F.col("speaker").alias("perspective")).distinct()
    same = told["conv_id"].eqNullSafe(views["_conv"]) & told["_alone"].eqNullSafe(views["_one"])
    each = told.join(views, same).drop("_conv", "_one")
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker") == "system", "system").otherwise("user")
    named = each.withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|"), "role", F.lit("|>"), F.coalesce(F.concat(F.lit(" "), "name"), F.lit("")), F.lit("\n"))
    rendered = named.withColumn("head", F.length(head)).withColumn("rendered", F.concat(head, "text", F.lit("<|end|>\n")))
    runs = rendered.withColumn("_run", F.floor(F.col("turn") / RUN_TURNS))
    placed = with_total_before(runs, ["conv_id", "_alone", "perspective"], "_run", ["turn", "speaker", "text"], F.length("rendered"), "start")
    trained = F.col("role") == "assistant"
    return placed.select(
        "conv_id", "perspective", "turn", "role", "name", "rendered", "start",
        F.when(trained, F.col("start") + F.col("head")).alias("mask_start"),
        F.when(trained, F.length("rendered") - F.col("head") - 1).otherwise(0).alias("mask_length"),
    )


def rotated_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
