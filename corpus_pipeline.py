"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes the documents that the one before it kept. The result of every
stage is written as Parquet and read back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm.languages import drop_unknown_languages
from postpulse.llm.leaks import drop_leaks
from postpulse.llm.near_copies import drop_near_copies
from postpulse.llm.packing import pack_all
from postpulse.llm.toxicity import drop_toxic
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack_all),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the packed pieces of the documents that stay."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        kept = space.store(stage(spark, docs, sf_dir))
        space.drop(docs)
        docs = kept
    return docs
