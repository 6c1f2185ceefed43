"""Toxicity by two class-conditional Kneser-Ney character models.

Every labelled text adds its four-character windows to the counts of its class.
A class predicts a character from the three before it with its own discounted
counts; what it has rarely seen falls back on counts that both classes share:
how many different contexts each shorter sequence was seen in. A text's score
compares its log-likelihoods under both models, divided by its length, and a
logistic curve around the best cut between the classes turns the difference into
a value from 0 to 1.

Characters of all scripts stay apart (only case is ignored), and the counts are a
Spark table that grows with the labelled texts. Where both classes fall back on the shared counts
their ratio depends on the context alone, so the fitted model only lists contexts and
windows that were seen. Up to ``BROADCAST_WINDOWS`` of them are sent to every
executor; a larger model is joined with the windows of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import slices, sums_between
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

ORDER = 4
#: A code point has 21 bits, so a context of three fits one 64-bit number.
BITS = 21
DISCOUNT = 0.75
#: The cut between the classes is searched in steps of this size.
STEP = 1 / 1024
#: Labels up to this many rows are sent to every executor; more are joined by a shuffle.
BROADCAST_LABELS = 2_000_000
#: Entries of a model that is sent to every executor: at most 12 bytes each.
BROADCAST_WINDOWS = 16_000_000
#: Stands for the next character in the entry of a context.
ANY = -1
#: Characters that are looked up at a time, so that a very long text needs little memory.
_RUN = 1 << 18


def _characters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in lower case, each after ``ORDER - 1`` blanks, and the ``n + 1`` offsets."""
    texts = [" " * (ORDER - 1) + (text or "").lower() for text in column.to_pylist()]
    offsets = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32), offsets


def _windows(characters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """In runs: the place of the first window, the windows' contexts and the characters after these."""
    count = len(characters) - ORDER + 1
    for start in range(0, count, _RUN):
        run = characters[start : min(start + _RUN, count) + ORDER - 1].astype(np.int64)
        yield start, run[:-3] << (2 * BITS) | run[1:-2] << BITS | run[2:-1], run[3:]


def _keys(contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit keys of windows."""
    following = (following + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (contexts.astype(np.uint64) ^ following) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _own_windows(offsets: np.ndarray) -> np.ndarray:
    """Whether each window lies in one text, and doesn't reach into the next."""
    own = np.ones(offsets[-1], dtype=bool)
    own[offsets[1:, None] - np.arange(1, ORDER)] = False
    return own[: max(0, len(own) - ORDER + 1)]


def window_counts(texts: DataFrame) -> DataFrame:
    """``(context, following, ordinary, toxic)``: how often each window occurs in the texts of each class."""

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            done = 0
            for part in slices(batch.column("text"), _RUN):
                characters, offsets = _characters(part)
                own = _own_windows(offsets)
                label = np.repeat(toxic[done : done + len(part)], np.diff(offsets))
                done += len(part)
                for start, contexts, following in _windows(characters):
                    kept = own[start : start + len(contexts)]
                    contexts, following, classes = contexts[kept], following[kept], label[start : start + len(kept)][kept]
                    _, first, place = np.unique(_keys(contexts, following), return_index=True, return_inverse=True)
                    n = [np.bincount(place[classes == c], minlength=len(first)) for c in (0, 1)]
                    yield pa.RecordBatch.from_pydict(
                        {"context": contexts[first], "following": following[first].astype(np.int32), "ordinary": n[0], "toxic": n[1]}
                    )

    parts = texts.select("text", F.col("toxic").cast("int").alias("toxic"))
    found = parts.mapInArrow(count, "context BIGINT, following INT, ordinary BIGINT, toxic BIGINT")
    return found.groupBy("context", "following").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _smoothed(n: Column, total: Column, kinds: Column, backoff: Column) -> Column:
    """The Kneser-Ney probability of a character that followed its context ``n`` of ``total`` times."""
    discounted = F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * backoff
    return F.when(total > 0, discounted / total).otherwise(backoff)


def shared_backoff(counts: DataFrame) -> DataFrame:
    """``(context, following, backoff)`` for the two-character contexts that were seen, from both classes together.

    Counts how many different characters stood before each shorter sequence.
    """
    levels = [counts]
    for length in (2, 1, 0):
        shorter = F.col("context").bitwiseAND(F.lit((1 << BITS * length) - 1)).alias("context")
        levels.append(levels[-1].groupBy(shorter, "following").agg(F.count("*").alias("n")))
    total, kinds = levels[3].agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    single = _smoothed(F.col("n"), F.lit(total), F.lit(kinds), F.lit(1 / (kinds + 1)))
    shared = levels[3].select("context", "following", single.alias("backoff"))
    for length, level in ((1, levels[2]), (2, levels[1])):
        same = Window.partitionBy("context")
        known = level.select("*", F.sum("n").over(same).alias("total"), F.count("*").over(same).alias("kinds"))
        known = known.withColumn("longer", F.col("context"))
        known = known.withColumn("context", F.col("longer").bitwiseAND(F.lit((1 << BITS * (length - 1)) - 1)))
        value = _smoothed(F.col("n"), F.col("total"), F.col("kinds"), F.col("backoff"))
        shared = known.join(shared, ["context", "following"]).select(F.col("longer").alias("context"), "following", value.alias("backoff"))
    return shared


def log_ratios(counts: DataFrame) -> DataFrame:
    """``(context, following, ratio)``: log P(following | context, toxic) - log P(following | context, ordinary).

    The entry with ``ANY`` is for characters that no class has seen after the context.
    After other contexts the ratio is 0.
    """
    same = Window.partitionBy("context")
    known = counts.select(
        F.col("context").alias("whole"), F.col("context").bitwiseAND(F.lit((1 << 2 * BITS) - 1)).alias("context"), "following", "ordinary", "toxic",
        *(F.sum(c).over(same).alias(f"{c}_total") for c in ("ordinary", "toxic")),
        *(F.count_if(F.col(c) > 0).over(same).alias(f"{c}_kinds") for c in ("ordinary", "toxic")),
    )

    def ratio(backoff: Column, seen: bool) -> Column:
        toxic, ordinary = (
            F.log(_smoothed(F.col(c) if seen else F.lit(0), F.col(f"{c}_total"), F.col(f"{c}_kinds"), backoff)) for c in ("toxic", "ordinary")
        )
        return (toxic - ordinary).alias("ratio")

    windows = known.join(shared_backoff(counts), ["context", "following"])
    windows = windows.select(F.col("whole").alias("context"), "following", ratio(F.col("backoff"), True))
    contexts = known.select(F.col("whole").alias("context"), F.lit(ANY).alias("following"), ratio(F.lit(1.0), False)).distinct()
    return windows.unionByName(contexts)


class RatioTable:
    """The entries of a model in order of their keys, found through the keys' leading bits."""

    def __init__(self, contexts: np.ndarray, following: np.ndarray, ratios: np.ndarray):
        keys = _keys(contexts, following)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.ratios = np.append(ratios[order], 0).astype(np.float32)
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.first[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        return self.ratios[at], self.keys[at] == keys

    def __call__(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        ratios, found = self._find(_keys(contexts, following))
        new = np.flatnonzero(~found)
        of_context, known = self._find(_keys(contexts[new], np.full(len(new), ANY)))
        ratios[new] = np.where(known, of_context, 0)
        return ratios


@dataclass
class ToxicityModel:
    """A fitted model; ``with_score`` gives each text a value from 0 to 1, likelier toxic above 0.5."""

    spark: SparkSession
    entries: DataFrame
    size: int
    cut: float = 0.0
    width: float = 1.0

    @cached_property
    def _table(self):
        found = self.entries.toArrow()
        return self.spark.sparkContext.broadcast(RatioTable(*(found.column(c).to_numpy() for c in ("context", "following", "ratio"))))

    def log_ratio(self, text: Column) -> Column:
        """The difference of both log-likelihoods per character; 0 for a null or empty text."""
        table = self._table

        @F.arrow_udf("double")
        def mean_ratio(column: pa.Array) -> pa.Array:
            means = []
            for part in slices(column, _RUN):
                characters, offsets = _characters(part)
                ratios = np.zeros(len(characters), dtype=np.float32)
                for start, contexts, following in _windows(characters):
                    ratios[start : start + len(contexts)] = table.value(contexts, following)
                lengths = np.diff(offsets) - (ORDER - 1)
                means.append(sums_between(ratios, offsets[:-1], offsets[:-1] + lengths) / np.maximum(lengths, 1))
            return pa.array(np.concatenate(means) if means else [], pa.float64())

        return mean_ratio(text)

    def joined_log_ratios(self, texts: DataFrame) -> DataFrame:
        """``(text_key, log_ratio)`` for the different texts in ``text``, by a join with the model's entries."""
        single = texts.where("text <> ''").select("text", F.lit(0).alias("toxic"), F.sha2("text", 256).alias("text_key"))

        def windows(batches):
            for batch in batches:
                for text, key in zip(batch.column("text"), batch.column("text_key")):
                    characters, _ = _characters(pa.array([text.as_py()]))
                    for _, contexts, following in _windows(characters):
                        yield pa.RecordBatch.from_pydict(
                            {"text_key": pa.repeat(key, len(contexts)), "context": contexts, "following": following.astype(np.int32)}
                        )

        found = single.dropDuplicates(["text_key"]).mapInArrow(windows, "text_key STRING, context BIGINT, following INT")
        counted = found.groupBy("text_key", "context", "following").agg(F.count("*").alias("n"))
        of_window = self.entries.where(F.col("following") != ANY)
        of_context = self.entries.where(F.col("following") == ANY).select("context", F.col("ratio").alias("context_ratio"))
        ratio = F.coalesce("ratio", "context_ratio", F.lit(0.0))
        known = counted.join(of_window, ["context", "following"], "left").join(of_context, "context", "left")
        return known.groupBy("text_key").agg((F.sum(ratio * F.col("n")) / F.sum("n")).alias("log_ratio"))

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """``df``, which has a column ``text``, with ``log_ratio``."""
        if self.size <= BROADCAST_WINDOWS:
            return df.withColumn("log_ratio", self.log_ratio(F.col("text")))
        keyed = df.withColumn("text_key", F.sha2("text", 256)).join(self.joined_log_ratios(df), "text_key", "left")
        return keyed.withColumn("log_ratio", F.coalesce("log_ratio", F.lit(0.0))).drop("text_key")

    def _curve(self, log_ratio: Column) -> Column:
        return 1 / (1 + F.exp((F.lit(self.cut) - log_ratio) / F.lit(self.width)))

    def score(self, text: Column) -> Column:
        """The score as a column, for models that can be sent to every executor."""
        return self._curve(self.log_ratio(text))

    def with_score(self, df: DataFrame) -> DataFrame:
        """``df``, which has a column ``text``, with ``score``."""
        return self.with_log_ratio(df).withColumn("score", self._curve(F.col("log_ratio"))).drop("log_ratio")


def best_cut(steps: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """The cut with the fewest errors, and the spread of the ordinary texts around their mean.

    Takes a histogram: ``n`` texts with label ``toxic`` and a log ratio of
    ``steps`` * ``STEP``. Of equally good cuts it takes the middle one. Without
    texts of both classes every text is on the side of the only class, and without
    any text on the ordinary side.
    """
    if len(np.unique(toxic)) < 2:
        return -np.inf if np.any(toxic) else np.inf, 1.0
    places = np.arange(steps.min(), steps.max() + 2)
    hist = np.zeros((2, len(places)))
    np.add.at(hist, (toxic, steps - places[0]), n)
    below = np.cumsum(hist, axis=1) - hist
    errors = below[1] + hist[0].sum() - below[0]
    best = places[np.flatnonzero(errors == errors.min())]
    ordinary = hist[0] / max(hist[0].sum(), 1)
    spread = np.sqrt(max((ordinary * places**2).sum() - (ordinary * places).sum() ** 2, 1))
    return float((best[len(best) // 2] - 0.5) * STEP), float(spread * STEP)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on texts labelled 0 or 1: ``(text, toxic)``; rows without a label are left out.

    Three quarters of the texts (by hash, so copies stay together) fill the
    counts; the rest set the cut between the classes, or all do if the rest has texts of one class only.
    """
    labelled = labelled.where(F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("int").alias("toxic"))
    for_cut = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    space = Workspace(labelled.sparkSession, "toxicity")
    counts = space.store(window_counts(labelled.where(~for_cut)))
    entries = space.store(log_ratios(counts))
    space.drop(counts)
    model = ToxicityModel(labelled.sparkSession, entries, entries.count())
    step = F.round(F.col("log_ratio") / STEP).cast("int").alias("step")
    for texts in (labelled.where(for_cut), labelled):
        points = model.with_log_ratio(texts).select("toxic", step).groupBy("toxic", "step").count().toPandas()
        if points["toxic"].nunique() == 2:
            break
    model.cut, model.width = best_cut(*(points[c].to_numpy() for c in ("step", "toxic", "count")))
    return model


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the documents that ``labels`` (``doc_id``, ``toxic``) covers, as ``(doc_id, text, toxic)``.

    An id with several labels counts as toxic if any of them says so.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if labels.count() <= BROADCAST_LABELS:
        known = F.broadcast(known)
    return docs.select("doc_id", "text").join(known, "doc_id")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def learn_from(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """A model fitted on the labelled documents outside the held-out fold."""
    labelled = with_labels(docs, read_table(spark, data_dir, "labels"))
    return fit_toxicity(labelled.where(~held_out("doc_id", 5, 0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; a fifth of the ids is held out from learning.

    Null and empty texts get the score of a text that says nothing either way.
    """
    docs = read_table(spark, data_dir, "documents")
    scored = learn_from(spark, docs, data_dir).with_score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic, as they are."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return learn_from(spark, docs, data_dir).with_score(whole).where("score < 0.5").select("document.*")
