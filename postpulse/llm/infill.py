"""Fill-in-the-middle texts: a middle part moves to the end, so that a model learns to fill gaps.

A text is cut between units: runs of the letters A-Z in either case, and every
other character by itself. Where the units of many texts begin is kept as a learned
index: straight segments that predict the offset of the n-th boundary within a
fixed error, and what is left of the true offset beside each prediction. A cut is
then a prediction and one small correction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.arrays import flat_texts, slices
from postpulse.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The largest error of a segment, so that a correction fits one byte.
MOST_ERROR = 127
#: Segments start with so many boundaries and are halved until their error is small enough.
SEGMENT = 1 << 10
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])


class RankIndex:
    """Rising offsets by their rank, as line segments and one-byte corrections."""

    def __init__(self, offsets: np.ndarray):
        firsts = np.arange(0, len(offsets), SEGMENT)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        lengths = np.minimum(SEGMENT, len(offsets) - firsts)
        self._corrections = np.zeros(len(offsets), dtype=np.int8)
        while len(firsts):
            slopes = (offsets[firsts + lengths - 1] - offsets[firsts]) / np.maximum(lengths - 1, 1)
            begins = np.cumsum(lengths) - lengths
            step = np.arange(lengths.sum()) - np.repeat(begins, lengths)
            places = step + np.repeat(firsts, lengths)
            errors = offsets[places] - np.repeat(offsets[firsts], lengths) - np.rint(step * np.repeat(slopes, lengths)).astype(np.int64)
            good = np.maximum.reduceat(np.abs(errors), begins) <= MOST_ERROR
            kept = np.repeat(good, lengths)
            self._corrections[places[kept]] = errors[kept]
            done.append((firsts[good], slopes[good]))
            # A segment of two boundaries has no error, so halving ends.
            halves = lengths[~good] // 2
            firsts = np.concatenate((firsts[~good], firsts[~good] + halves))
            lengths = np.concatenate((halves, lengths[~good] - halves))
        firsts, slopes = (np.concatenate([x[i] for x in done]) if done else np.zeros(0, np.int64) for i in (0, 1))
        order = np.argsort(firsts)
        self._firsts, self._slopes = firsts[order], slopes[order]
        self._bases = offsets[self._firsts]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at some ranks."""
        segment = np.searchsorted(self._firsts, ranks, side="right") - 1
        predicted = self._bases[segment] + np.rint((ranks - self._firsts[segment]) * self._slopes[segment]).astype(np.int64)
        return predicted + self._corrections[ranks]


def find_cuts(column: pa.Array, draw1: np.ndarray, draw2: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number n of units, and the characters before and between two cuts.

    A cut comes after ``draw % (n + 1)`` units.
    """
    data, offsets = flat_texts(column, " ")  # the blank before each text is a unit by itself
    characters = (data & 0xC0) != 0x80
    letters = _LETTER[data]
    inside = np.zeros(len(data), dtype=bool)
    inside[1:] = letters[1:] & letters[:-1]
    starts = np.flatnonzero(characters & ~inside)
    blanks = np.searchsorted(starts, offsets)  # the rank of the blank before each text, and the end
    index = RankIndex(np.append(np.cumsum(characters)[starts] - 1, characters.sum()))
    units = np.diff(blanks) - 1
    one, two = draw1 % (units + 1), draw2 % (units + 1)
    first = index[blanks[:-1] + 1]
    low, high = (index[blanks[:-1] + 1 + cut] - first for cut in (np.minimum(one, two), np.maximum(one, two)))
    return units, low, high - low


def cuts_of(text: str, draw1: str, draw2: str) -> Column:
    """The results of ``find_cuts`` for three named columns, as ``n``, ``prefix`` and ``middle``."""

    @F.arrow_udf("struct<n: bigint, prefix: bigint, middle: bigint>")
    def cut(texts: pa.Array, *both: pa.Array) -> pa.Array:
        parts, done, drawn = [], 0, [draw.to_numpy(zero_copy_only=False) for draw in both]
        for part in slices(texts):
            parts.append(find_cuts(part, *(draw[done : done + len(part)] for draw in drawn)))
            done += len(part)
        columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*parts)] if parts else [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays(columns, ["n", "prefix", "middle"])

    return cut(text, draw1, draw2)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that only depend on the seed and the key; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` for every document.

    About ``rate`` of 100 texts are cut in three at places drawn from the seed and
    the id. Of these, ``suffix_first`` of 100 have the form ``spm``: suffix, prefix,
    middle. The others are ``psm``. Empty and null texts, and those that hold a
    mark themselves, stay ``plain``; a null text becomes an empty one. ``n`` counts the units of the text.
    """
    draw = draws(F.col(id_column), seed)
    texts = docs.select(F.col(id_column), F.coalesce("text", F.lit("")).alias("text"), *(d.alias(f"draw{i}") for i, d in enumerate(draw)))
    cut = texts.withColumn("cuts", cuts_of("text", "draw0", "draw1"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= rate)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first, "spm").otherwise("psm")
    before, between = F.col("cuts.prefix").cast("int"), F.col("cuts.middle").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), before))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", before + 1, between))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", before + between + 1, F.length("text")))
    formed = cut.withColumn("form", form)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    moved = F.col("form") != "plain"
    return formed.select(
        id_column, F.col("cuts.n").alias("n"), "form", F.when(moved, F.col("cuts.prefix")).alias("prefix_chars"),
        F.when(moved, F.col("cuts.middle")).alias("middle_chars"), output.otherwise(F.concat(prefix, suffix, middle)).alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    in_order = F.when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
    return F.when(form == "plain", output).otherwise(in_order)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cuts, with checksums of its output and of the text restored from it."""
    formed = fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return formed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
