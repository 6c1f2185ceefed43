"""Benchmark passages in documents, copied or paraphrased, by retrieval in a latent semantic space.

Documents and benchmark items are read as passages of words weighted by TF-IDF.
The singular value decomposition of the items' matrix gives a space of up to 64
dimensions, into which the passages of the documents are folded. (The singular
vectors of the documents' own passages would describe common words, so that any
two passages of one language look alike.) Each item is compared by cosine with all
passages of about its own length; what comes close is checked on its words: the
longest common subsequence must hold most of the item, and the item's answer,
where the benchmark gives one, must be there too.

The items are the stated query set: they are sent to the tasks in blocks of
bounded size, and the documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.arrays import WordHasher, slices
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

FEATURE_BITS, RANK = 14, 64
FEATURES = 1 << FEATURE_BITS
#: Words are weighted by their frequency in passages of ``STEP * STEPS`` words.
STEP, STEPS = 8, 4
ITEMS_AT_ONCE = 4096
#: So many items share one latent space; with more, its dimensions no longer tell them apart.
ITEMS_PER_SPACE = 256
#: Texts are searched in runs of so many bytes, whose vectors fit a core's cache.
RUN_BYTES = 1 << 16
#: An item is checked against a passage from this cosine on, if the passage also reaches so far in the item's direction.
NEAR, REACH = 0.8, 0.3
#: The shares of an item, and of its answer, that a document must repeat in order.
SHARED, ANSWERED = 0.7, 0.5


def _features(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _blocks(firsts: np.ndarray, step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``step`` words starts, for texts with the given word offsets, and its text."""
    counts = -(-np.diff(firsts) // step)
    text = np.repeat(np.arange(len(counts)), counts)
    return firsts[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)), text


def passage_width(words: int) -> int:
    """The length of the passages that an item of so many words is compared with: the nearest power of two."""
    return 1 << round(math.log2(max(words, 1)))


def passage_step(width: int) -> int:
    """How many words lie between the starts of passages; a copy is never cut by more than an eighth of them."""
    return min(STEP, max(1, width // 4))


def passage_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many passages of ``STEP * STEPS`` words each feature occurs, over all documents."""

    def count(batches):
        hash_words, found = WordHasher(), np.zeros(FEATURES, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, firsts, _ = hash_words(part)
                starts, _ = _blocks(firsts)
                passage = np.repeat(np.arange(len(starts)) // STEPS, np.diff(np.append(starts, len(hashes))))
                found += np.bincount(np.unique(passage * FEATURES + _features(hashes)) % FEATURES, minlength=FEATURES)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"feature": seen.astype(np.int32), "n": found[seen]})

    rows = docs.select("text").mapInArrow(count, "feature INT, n BIGINT").groupBy("feature").agg(F.sum("n").alias("n"))
    found = rows.toPandas()  # at most one row for each of the 2**14 features
    frequencies = np.zeros(FEATURES)
    frequencies[found["feature"]] = found["n"]
    return frequencies


def word_weights(frequencies: np.ndarray) -> np.ndarray:
    """The inverse document frequency of each feature."""
    return np.log((frequencies.max(initial=0) + 1) / (frequencies + 1) * 10)


def latent_space(items: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """The vector of each feature, from the leading singular vectors of the items' TF-IDF matrix.

    The sum of a passage's word vectors is the passage folded into the space.
    Directions that many items share are scaled down to the strength of a single item.
    The last row, of zeros, stands for no word.
    """
    matrix = np.array([np.bincount(_features(words), minlength=FEATURES) * weights for words in items])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    _, strengths, directions = np.linalg.svd(matrix, full_matrices=False)
    scaled = directions[:RANK] / np.maximum(strengths[:RANK, None], 1)
    return np.vstack(((scaled * weights).T, np.zeros(len(scaled)))).astype(np.float32)


def passage_vectors(
    hashes: np.ndarray, firsts: np.ndarray, table: np.ndarray, widths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each width, the vectors of all passages of so many words, with their first word and text."""
    if not len(hashes):
        return
    features, step = _features(hashes), None
    for width in sorted(widths):
        if step != passage_step(width):
            step = reach = passage_step(width)
            starts, text = _blocks(firsts, step)
            places = starts[:, None] + np.arange(step)
            inside = places < firsts[text + 1, None]
            words = np.where(inside, features[np.minimum(places, len(features) - 1)], FEATURES)
            passages = sum(table[column] for column in words.T)
            text_ends = np.searchsorted(text, text, side="right")
        while reach < width:
            passages = _twice_as_long(passages, reach // step, text_ends)
            reach *= 2
        yield width, passages, starts, text


def _twice_as_long(passages: np.ndarray, blocks: int, text_ends: np.ndarray) -> np.ndarray:
    """Each passage of so many blocks with the one that follows it, unless its text ends before."""
    longer = passages.copy()
    longer[:-blocks] += passages[blocks:]
    last = np.arange(len(passages)) + blocks >= text_ends
    longer[last] = passages[last]
    return longer


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """The length of the longest common subsequence, with the item's words as the bits of one number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in words.tolist():
        hits = row & places.get(word, 0)
        row = ((row + hits) | (row - hits)) & full
    return len(item) - row.bit_count()


@dataclass
class Items:
    """Benchmark items that share a latent space, ready to be looked for."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    table: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    by_width: dict[int, np.ndarray]

    @staticmethod
    def of(rows: list, weights: np.ndarray) -> Items:
        """Rows of ``(id, text, answer)``; an item without an answer is judged by its text alone."""
        hash_words = WordHasher()

        def split(texts: list[str]) -> list[np.ndarray]:
            hashes, firsts, _ = hash_words(pa.array(texts, pa.string()))
            return np.split(hashes, firsts[1:-1])

        words = split([row[1] for row in rows])
        answers = split([row[2] for row in rows])
        table = latent_space(words, weights)
        vectors = np.array([table[_features(w)].sum(axis=0) for w in words])
        lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-12)
        widths = np.array([passage_width(len(w)) for w in words], dtype=np.int64)
        by_width = {int(width): np.flatnonzero(widths == width) for width in np.unique(widths)}
        return Items([row[0] for row in rows], words, answers, table, vectors / lengths[:, None], lengths, by_width)

    def near(self, width: int, passages: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passages of this width with the items that they may repeat, and their cosines."""
        alike = self.by_width[width]
        products = passages @ self.vectors[alike].T
        lengths = np.linalg.norm(passages, axis=1)
        found = np.nonzero(products >= np.maximum(NEAR * lengths[:, None], REACH * self.lengths[alike]))
        for passage, column in zip(*found):
            yield passage, alike[column], float(products[passage, column] / lengths[passage])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, shared, first_word)``: each document with each item that it repeats.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``.
    ``shared`` is the share of the item's words found in order, and
    ``first_word`` the place of the passage that fits best. Texts that are null
    or have no word leak nothing and are not leaked.
    """
    spark = docs.sparkSession
    weights = word_weights(passage_frequencies(docs))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    known = benchmark.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("item_id", "text", answer.alias("answer"))
    blocks = max(1, math.ceil(known.count() / ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # a bounded block
        own.sort(key=lambda row: row["text"])
        spaces = math.ceil(len(own) / ITEMS_PER_SPACE)
        leaks = _search(docs, spark.sparkContext.broadcast([Items.of(own[i::spaces], weights) for i in range(spaces)]), known)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _leaks_in(hashes: np.ndarray, firsts: np.ndarray, items: Items) -> dict[tuple[int, int], tuple[float, float, int]]:
    """The cosine, shared words and place of the best passage, for each text and item that it repeats."""
    best: dict[tuple[int, int], tuple] = {}
    for width, passages, starts, text in passage_vectors(hashes, firsts, items.table, list(items.by_width)):
        for passage, item, cosine in items.near(width, passages):
            first, end = firsts[text[passage]], firsts[text[passage] + 1]
            words = items.words[item]
            # An item may begin before its nearest passage and go on after it.
            around = hashes[max(first, starts[passage] - len(words)) : min(end, starts[passage] + width + len(words))]
            nearby = set(around.tolist())
            if sum(word in nearby for word in words.tolist()) < SHARED * len(words):
                continue
            share = common_subsequence(words, around) / len(words)
            answers = items.answers[item]
            if share < SHARED or len(answers) and common_subsequence(answers, around) < ANSWERED * len(answers):
                continue
            value = (share, cosine, int(starts[passage] - first))
            key = (int(text[passage]), int(item))
            best[key] = max(best.get(key, value), value)
    return {key: (cosine, share, place) for key, (share, cosine, place) in best.items()}


def _search(docs: DataFrame, shared, benchmark: DataFrame) -> DataFrame:
    types = [df.schema[name].dataType.simpleString() for df, name in ((docs, "doc_id"), (benchmark, "item_id"))]

    def search(batches):
        hash_words = WordHasher()
        for batch in batches:
            keys, done, rows = batch.column("doc_id"), 0, []
            for part in slices(batch.column("text"), RUN_BYTES):
                hashes, firsts, _ = hash_words(part)
                for items in shared.value:
                    leaks = _leaks_in(hashes, firsts, items)
                    rows += [(keys[done + doc].as_py(), items.ids[item], *leak) for (doc, item), leak in leaks.items()]
                done += len(part)
            if rows:
                names = ["doc_id", "item_id", "cosine", "shared", "first_word"]
                kinds = [keys.type, None, pa.float64(), pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    schema = f"doc_id {types[0]}, item_id {types[1]}, cosine DOUBLE, shared DOUBLE, first_word BIGINT"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents repeat."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that repeat no benchmark item, as they are."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(Workspace(spark, "leaks").store(leaks), "doc_id", "left_anti").select(docs.columns)
