"""Lexical retrieval packing: training sequences filled with documents that share words.

Each text is encoded once and kept as token ids and hashed words. How rare each
word is and how long documents are is counted over the whole corpus, in a table of
fixed size. A document first fills whole windows with itself. What is left of it
moves, in the only shuffle, to the place of its weightiest word that other
documents have too, so related documents meet wherever they lay. Within a place
their next words order them, and runs of this order are shards of bounded size,
each with its own BM25 inverted index.

A seed document asks its shard's index for its best unused neighbours, and these
fill the seed's window in that order. The last one is cut where the window ends,
and its rest seeds the next. The rest of a shard goes into windows whose lengths
are powers of two, so that no window needs padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.arrays import WordHasher, slices
from postpulse.llm.tokens import Encoder, load_ranks
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

WINDOW = 1024
#: A shard is full at so many documents, or at so many different words in them.
SHARD_DOCUMENTS, SHARD_WORDS = 1024, 1 << 21
#: About so many documents go to one task.
TASK_DOCUMENTS = 8192
#: Words are told apart by so many bits of their hash; their counts travel in blocks.
WORD_BITS, BLOCK = 22, 1 << 14
WORDS = 1 << WORD_BITS
#: So many of a document's weightiest words decide where it goes.
KEY_WORDS = 3
K1, B = 1.2, 0.75
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECES = "start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
#: Ids of the documents' whole windows and of what is left, different words with their times, and the text's words.
ENCODED = "tokens BIGINT, whole BINARY, rest BINARY, words BINARY, times BINARY, length BIGINT"


def bm25_weights(times: np.ndarray, found: np.ndarray, lengths: np.ndarray, documents: int, mean_length: float) -> np.ndarray:
    """The weight of a word that occurs ``times`` in a document of ``lengths`` words and is ``found`` in so many documents."""
    idf = np.log((documents - found + 0.5) / (found + 0.5))
    return idf * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / max(mean_length, 1)))


class Bm25Index:
    """An inverted index over one shard: for each word, the documents that have it and their weights.

    Takes each document's different words and their weights in it. Words in more
    than half of the corpus have no weight, as the formula's inverse document
    frequency is then not positive. Words of a single document of the shard find
    no neighbour and are left out.
    """

    def __init__(self, words: list[np.ndarray], weights: list[np.ndarray]):
        n = len(words)
        owner = np.repeat(np.arange(n), [len(w) for w in words])
        _, word = np.unique(np.concatenate(words), return_inverse=True) if n else (None, np.zeros(0, np.int64))
        weight = np.concatenate(weights) if n else np.zeros(0)
        found = np.bincount(word)
        kept = np.flatnonzero((weight > 0) & (found > 1)[word])
        kept = kept[np.argsort(word[kept], kind="stable")]
        word, self.document, self.weight = word[kept], owner[kept], weight[kept]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(found)))))
        order = np.argsort(self.document, kind="stable")
        self.words_of = np.split(word[order], np.searchsorted(self.document[order], np.arange(1, n)))
        self.n = n

    def scores(self, seed: int) -> np.ndarray:
        """The BM25 score of every document of the shard for the words of one of them."""
        words = self.words_of[seed]
        starts = self.first[words]
        sizes = self.first[words + 1] - starts
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return np.bincount(self.document[places], self.weight[places], minlength=self.n)


def best_first(scores: np.ndarray, first: int = 16) -> Iterator[int]:
    """All places by falling score, equal ones in order; only the first few are sorted before they are asked for."""
    falling = 1e-9 * np.arange(len(scores)) - scores
    order = np.argpartition(falling, first) if len(scores) > first else np.arange(len(scores))
    for part in (order[:first], order[first:]):
        yield from part[np.argsort(falling[part])].tolist()


def fill_windows(lengths: np.ndarray, index: Bm25Index) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that use every token of a shard once."""
    unused = lengths > 0
    used = np.zeros(len(lengths), dtype=np.int64)
    left, seed = int(lengths.sum()), None
    while left:
        window = WINDOW if left >= WINDOW else 1 << (left.bit_length() - 1)
        seed = int(np.argmax(unused)) if seed is None else seed
        pieces, room, ranked = [], window, None
        document = seed
        while room:
            taken = min(room, int(lengths[document] - used[document]))
            pieces.append((document, int(used[document]), taken))
            used[document] += taken
            room -= taken
            unused[document] = used[document] < lengths[document]
            if room:
                if ranked is None:
                    ranked = best_first(np.where(unused, index.scores(seed), -1.0))
                document = next(ranked)
        left -= window
        seed = document if unused[document] else None
        yield pieces


def encode_texts(texts: DataFrame, ranks: Broadcast) -> DataFrame:
    """``(id, ...)`` with the columns of ``ENCODED`` for every row of ``(id, text)``."""

    def encode_batches(batches):
        encode, hash_words = Encoder(ranks.value), WordHasher()
        narrow = "<u2" if len(ranks.value.splitlines()) < 1 << 16 else "<u4"
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                hashes, firsts, _ = hash_words(part)
                owner = np.repeat(np.arange(len(part)), np.diff(firsts)) << WORD_BITS
                own, times = np.unique(owner + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
                ends = np.searchsorted(own, np.arange(1, len(part) + 1) << WORD_BITS).tolist()
                words, times = (own % WORDS).astype(np.int32), np.minimum(times, 255).astype(np.uint8)  # more hardly adds weight
                rows, start = [], 0
                for text, end in zip(part.to_pylist(), ends):
                    ids = np.append(encode(text), np.uint32(SEPARATOR)).astype(narrow)
                    cut = len(ids) // WINDOW * WINDOW
                    rows.append((len(ids), ids[:cut].tobytes(), ids[cut:].tobytes(), words[start:end].tobytes(), times[start:end].tobytes()))
                    start = end
                columns = [batch.column("id").slice(done, len(part)), *map(pa.array, zip(*rows)), pa.array(np.diff(firsts))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "tokens", "whole", "rest", "words", "times", "length"])
                done += len(part)

    return texts.mapInArrow(encode_batches, f"id {texts.schema['id'].dataType.simpleString()}, {ENCODED}")


@dataclass
class WordStatistics:
    """``found``: in how many documents each word occurs, 16 MB for any corpus."""

    found: np.ndarray
    documents: int
    mean_length: float

    def weights(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each row its different words, their BM25 weights, and in how many documents each occurs."""
        words, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("words", np.int32), ("times", np.uint8)))
        sizes = [len(x) for x in batch.column("times").to_pylist()]
        found = self.found[words].astype(np.int64)
        lengths = np.repeat(batch.column("length").to_numpy(), sizes)
        weights = bm25_weights(times.astype(np.int64), found, lengths, self.documents, self.mean_length)
        ends = np.cumsum(sizes).tolist()
        for start, end in zip([0, *ends], ends):
            yield words[start:end], weights[start:end], found[start:end]


def count_words(encoded: DataFrame) -> WordStatistics:
    """The document frequencies of all words over the whole corpus."""

    def count(batches):
        found = np.zeros(WORDS, dtype=np.uint32)
        for batch in batches:
            np.add.at(found, np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int32), np.uint32(1))
        for i, block in enumerate(found.reshape(-1, BLOCK)):
            if block.any():
                yield pa.RecordBatch.from_pydict({"block": [i], "found": [block.tobytes()]})

    def add_up(table: pa.Table) -> pa.Table:
        found = sum(np.frombuffer(x, np.uint32).astype(np.uint64) for x in table["found"].to_pylist())
        return pa.table({"block": table["block"][:1], "found": [np.minimum(found, 2**32 - 1).astype(np.uint32).tobytes()]})

    schema = "block BIGINT, found BINARY"
    found = np.zeros((WORDS // BLOCK, BLOCK), dtype=np.uint32)
    for row in encoded.select("words").mapInArrow(count, schema).groupBy("block").applyInArrow(add_up, schema).collect():  # 256 blocks at most
        found[row["block"]] = np.frombuffer(row["found"], np.uint32)
    documents, mean_length = encoded.agg(F.count("*"), F.avg("length")).first()
    return WordStatistics(found.ravel(), documents, mean_length or 0.0)


def with_related_together(rests: DataFrame, statistics: Broadcast) -> DataFrame:
    """The rows of ``rests`` at the place of each document's weightiest shared word, ordered by the next ones.

    A word that many documents have as their weightiest is split over several
    places, as is what shares no word, so a hot word or many copies never fill one task.
    """
    key_names = [f"key{i}" for i in range(KEY_WORDS)]

    def find_keys(batches):
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys = np.full((len(batch), KEY_WORDS + 1), -1, dtype=np.int64)
            for row, (words, weights, found) in enumerate(statistics.value.weights(batch)):
                shared = np.where(found > 1, weights, 0)
                best = np.argpartition(-shared, KEY_WORDS)[:KEY_WORDS] if len(shared) > KEY_WORDS else np.arange(len(shared))
                best = best[np.argsort(-shared[best], kind="stable")]
                best = best[shared[best] > 0]
                keys[row, 1 : len(best) + 1] = words[best]
                places = -(-int(found[best[0]]) // TASK_DOCUMENTS) if len(best) else statistics.value.documents
                keys[row, 0] = keys[row, 1] + WORDS * ((number + row) % places)
            number += len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, keys.T)], [*batch.schema.names, "place", *key_names])

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rests.schema]
    keyed = rests.mapInArrow(find_keys, ", ".join([*kinds, *(f"{name} BIGINT" for name in ("place", *key_names))]))
    tasks = math.ceil(max(1, statistics.value.documents) / TASK_DOCUMENTS)
    return keyed.repartition(tasks, "place").sortWithinPartitions(*key_names).select(*rests.columns)


def pack(docs: DataFrame, id_column: str = "doc_id", vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """All documents' token ids in sequences of at most 1,024: one row for each piece of a document.

    ``ids`` holds the piece's ids as little-endian 32-bit numbers. A document
    is its text's ids and then the separator 0, which is all that a null or
    empty text has. ``start`` counts its ids before the piece, and ``offset``
    those before it in the sequence.
    """
    spark = docs.sparkSession
    ranks = load_ranks(spark, vocabulary, folder)
    narrow = "<u2" if len(ranks.value.splitlines()) < 1 << 16 else "<u4"
    encoded = Workspace(spark, "packing").store(encode_texts(docs.select(F.col(id_column).alias("id"), "text"), ranks))
    statistics = spark.sparkContext.broadcast(count_words(encoded))
    names = [id_column, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"{id_column} {encoded.schema['id'].dataType.simpleString()}, {PIECES}"

    def as_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        kinds = [id_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    def cut_windows(batches):
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for key, total, whole in zip(*(column.to_pylist() for column in batch.columns)):
                windows = np.frombuffer(whole, narrow).astype("<u4").reshape(-1, WINDOW)
                yield as_batch([(key, i * WINDOW, WINDOW, ids.tobytes(), total, 2 * (sequence + i), 0) for i, ids in enumerate(windows)], batch.schema.field(0).type)
                sequence += len(windows)

    def pack_rests(batches):
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []  # id, number of ids, the rest's ids, different words, their weights
        held = 0  # different words of all that wait

        def pack_shard() -> pa.RecordBatch:
            nonlocal sequence, held
            rows = []
            lengths = np.array([len(x[2]) for x in waiting], dtype=np.int64)
            for pieces in fill_windows(lengths, Bm25Index([x[3] for x in waiting], [x[4] for x in waiting])):
                offset = 0
                for document, start, length in pieces:
                    key, total, ids, *_ = waiting[document]
                    rows.append((key, total - len(ids) + start, length, ids[start : start + length].tobytes(), total, 2 * sequence + 1, offset))
                    offset += length
                sequence += 1
            waiting.clear()
            held = 0
            return as_batch(rows, id_type)

        for batch in batches:
            id_type = batch.schema.field(0).type
            columns = (batch.column(c).to_pylist() for c in ("id", "tokens", "rest"))
            for key, total, rest, (words, weights, _) in zip(*columns, statistics.value.weights(batch)):
                waiting.append((key, total, np.frombuffer(rest, narrow).astype("<u4"), words, weights))
                held += len(words)
                if len(waiting) == SHARD_DOCUMENTS or held >= SHARD_WORDS:
                    yield pack_shard()
        if waiting:
            yield pack_shard()

    whole = encoded.where(F.octet_length("whole") > 0).select("id", "tokens", "whole").mapInArrow(cut_windows, schema)
    rests = encoded.where(F.octet_length("rest") > 0).drop("whole")
    return whole.unionByName(with_related_together(rests, statistics).mapInArrow(pack_rests, schema))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document went, with a checksum of its token ids."""
    return pack_all(spark, read_table(spark, data_dir, "documents"), data_dir)


def pack_all(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the given documents, with a checksum in place of the ids."""
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
