"""Two tokenizers' tokens of the same text, matched where they end together.

Every text is encoded by a byte-level vocabulary and by one of pieces. Two tables
per text lead from the byte at which a token ends to its place. The ends in both
tables cut the tokens into groups that spell the same bytes, and the tokens that
end a group together are linked. How often two tokens are linked over the whole
corpus shows which token of the one vocabulary stands for which of the other.

Of two linked tokens, the bytes of one end with the other, so there are fewer
different links than bytes in both vocabularies. Their counts fit any task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.arrays import slices
from postpulse.llm.tokens import Encoder, load_ranks
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Room for the ids of the second vocabulary in the number of a pair.
PAIR = 1 << 32
#: Ids of both tokenizers as little-endian numbers, and a bit for each token that ends a group.
GROUPS = "a BINARY, b BINARY, a_last BINARY, b_last BINARY"


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """The places of the tokens in both lists that end at the same byte, in order."""
    place_a, place_b = dict(zip(ends_a, count())), dict(zip(ends_b, count()))
    common = sorted(place_a.keys() & place_b.keys())
    return [place_a[end] for end in common], [place_b[end] for end in common]


class Aligner:
    """Encodes texts with both tokenizers and finds the groups."""

    def __init__(self, ranks: bytes, model: bytes):
        self._encode, self._pieces = Encoder(ranks, marks=False), SentencePieceProcessor(model_proto=model)
        self._bytes_a, self._bytes_b = self._encode.token_bytes(), piece_bytes(self._pieces)
        self._sizes_a, self._sizes_b = (np.array([len(x) for x in own]) for own in (self._bytes_a, self._bytes_b))

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes, bytes, bytes]]:
        """The columns of ``GROUPS`` for each text; all empty where the tokens don't spell the text after a blank."""
        for text, b in zip(texts, self._pieces.encode([text or "" for text in texts], num_threads=1)):
            spelled = f" {text}".encode()
            if not text or b"".join(map(self._bytes_b.__getitem__, b)) != spelled:
                yield b"", b"", b"", b""
                continue
            a, b = self._encode(f" {text}"), np.array(b)
            lasts = common_ends(np.cumsum(self._sizes_a[a]).tolist(), np.cumsum(self._sizes_b[b]).tolist())
            bits = []
            for ids, last in zip((a, b), lasts):
                own = np.zeros(len(ids), dtype=bool)
                own[last] = True
                bits.append(np.packbits(own).tobytes())
            yield a.astype("<u2").tobytes(), b.astype("<u2").tobytes(), *bits


def align_texts(docs: DataFrame, ranks: Broadcast, model: Broadcast, id_column: str = "doc_id") -> DataFrame:
    """Every document's id with the columns of ``GROUPS``."""

    def align(batches):
        aligner = Aligner(ranks.value, model.value)
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                columns = [pa.array(x, pa.binary()) for x in zip(*aligner(part.to_pylist()))]
                yield pa.RecordBatch.from_arrays([batch.column(id_column).slice(done, len(part)), *columns], [id_column, "a", "b", "a_last", "b_last"])
                done += len(part)

    texts = docs.select(id_column, "text")
    return texts.mapInArrow(align, f"{id_column} {texts.schema[id_column].dataType.simpleString()}, {GROUPS}")


def _tokens(ids: bytes, last: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<u2").astype(np.int64)
    return own, np.unpackbits(np.frombuffer(last, np.uint8), count=len(own)).astype(bool)


def _links(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> np.ndarray:
    """The pairs of linked tokens as single numbers: the one token of each side that ends a group."""
    return a[a_last] * PAIR + b[b_last]


def link_counts(groups: DataFrame) -> DataFrame:
    """``(pair, n)``: how often two tokens are linked in all texts together."""

    def count_pairs(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("a", "a_last", "b", "b_last")))
            links = [_links(*_tokens(a, a_last), *_tokens(b, b_last)) for a, a_last, b, b_last in rows]
            pairs, n = np.unique(np.concatenate(links) if links else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    return groups.mapInArrow(count_pairs, "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n"))


def group_text(a: np.ndarray, a_last: np.ndarray, b: np.ndarray, b_last: np.ndarray) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``, with the decimal ids of both sides in order."""
    group_a, group_b = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    after = np.concatenate((np.where(a_last, 1, 0), np.where(b_last, 2, 0)))[order]
    ids = np.concatenate((a, b))[order]
    return "".join([f"{i}{',|;'[mark]}" for i, mark in zip(ids.tolist(), after.tolist())])[:-1]


def describe_groups(groups: DataFrame, counts: Broadcast, id_column: str = "doc_id") -> DataFrame:
    """Every document's numbers of tokens, groups and links, how common its links are, and its groups as text.

    ``counts`` holds the sorted pairs and their counts. ``n_best`` counts the links
    whose pair is the commonest of its second token, ties included. A document
    without tokens has zeros and an empty text.
    """
    schema = f"{id_column} {groups.schema[id_column].dataType.simpleString()}, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_best BIGINT, count_sum BIGINT, groups STRING"

    def describe(batches):
        pairs, n = counts.value
        most = np.zeros(int((pairs % PAIR).max(initial=0)) + 1, dtype=np.int64)
        np.maximum.at(most, pairs % PAIR, n)
        best = most[pairs % PAIR] == n
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("a", "a_last", "b", "b_last")]
            for first in range(0, len(batch), 256):
                rows = []
                for a, a_last, b, b_last in zip(*(column[first : first + 256] for column in columns)):
                    own = *_tokens(a, a_last), *_tokens(b, b_last)
                    at = np.searchsorted(pairs, _links(*own))
                    rows.append((len(own[0]), len(own[2]), int(own[1].sum()), len(at), int(best[at].sum()), int(n[at].sum()), group_text(*own)))
                ids = batch.column(id_column).slice(first, len(rows))
                kinds = [*[pa.int64()] * 6, pa.string()]
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))], names)

    names = [id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return groups.mapInArrow(describe, schema)


def align_documents(docs: DataFrame, id_column: str = "doc_id", folder: str | None = None) -> DataFrame:
    """The aligned tokens of every document, as ``describe_groups`` returns them.

    Null and empty texts, and texts that the pieces can't spell, have no tokens.
    Both vocabularies lie in ``folder``, by default that of ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    groups = Workspace(spark, "alignment").store(align_texts(docs, load_ranks(spark, BYTE_VOCABULARY, folder), model, id_column))
    known = link_counts(groups).toPandas().sort_values("pair")  # fewer rows than both vocabularies have bytes
    counts = spark.sparkContext.broadcast((known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64)))
    return describe_groups(groups, counts, id_column)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment, with a checksum in place of its groups."""
    aligned = align_documents(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
