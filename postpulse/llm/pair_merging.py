"""BPE encoding and decoding with an index of where each pair of symbols occurs.

Texts are cut into words, and the words that a task hasn't met yet are encoded
together. An index maps each pair that can be merged to all its places in
them. Pairs are merged in the order of their ranks, each at all its places at once,
which adds places to the pairs that the new symbols form. Every word thus gets the
merges it would get on its own, and a very long one takes hardly longer per symbol.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.arrays import slices
from postpulse.llm.tokens import WHITE
from postpulse.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: A task forgets the words it has encoded when it knows so many.
KNOWN_WORDS = 300_000
#: Texts whose new words are encoded together.
RUN_BYTES = 4 << 20
_WHITE = re.compile(f"[{WHITE}]+")
# White space for Python's split, but not for the vocabulary's patterns.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class PairMerger:
    """The merges of a vocabulary, applied to many sequences of symbols at once."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        """``merges`` holds ``(left, right, merged)`` in the order of their ranks."""
        self._merges = merges
        self.stop = 1 + max((max(m) for m in merges), default=0)  # stands after each sequence and is in no pair
        self._size = self.stop + 1
        self._rank = {left * self._size + right: rank for rank, (left, right, _) in enumerate(merges)}
        self._pairs = np.array(sorted(self._rank), dtype=np.int64)
        self._ranks = np.array([self._rank[pair] for pair in self._pairs.tolist()], dtype=np.int64)

    def _places(self, symbols: list[int]) -> dict[int, list[int]]:
        """Where each pair that has a rank occurs, in order."""
        flat = np.array(symbols, dtype=np.int64)
        pairs = flat[:-1] * self._size + flat[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), max(len(self._pairs) - 1, 0))
        found = np.flatnonzero(self._pairs[at] == pairs) if len(self._pairs) else at[:0]
        ranks = self._ranks[at[found]]
        order = np.argsort(ranks, kind="stable")
        different, firsts = np.unique(ranks[order], return_index=True)
        return dict(zip(different.tolist(), (own.tolist() for own in np.split(found[order], firsts[1:]))))

    def __call__(self, symbols: list[int]) -> np.ndarray:
        """The merged symbols of sequences that each end with ``stop``, in the same form; uses up ``symbols``."""
        size, rank_of, merges = self._size, self._rank.get, self._merges
        symbols.append(self.stop)  # what stands before the first one, too
        places = self._places(symbols)
        before, after = array("q", range(-1, len(symbols) - 1)), array("q", range(1, len(symbols) + 1))
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = merges[rank]
            for i in sorted(places.pop(rank)):
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue  # an earlier merge took one of them
                k, h = after[j], before[i]
                symbols[i], symbols[j] = merged, -1
                after[i], before[k] = k, i
                for place, pair in ((h, symbols[h] * size + merged), (i, merged * size + symbols[k])):
                    formed = rank_of(pair)
                    if formed is None:
                        continue
                    if formed in places:
                        places[formed].append(place)
                    else:
                        places[formed] = [place]
                        heapq.heappush(active, formed)
        flat = np.array(symbols[:-1], dtype=np.int64)
        return flat[flat >= 0]


class WordTokenizer:
    """Encodes with a vocabulary file of merges over words, as the tokenizers library does.

    Normalising a piece and cutting it into words follow the file's own rules.
    Special tokens written in a text are those tokens.
    """

    def __init__(self, file: bytes):
        parts = json.loads(file)
        self._rules = Tokenizer.from_str(file.decode())
        self._cut = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._ids: dict[str, int] = parts["model"]["vocab"]
        self._end = parts["model"]["end_of_word_suffix"] or ""
        self._special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self._marks = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else re.compile("(?!)")
        self._merge = PairMerger([(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in parts["model"]["merges"]])
        self._known: dict[str, bytes] = {}

    def _words_of(self, pieces: Iterable[str]) -> dict[str, list[str]]:
        """The words of pieces that have neither white space nor marks, in the vocabulary's alphabet for bytes."""
        words, others = {}, []
        for piece in pieces:
            if piece.isascii() and piece.isprintable():  # these characters stand for themselves
                words[piece] = self._cut.findall(piece.lower())
            else:
                others.append(piece)
        normal = self._rules.normalizer.normalize_str(" ".join(others)).split(" ") if others else []
        for piece, own in zip(others, normal):
            words[piece] = [word for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(own)]
        return words

    def _merge_words(self, words: list[str]) -> None:
        """Remember the ids of words."""
        symbols: list[int] = []
        for word in words:
            symbols += map(self._ids.__getitem__, word[:-1])
            symbols += self._ids[word[-1] + self._end], self._merge.stop
        merged = self._merge(symbols)
        ends = np.flatnonzero(merged == self._merge.stop)
        ids, bounds = merged.astype("<u4").tobytes(), (4 * np.append(-1, ends)).tolist()
        self._known.update((word, ids[i + 4 : j]) for word, i, j in zip(words, bounds, bounds[1:]))

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of some different pieces between white space."""
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        simple = {piece: piece.lower() for piece in pieces if piece.isascii() and piece.isalpha()}
        marks = {mark: np.array([number], "<u4").tobytes() for mark, number in self._special.items()}
        others = self._words_of(piece for piece in pieces if piece not in simple and not self._marks.search(piece))
        marked = {piece: list(filter(None, self._marks.split(piece))) for piece in pieces if piece not in simple and piece not in others}
        parts = self._words_of({part for own in marked.values() for part in own if part not in marks})
        words = {*simple.values(), *(word for own in (*others.values(), *parts.values()) for word in own)}
        self._merge_words([word for word in words if word not in self._known])
        known = self._known.__getitem__
        ids = {piece: known(word) for piece, word in simple.items()}
        ids.update((piece, b"".join(map(known, own))) for piece, own in others.items())
        ids.update((piece, b"".join(marks[x] if x in marks else b"".join(map(known, parts[x])) for x in own)) for piece, own in marked.items())
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers; a null text has none."""
        cut = [(_WHITE.split(text) if _SEPARATORS.search(text) else text.split()) if text else [] for text in texts]
        ids = self._encode_pieces({piece for own in cut for piece in own if piece})
        ids[""] = b""  # white space at either end of a text
        return [b"".join(map(ids.__getitem__, own)) for own in cut]


def token_names(file: bytes) -> list[str]:
    """The tokens of a vocabulary file by their ids."""
    parts = json.loads(file)
    names = {number: token for token, number in parts["model"]["vocab"].items()}
    names.update((token["id"], token["content"]) for token in parts["added_tokens"])
    return [names.get(i, "") for i in range(max(names) + 1)]


def load_words(spark: SparkSession, name: str = VOCABULARY, folder: str | None = None) -> Broadcast:
    """A vocabulary file (under 2 MB), sent to the executors. ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_and_decode(docs: DataFrame, words: Broadcast, id_column: str = "doc_id") -> DataFrame:
    """``(id, ids, decoded)``: each text's ids as binary little-endian 32-bit numbers, and what they read as.

    A null or empty text has no ids. The decoded text is the ids' tokens joined by
    blanks, as in every vocabulary without a decoder. Results leave a task in small runs.
    """

    def encode(batches):
        tokenizer, name = WordTokenizer(words.value), token_names(words.value).__getitem__
        for batch in batches:
            done = 0
            for part in slices(batch.column("text"), RUN_BYTES):
                ids = tokenizer.encode(part.to_pylist())
                decoded = [" ".join(map(name, np.frombuffer(own, "<u4").tolist())) for own in ids]
                columns = [batch.column(id_column).slice(done, len(part)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "ids", "decoded"])
                done += len(part)

    texts = docs.select(id_column, "text")
    return texts.mapInArrow(encode, f"{id_column} {texts.schema[id_column].dataType.simpleString()}, ids BINARY, decoded STRING")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as the number of its tokens and two checksums."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), load_words(spark)).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
