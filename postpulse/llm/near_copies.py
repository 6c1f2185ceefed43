"""Near copies by SimHash fingerprints, matched through the anchors of a covering code.

Two fingerprints that differ in at most four of 64 bits differ in at most one
bit of some block, when the bits are cut into three blocks. Within a block, the
anchors are the codewords of a Hamming code (15 bits, covering radius one) times
all values of the other six bits. Each fingerprint goes to every anchor within
that radius plus the one bit it may differ by, so that it meets the home anchor
of all its partners. Fingerprints are compared only with those at the same
anchor. Equal fingerprints are one from the start, and an anchor passes on a
spanning tree of its links rather than all pairs, so large groups of copies cost
no more than their size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.graph import connected_components
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

BLOCKS, CODE_BITS, FREE_BITS = 3, 15, 6
BLOCK_BITS = CODE_BITS + FREE_BITS
SEED = 42
PIECE = 1 << 16  # shingles whose bits are counted at once
SMALL = 64  # anchors with up to so many fingerprints are compared many at a time


def simhash(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed number; 0 without words.

    Each shingle votes with the bits of its XXH64 hash, repeats included. A bit
    is set if more than half of the votes are.
    """
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    line = b" ".join(words)
    spans = map(slice, starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(line.__getitem__, spans), repeat(SEED)), np.uint64, n)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, n, PIECE):
        part = hashes[i : i + PIECE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text; words end at ASCII white space, and A-Z are lower-cased."""

    @F.arrow_udf("bigint")
    def of_texts(column: pa.Array) -> pa.Array:
        return pa.array([simhash(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in column.cast(pa.large_binary())], pa.int64())

    return of_texts(text)


def _codewords_near() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value, its nearest Hamming codeword and all codewords within two bits.

    Lists that are shorter than eight repeat their first codeword.
    """
    values = np.arange(1 << CODE_BITS)
    fault = np.zeros_like(values)
    for bit in range(CODE_BITS):
        fault ^= np.where(values >> bit & 1, bit + 1, 0)
    flip = lambda place: np.where(place > 0, 1 << np.maximum(place - 1, 0), 0)
    home = values ^ flip(fault)
    near = [home]
    for bit in range(1, CODE_BITS + 1):
        other = fault ^ bit
        near.append(np.where((fault > 0) & (bit < other), values ^ flip(np.full_like(values, bit)) ^ flip(other), home))
    near = np.sort(np.array(near).T, axis=1)
    fresh = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
    order = np.argsort(~fresh, axis=1, kind="stable")[:, :8]
    lists = np.take_along_axis(np.where(fresh, near, near[:, :1]), order, axis=1)
    return home, lists


def at_anchors(prints: DataFrame) -> DataFrame:
    """``(anchor, print, home)``: every anchor that a fingerprint goes to, and whether it is the nearest of its block."""

    def place(batches):
        home_of, near = _codewords_near()
        for batch in batches:
            prints = batch.column("print").to_numpy()
            for block in range(BLOCKS):
                value = (prints.view(np.uint64) >> np.uint64(block * BLOCK_BITS)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)
                code, free = value & ((1 << CODE_BITS) - 1), value >> CODE_BITS
                home = free << CODE_BITS | home_of[code]
                anchors = np.concatenate(
                    ((free << CODE_BITS)[:, None] | near[code], home[:, None] ^ (1 << np.arange(CODE_BITS, BLOCK_BITS))), axis=1
                )
                again = np.zeros(anchors.shape, dtype=bool)
                again[:, 1:8] = anchors[:, 1:8] == anchors[:, :1]
                row, _ = np.nonzero(~again)
                anchors = anchors[~again]
                yield pa.RecordBatch.from_pydict(
                    {"anchor": anchors | block << BLOCK_BITS, "print": prints[row], "home": anchors == home[row]}
                )

    return prints.select("print").mapInArrow(place, "anchor BIGINT, print BIGINT, home BOOLEAN")


def _spanning_links(prints: np.ndarray, home: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one anchor that are linked to one at home there."""
    left, links = np.ones(len(prints), dtype=bool), []
    rest = np.arange(len(prints))
    for seed in np.flatnonzero(home):
        if not left[seed]:
            continue
        left[seed] = False
        waiting = [seed]
        while waiting:
            at = waiting.pop()
            rest = rest[left[rest]]
            found = rest[np.bitwise_count(prints[rest] ^ prints[at]) <= most]
            if len(found):
                left[found] = False
                waiting.extend(found.tolist())
                links.append((np.full(len(found), prints[at]), prints[found]))
    return links


def links(prints: DataFrame, most: int) -> DataFrame:
    """``(src, dst)`` links of at most ``most`` bits that connect what such links connect."""
    if most >= 2 * BLOCKS:
        raise ValueError(f"anchors are laid out for fewer than {2 * BLOCKS} differing bits")

    def compare(anchor: np.ndarray, prints: np.ndarray, home: np.ndarray):
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        sizes = np.diff(np.append(starts, len(anchor)))
        own = np.repeat(np.arange(len(starts)), sizes)
        seeds = np.flatnonzero(home & (sizes[own] <= SMALL))
        for part in np.array_split(seeds, max(1, len(seeds) >> 15)):
            n = sizes[own[part]]
            one = np.repeat(part, n)
            two = np.repeat(starts[own[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            near = (np.bitwise_count(prints[one] ^ prints[two]) <= most) & (one != two)
            yield prints[one[near]], prints[two[near]]
        for group in np.flatnonzero(sizes > SMALL):
            part = slice(starts[group], starts[group] + sizes[group])
            yield from _spanning_links(prints[part], home[part], most)

    def compare_all(batches):
        names, kept = ("anchor", "print", "home"), None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
            kept = new if kept is None else [np.concatenate(x) for x in zip(kept, new)]
            whole = int(np.searchsorted(kept[0], kept[0][-1]))  # the last anchor may go on in the next batch
            yield from _linked(compare(*(x[:whole] for x in kept)))
            kept = [x[whole:] for x in kept]
        if kept is not None:
            yield from _linked(compare(*kept))

    def _linked(pairs):
        pairs = list(pairs)
        if pairs:
            src, dst = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
            yield pa.RecordBatch.from_pydict({"src": src, "dst": dst})

    placed = at_anchors(prints).repartition("anchor").sortWithinPartitions("anchor")
    return placed.mapInArrow(compare_all, "src BIGINT, dst BIGINT")


def near_copy_groups(rows: DataFrame, most: int = 4) -> DataFrame:
    """``(id, print, component_id)``: the smallest id that each row reaches over links.

    ``rows`` has ``id`` and ``print``; rows link if their fingerprints differ in
    at most ``most`` bits. Read twice, so it should be stored.
    """
    space = Workspace(rows.sparkSession, "near_copies")
    first = space.store(rows.groupBy("print").agg(F.min("id").alias("first")))
    edges = space.store(links(first, most))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    found = connected_components(nodes, edges).withColumnRenamed("node", "print")
    root = F.coalesce("component", "print")
    rooted = space.store(first.join(found, "print", "left").select("print", "first", root.alias("root")))
    space.drop(edges)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("print", "component_id"), "print").select("id", "print", "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of near copies.

    A null or empty text has fingerprint zero and links like any other.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), fingerprint(F.col("text")).alias("print"))
    groups = near_copy_groups(Workspace(spark, "fingerprints").store(docs))
    as_hex = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), as_hex.alias("fingerprint"), "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, as it is."""
    columns = docs.columns
    held = Workspace(spark, "copies").store(
        docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("id"), fingerprint(docs["text"]).alias("print"))
    )
    first = near_copy_groups(held.select("id", "print")).where("id = component_id").select("id")
    return held.join(first, "id", "left_semi").select("doc.*")
