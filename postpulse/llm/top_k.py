"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors lie in shards of bounded size. A shard keeps one list per dimension,
sorted by that component. A query reads the lists from the end that suits the
sign of its own component, scores each vector it meets there in full, and stops
once the bound, its score with the last values read, is below its k-th best
score: no vector that it has not met can then be among its best. Blocks of
queries meet every shard, and the best of all shards are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.session import Workspace
from postpulse.sources.tables import read_table

SHARD_VECTORS = 16384
FIRST_DEPTH = 8


def _blocks(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard and vector length: its ids and vectors, and where the queries are, as binary columns.

    The queries' own ids and vectors stand beside them, since only these travel to the other shards.
    """

    def gather(batches):
        kept = [batch for batch in batches if batch.num_rows]
        if not kept:
            return
        table = pa.Table.from_batches(kept).combine_chunks()
        ids, asked = table["id"].to_numpy(), table["asked"].to_numpy()
        vectors = table["vector"].chunk(0)
        sizes, flat = pc.list_value_length(vectors).to_numpy(), vectors.flatten().to_numpy()
        first = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            rows = flat[first[own, None] + np.arange(size)]
            places = np.flatnonzero(asked[own])
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "size": pa.array([size], pa.int32()),
                    "ids": [ids[own].tobytes()],
                    "vectors": [rows.tobytes()],
                    "places": [places.tobytes()],
                    "query_ids": [ids[own][places].tobytes()],
                    "queries": [rows[places].tobytes()],
                }
            )

    schema = "shard INT, size INT, ids BINARY, vectors BINARY, places BINARY, query_ids BINARY, queries BINARY"
    return vectors.repartition(shards).mapInArrow(gather, schema)


class SortedLists:
    """One shard's vectors and, for each dimension, their order by that component from both ends."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = int(np.abs(vectors).max(initial=0))
        rising = np.argsort(vectors, axis=0, kind="stable").T
        self.lists = lists = np.stack((rising[:, ::-1], rising))  # from the largest value, from the smallest
        self.typed: dict[type, tuple[np.ndarray, np.ndarray]] = {}
        self.places = np.empty(lists.shape, dtype=np.int16 if len(ids) <= 1 << 15 else np.int64)
        np.put_along_axis(self.places, lists, np.arange(len(ids))[None, None], axis=2)

    def numbers_for(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The vectors and the lists' values, in the fastest type that keeps all sums with this query exact."""
        # Sums below 2**24 (2**53) are exact as 32-bit (64-bit) floating-point numbers.
        reach = max(1, self.largest) * max(1, int(np.abs(query).max(initial=0))) * max(1, len(query))
        kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        if kind not in self.typed:
            vectors = self.vectors.astype(kind)
            self.typed[kind] = vectors, np.take_along_axis(vectors.T[None], self.lists, axis=2)
        return self.typed[kind]

    def best(self, query: np.ndarray, k: int, own: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best vectors, without position ``own``; ties go to smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        side = (query[used] < 0).astype(np.int64)
        vectors, values = self.numbers_for(query)
        query = query.astype(vectors.dtype)
        # Reading all lists in step meets a vector at its first place in any of them.
        met_at = self.places[side, used].min(axis=0) if len(used) else np.zeros(n, dtype=np.int64)
        if own is not None:
            met_at[own] = -1
        bound_at = lambda depth: values[side, used, depth - 1] @ query[used]
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=vectors.dtype)
        depth, target = 0, min(n, FIRST_DEPTH)
        while depth < n:
            fresh = np.flatnonzero((met_at >= depth) & (met_at < target))
            depth = target
            # Most of the shard is scored faster in place than gathered first.
            new = vectors[fresh] @ query if 4 * len(fresh) < n else (vectors @ query)[fresh]
            rows, scores = np.concatenate((rows, fresh)), np.concatenate((scores, new))
            target = min(n, 16 * depth)
            if len(rows) < k:
                continue
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            rows, scores = rows[scores >= least], scores[scores >= least]
            if bound_at(depth) < least:
                break
            # Read on to the first depth whose bound falls below the k-th score so far, but at most 16 times as deep.
            low, high = min(n, depth + 1), target
            while low < high:
                middle = (low + high) // 2
                low, high = (low, middle) if bound_at(middle) < least else (middle + 1, high)
            target = low
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers without
    nulls; ``is_query`` picks the queries among its rows. A query's own row is
    no candidate, but other rows with its id are. Only vectors of one length
    are compared. Ties go to the smaller id. Scores must fit 64 bits.
    """
    space = Workspace(vectors.sparkSession, "top_k")
    shards = max(1, math.ceil(vectors.count() / SHARD_VECTORS))
    blocks = space.store(_blocks(vectors.select("id", "vector", F.coalesce(is_query, F.lit(False)).cast("tinyint").alias("asked")), shards))

    def search(batches):
        held, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if held != (row["shard"], row["size"]):
                    held = (row["shard"], row["size"])
                    own_ids = np.frombuffer(row["ids"], np.int64)
                    vectors = np.frombuffer(row["vectors"], np.int64)
                    lists = SortedLists(own_ids, vectors.reshape(len(own_ids), row["size"]))
                ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(ids), row["size"])
                found = []
                for place, query_id, query in zip(np.frombuffer(row["places"], np.int64), ids, queries):
                    own = int(place) if row["query_shard"] == row["shard"] else None
                    near, scores = lists.best(query, k, own)
                    found.append((np.full(len(near), place), np.full(len(near), query_id), lists.ids[near], scores.astype(np.int64)))
                if found:
                    place, query, near, scores = (np.concatenate(x) for x in zip(*found))
                    shard = np.full(len(near), row["query_shard"], np.int32)
                    size = np.full(len(near), row["size"], np.int32)
                    yield pa.RecordBatch.from_pydict({"shard": shard, "size": size, "place": place, "query_id": query, "vec_id": near, "score": scores})

    asking = blocks.where("length(places) > 0").select(
        F.col("shard").alias("query_shard"), "size", "places", "query_ids", "queries"
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    pairs = asking.join(blocks.select("shard", "size", "ids", "vectors"), ["shard", "size"])
    found = pairs.mapInArrow(search, "shard INT, size INT, place BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT")
    # Places count within the vectors of one length.
    best_first = Window.partitionBy("shard", "size", "place").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, on components scaled to whole numbers.

    Vectors that are null, or hold a null or a component that is not finite, take no part.
    """
    table = read_table(spark, data_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = table.where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector")).where("id IS NOT NULL")
    return top_k(vectors, F.col("id") % 20 == 0, 20)
