"""Iterative graph operators expressed as DataFrame joins and aggregations.

Each round is one or two shuffle joins; its result is written to the shared
checkpoint folder, so a lost executor recomputes one round, not the whole loop,
and the copy of the round before is deleted. The driver only sees one small
number per round (how many rows changed), never the graph itself. Loops end
when nothing changes any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import Workspace


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` and is
    taken as undirected. Returns ``(node, component)``.

    This is the alternating large-star / small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which converges in
    O(log^2 n) rounds. Every step is a grouped ``min`` (partial aggregation
    absorbs hub nodes) and a join of the edge list with one row per node.
    """
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).distinct()
    space = Workspace(edges.sparkSession, "components")
    e = space.store(e)
    changed = 1
    while changed:
        # Large star: link every larger neighbour of u to the smallest node of N(u) + u.
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(low, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
        large = large.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
            F.col("u") != F.col("v")
        ).distinct()
        # Small star: link every smaller-or-equal neighbour of u, and u, to the smallest of them.
        down = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        low2 = down.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        small = down.join(low2, "u").select(F.col("v").alias("x"), "m").unionByName(
            low2.select(F.col("u").alias("x"), "m")
        )
        nxt = small.where(F.col("x") != F.col("m")).select(
            F.least("x", "m").alias("u"), F.greatest("x", "m").alias("v")
        ).distinct()
        nxt = space.store(nxt)
        changed = nxt.join(e, ["u", "v"], "left_anti").limit(1).count() or int(nxt.count() != e.count())
        space.drop(e)
        e = nxt
    labels = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    out = nodes.select("node").distinct().join(labels, "node", "left")
    return out.select("node", F.coalesce("component", "node").alias("component"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """The greatest k for every node such that the k-core holds it: ``(node, neighbours, core)``.

    ``edges`` has ``src`` and ``dst`` and is taken as undirected; loops don't
    count. Every node starts with its number of neighbours and takes, round by
    round, the greatest h such that h neighbours have h or more. The values only
    fall, and end at the core numbers (Lü et al., "The H-index of a network
    node and its relation to degree and coreness", 2016). Neighbours of equal
    value are counted before the ranking, so a hub has few rows in it.
    """
    space = Workspace(edges.sparkSession, "cores")
    one_way = edges.where("src != dst").select("src", "dst")
    both = space.store(one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    degrees = space.store(both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("neighbours")))
    cores = space.store(degrees.select("node", F.col("neighbours").alias("core")))
    from_the_top = Window.partitionBy("src").orderBy(F.desc("core"))
    total, before = cores.agg(F.sum("core")).first()[0], None
    while total != before:
        near = both.join(cores.withColumnRenamed("node", "dst"), "dst").groupBy("src", "core").count()
        reached = near.select("src", F.least("core", F.sum("count").over(from_the_top)).alias("h"))
        lower = space.store(reached.groupBy(F.col("src").alias("node")).agg(F.max("h").alias("core")))
        space.drop(cores)
        cores, before, total = lower, total, lower.agg(F.sum("core")).first()[0]
    result = space.store(degrees.join(cores, "node"))
    space.drop(both, degrees, cores)
    return result


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """PageRank over a weighted directed graph: ``(node, rank)``, ranks summing to 1.

    ``edges`` has ``src``, ``dst`` and ``weight``; a node's rank flows to its
    out-neighbours in proportion to edge weight, and the rank of nodes without
    out-edges is spread evenly over all nodes. The edge list is written once
    with each edge's share of its source's weight. Each round is written too
    (the next one reads it twice, so an uncut plan would double in size) and
    measured by one aggregate: the largest relative change and the rank held
    by nodes without out-edges. Iteration stops when no rank changes by more
    than ``tolerance`` relative, which bounds the distance to the fixed point
    by about ``tolerance`` x
    damping / (1 - damping).
    """
    space = Workspace(nodes.sparkSession, "page_rank")
    node_ids = space.store(nodes.select("node").distinct())
    n = node_ids.count()
    if n == 0:
        return node_ids.select("node", F.lit(0.0).alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("w_out")).alias("share"))
    links = space.store(links)
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = space.store(
        node_ids.join(has_out, "node", "left").select(
            "node", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")
        )
    )
    dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    change = 1.0
    while change >= tolerance:
        flow = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        nxt = ranks.join(flow, "node", "left").select(
            "node",
            "has_out",
            (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"),
        )
        nxt = space.store(nxt)
        stats = nxt.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("change"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        space.drop(ranks)
        ranks, dangling, change = nxt, stats["dangling"], stats["change"] or 0.0
    space.drop(links, node_ids)
    return ranks.select("node", "rank")


def walk_to_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links to the last reachable node, by pointer doubling.

    ``links`` has one row per node: ``(node, parent)``, ``parent`` null when the
    node has no parent among the nodes. Returns ``(node, top, depth)`` with the
    number of links followed. Each round doubles the distance jumped, so a
    chain of length L needs about log2(L) rounds of one join each. Links that
    run in a circle have no root and raise ``ValueError``.
    """
    state = links.select(
        "node",
        F.coalesce("parent", "node").alias("top"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("parent").isNull().alias("done"),
    )
    space = Workspace(links.sparkSession, "roots")
    state = space.store(state)
    pending, deepest = 1, 1
    while pending:
        ahead = state.select(
            F.col("node").alias("top"), F.col("top").alias("top2"),
            F.col("depth").alias("depth2"), F.col("done").alias("done2"),
        )
        nxt = state.join(ahead, "top", "left").select(
            "node",
            F.when(F.col("done"), F.col("top")).otherwise(F.col("top2")).alias("top"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("depth2")).alias("depth"),
            F.when(F.col("done"), F.lit(True)).otherwise(F.col("done2")).alias("done"),
        )
        nxt = space.store(nxt)
        pending = nxt.where(~F.col("done")).limit(1).count()
        space.drop(state)
        state, deepest = nxt, 2 * deepest
        if pending and deepest > 2 * state.count():
            raise ValueError("some parent links form a circle")
    return state.select("node", "top", "depth")
