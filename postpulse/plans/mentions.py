"""The who-mentions-whom graph and the reply graph.

Handles are compared lower-cased and without '@': the author side is
``user.username`` and the target side each mention found in ``content``.
Rows with a null username are left out of the author graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import handle_of, mentions
from postpulse.functions.reference_sql import MENTION
from postpulse.operators import token_tallies
from postpulse.operators.graph import connected_components, core_numbers, page_rank, walk_to_roots
from postpulse.plans.posts import current_posts
from postpulse.sources.tables import tweets


def _targets(text_col: str = "content"):
    return F.transform(mentions(text_col), handle_of)


def mention_edges_of(posts: DataFrame) -> DataFrame:
    """Directed edges ``(source, target, mentions, posts)``: occurrences and rows.

    Each row's targets are tallied inside the row, so occurrences and rows per
    edge come out of one aggregation. Self-mentions are kept.
    """
    found = posts.where(F.col("user.username").isNotNull()).select(
        F.lower(F.col("user.username")).alias("source"), _targets().alias("_m")
    )
    rows = found.select("source", F.explode(token_tallies(F.col("_m"))).alias("t"))
    return rows.groupBy("source", F.col("t.token").alias("target")).agg(
        F.sum("t.n").alias("mentions"), F.count(F.lit(1)).alias("posts")
    )


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_edges_of(tweets(spark, data_dir))


def mutual_mentions_of(posts: DataFrame) -> DataFrame:
    """Pairs of handles that mention each other: ``(handle_a, handle_b, a_to_b, b_to_a)``, a < b.

    A join of the aggregated edge list with itself on the reversed key; each
    side has one row per edge, so the join has no fan-out.
    """
    edges = mention_edges_of(posts).where(F.col("source") != F.col("target")).select(
        "source", "target", "mentions"
    )
    forward = edges.where(F.col("source") < F.col("target")).select(
        F.col("source").alias("handle_a"), F.col("target").alias("handle_b"), F.col("mentions").alias("a_to_b")
    )
    backward = edges.where(F.col("source") > F.col("target")).select(
        F.col("target").alias("handle_a"), F.col("source").alias("handle_b"), F.col("mentions").alias("b_to_a")
    )
    return forward.join(backward, ["handle_a", "handle_b"])


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mutual_mentions_of(tweets(spark, data_dir))


def mention_reconciliation_of(posts: DataFrame) -> DataFrame:
    """Per handle: rows whose text mentions it, rows whose mention list holds it, and both.

    Within a row each side counts a handle once. Both sides are made distinct
    inside the row and merged there, so one aggregation counts all three.
    """
    text_side = F.array_distinct(_targets())
    listed = F.array_distinct(
        F.filter(F.transform(F.col("mentionedUsers"), lambda m: F.lower(m["username"])), lambda h: h.isNotNull())
    )
    sides = posts.select(
        F.coalesce(text_side, F.array().cast("array<string>")).alias("_t"),
        F.coalesce(listed, F.array().cast("array<string>")).alias("_l"),
    )
    text_side, listed = F.col("_t"), F.col("_l")
    both_sides = F.transform(
        F.array_union(text_side, listed),
        lambda h: F.struct(
            h.alias("handle"),
            F.array_contains(text_side, h).alias("in_text"),
            F.array_contains(listed, h).alias("in_list"),
        ),
    )
    rows = sides.select(F.explode(both_sides).alias("h"))
    return rows.groupBy(F.col("h.handle").alias("handle")).agg(
        F.count_if("h.in_text").alias("text_posts"),
        F.count_if("h.in_list").alias("listed_posts"),
        F.count_if(F.col("h.in_text") & F.col("h.in_list")).alias("both_posts"),
    )


def mention_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_reconciliation_of(tweets(spark, data_dir))


def _author_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (authors and mentioned handles) and directed weighted edges without self-loops."""
    edges = mention_edges_of(posts)
    authors = posts.where(F.col("user.username").isNotNull()).select(F.lower(F.col("user.username")).alias("node"))
    nodes = authors.unionByName(edges.select(F.col("target").alias("node"))).distinct()
    links = edges.where(F.col("source") != F.col("target")).select(
        F.col("source").alias("src"), F.col("target").alias("dst"), F.col("mentions").cast("double").alias("weight")
    )
    return nodes, links


def mention_graph_components_of(posts: DataFrame) -> DataFrame:
    """Per handle: its component (smallest handle in it, code-point order) and the component's size."""
    nodes, links = _author_graph(posts)
    labels = connected_components(nodes, links.select("src", "dst"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("handle"), "component", "size")


def mention_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_graph_components_of(tweets(spark, data_dir))


def mention_pagerank_of(posts: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every handle on the mention graph, edges weighted by occurrences."""
    nodes, links = _author_graph(posts)
    ranks = page_rank(nodes, links, damping=damping)
    return ranks.select(F.col("node").alias("handle"), "rank")


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_pagerank_of(tweets(spark, data_dir))


def mention_core_accounts_of(posts: DataFrame) -> DataFrame:
    """How deep every handle sits in the mention graph: ``(handle, neighbours, core)``.

    Handles are neighbours if either mentions the other. ``core`` is 0 for a handle without neighbours.
    """
    edges = mention_edges_of(posts).select(F.col("source").alias("src"), F.col("target").alias("dst"))
    authors = posts.select(F.lower("user.username").alias("node")).where("node IS NOT NULL")
    handles = authors.unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    depth = handles.join(core_numbers(edges), "node", "left").na.fill(0, ["neighbours", "core"])
    return depth.withColumnRenamed("node", "handle")


def mention_core_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_core_accounts_of(tweets(spark, data_dir))


def reply_chains_of(posts: DataFrame) -> DataFrame:
    """Per distinct post id: the top of its reply chain, the depth, and whether
    the chain stops at a post whose parent is missing from the table."""
    current = current_posts(posts.select("id", "inReplyToTweetId", "landed_at", "archive")).select(
        "id", F.col("inReplyToTweetId").alias("reply_to")
    )
    known = current.select(F.col("id").alias("reply_to"), F.lit(True).alias("known"))
    linked = current.join(known, "reply_to", "left").select(
        F.col("id").alias("node"),
        F.when(F.col("known"), F.col("reply_to")).alias("parent"),
        (F.col("reply_to").isNotNull() & F.col("known").isNull()).alias("missing"),
    )
    walked = walk_to_roots(linked.select("node", "parent"))
    tops = linked.select(F.col("node").alias("top"), F.col("missing").alias("parent_missing"))
    return walked.join(tops, "top").select(
        F.col("node").alias("id"), F.col("top").alias("top_id"), F.col("depth").cast("int").alias("depth"),
        "parent_missing",
    )


def reply_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return reply_chains_of(tweets(spark, data_dir))


# Reference SQL (DuckDB, tables registered as views) for the reports above.

_EDGES = (
    f"r AS (SELECT row_number() OVER () AS rid, lower(\"user\".username) AS source, "
    f"regexp_extract_all(content, {MENTION}) AS m FROM tweets WHERE \"user\".username IS NOT NULL), "
    "u AS (SELECT rid, source, lower(substring(unnest(m), 2)) AS target FROM r), "
    "edges AS (SELECT source, target, count(*) AS mentions, count(DISTINCT rid) AS posts FROM u GROUP BY 1, 2) "
)

MENTION_EDGES_SQL = "WITH " + _EDGES + "SELECT source, target, mentions, posts FROM edges"

MUTUAL_MENTIONS_SQL = (
    "WITH " + _EDGES + "SELECT a.source AS handle_a, a.target AS handle_b, a.mentions AS a_to_b, "
    "b.mentions AS b_to_a FROM edges a JOIN edges b ON a.source = b.target AND a.target = b.source "
    "WHERE a.source < a.target"
)

MENTION_RECONCILIATION_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, regexp_extract_all(content, {MENTION}) AS m, mentionedUsers "
    "FROM tweets), "
    "t AS (SELECT DISTINCT rid, lower(substring(unnest(m), 2)) AS handle FROM r), "
    "l AS (SELECT DISTINCT rid, lower(unnest(mentionedUsers).username) AS handle FROM r), "
    "l2 AS (SELECT * FROM l WHERE handle IS NOT NULL), "
    "b AS (SELECT coalesce(t.rid, l2.rid) AS rid, coalesce(t.handle, l2.handle) AS handle, "
    "t.rid IS NOT NULL AS in_t, l2.rid IS NOT NULL AS in_l FROM t FULL JOIN l2 ON t.rid = l2.rid AND t.handle = l2.handle) "
    "SELECT handle, count(*) FILTER (WHERE in_t) AS text_posts, count(*) FILTER (WHERE in_l) AS listed_posts, "
    "count(*) FILTER (WHERE in_t AND in_l) AS both_posts FROM b GROUP BY 1"
)
