"""Near-duplicate posts by different accounts: an exact similarity join with prefix filtering.

Words are the lower-cased content split at white space; shingles are the runs
of three consecutive words (a text under three words is one shingle of all
its words). Two posts are near duplicates when the Jaccard index of their
shingle sets is at least the threshold.

The join finds every such pair without comparing all texts:

1. Posts with an identical shingle set are grouped into one *text* (keyed by
   a hash of the sorted set), so copy-paste campaigns do not multiply its work.
2. The shingles of a text are ordered from rare to common. Two sets of
   similarity t or more share one of their first n - ceil(t * n) + 1 shingles,
   so only these rare ones are joined. Phrases that many posts share are left
   out of the join, unless the texts hold little else.
3. Pairs that can't be similar enough, by the places of the shared shingle and by
   small sketches of the sets, are left out where they meet. Every other candidate
   is verified with the Jaccard index of the shingle sets, held as 64-bit hashes.
4. Verified text pairs, and each text with itself (similarity 1), are expanded
   author by author, so posts of one author are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import SPACE_CLASS
from postpulse.plans.posts import current_posts
from postpulse.session import Workspace
from postpulse.sources.tables import tweets

#: Posts of one author with one text that are kept together in a row.
IDS_PER_ROW = 1000
#: Words of 64 bits in the sketch of a shingle set.
SKETCH_WORDS = 4


def words_of(content) -> F.Column:
    """The lower-cased words of a text: pieces between white space, empty ones dropped."""
    return F.filter(F.split(F.lower(content), SPACE_CLASS + "+"), lambda w: w != "")


def shingles(words) -> F.Column:
    """The distinct word 3-shingles of a word array, sorted; under three words, one shingle of all.

    ``words`` must be a column computed in an earlier projection: the three
    shifted copies are zipped once, and the lambda only sees zipped elements.
    """
    n = F.size(words)
    zipped = F.arrays_zip(
        words.alias("w1"), F.slice(words, 2, 1 << 30).alias("w2"), F.slice(words, 3, 1 << 30).alias("w3")
    )
    runs = F.transform(
        F.filter(zipped, lambda z: z.getField("w3").isNotNull()),
        lambda z: F.concat_ws(" ", z.getField("w1"), z.getField("w2"), z.getField("w3")),
    )
    whole = F.array(F.array_join(words, " "))
    return F.when(n == 0, F.lit(None)).when(n < 3, whole).otherwise(F.array_sort(F.array_distinct(runs)))


def _sketch(token) -> list[F.Column]:
    """The parities of a set's tokens in ``64 * SKETCH_WORDS`` bins, as aggregates over its tokens.

    Every token that only one of two sets holds changes one bit, so two
    sketches never differ in more bits than their sets differ in tokens.
    """
    word, bit = F.pmod(F.shiftright(token, 6), F.lit(SKETCH_WORDS)), F.expr("shiftleft(1L, CAST(token & 63 AS INT))")
    return [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"s{i}") for i in range(SKETCH_WORDS)]


def similar_sets(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b, similarity)``, ``a < b``, of the different token sets in ``(text, tokens)``."""
    tokens = texts.select("text", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    ranked = tokens.join(shared, "token", "left").groupBy("text", "n").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("texts", F.lit(1)).alias("texts"), "token"))).alias("ranked"),
        *_sketch(F.col("token")),
    )
    sketch = [f"s{i}" for i in range(SKETCH_WORDS)]
    # The small margin keeps a product such as 0.8 * 15 from being rounded up past its whole value.
    rare = F.col("n") - F.ceil(threshold * F.col("n") - 1e-9) + 1
    first = ranked.select("text", "n", *sketch, F.posexplode(F.slice("ranked", F.lit(1), rare.cast("int"))).alias("place", "t"))
    first = first.where("t.texts > 1").select("text", "t.token", "n", (F.col("n") - F.col("place")).alias("rest"), *sketch)
    left, right = (first.select("token", *(F.col(c).alias(c + k) for c in first.columns if c != "token")) for k in "ab")
    both = F.col("na") + F.col("nb")
    # The first token that two sets share leaves them at most the rest of either in common.
    enough = F.least("resta", "restb") >= threshold / (1 + threshold) * both - 1e-9
    unlike = sum((F.bit_count(F.col(c + "a").bitwiseXOR(F.col(c + "b"))) for c in sketch), F.lit(0))
    close = enough & (unlike <= (1 - threshold) / (1 + threshold) * both + 1e-9)
    met = left.join(right, "token").where((F.col("texta") < F.col("textb")) & close)
    candidates = met.select(F.col("texta").alias("a"), F.col("textb").alias("b")).distinct()

    sets_a, sets_b = (texts.select(F.col("text").alias(k), F.col("tokens").alias(f"s{k}")) for k in "ab")
    common = F.size(F.array_intersect("sa", "sb"))
    pairs = candidates.join(sets_a, "a").join(sets_b, "b").select(
        "a", "b", (common / (F.size("sa") + F.size("sb") - common)).alias("similarity")
    )
    return pairs.where(F.col("similarity") >= threshold)


def near_duplicate_posts_of(posts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs ``(id_a, id_b, similarity)`` of current posts by different authors, ``id_a < id_b``.

    Posts without an id, author or words take no part. The pairs of posts are
    made as the result is read; only pairs of texts are stored.
    """
    current = current_posts(posts.select("id", F.col("user.id").alias("user_id"), "content", "landed_at", "archive"))
    worded = current.where("id IS NOT NULL AND user_id IS NOT NULL AND content IS NOT NULL").select(
        "id", "user_id", words_of(F.col("content")).alias("words")
    )
    space = Workspace(posts.sparkSession, "near-duplicates")
    docs = worded.select("id", "user_id", shingles(F.col("words")).alias("sh")).where(F.col("sh").isNotNull())
    docs = space.store(docs.select(
        "id", "user_id", F.unhex(F.sha2(F.array_join("sh", "\n"), 256)).alias("text_key"),
        F.array_distinct(F.transform("sh", lambda s: F.xxhash64(s))).alias("tokens"),
    ))
    texts = docs.groupBy("text_key").agg(F.first("tokens").alias("tokens"))
    texts = space.store(texts.withColumn("text", F.monotonically_increasing_id()))

    author = ["text", "user_id"]
    placed = docs.select("id", "user_id", "text_key").join(texts.select("text_key", "text"), "text_key")
    rows = F.ceil(F.count(F.lit(1)) / IDS_PER_ROW).alias("rows")
    split = placed.select(*author, "id").join(placed.groupBy(*author).agg(rows), author)
    members = space.store(
        split.groupBy(*author, F.pmod(F.xxhash64("id"), "rows").alias("part")).agg(F.collect_list("id").alias("ids"))
    )
    same_text = texts.select(F.col("text").alias("a"), F.col("text").alias("b"), F.lit(1.0).alias("similarity"))
    text_pairs = space.store(similar_sets(texts, threshold).unionByName(same_text))
    space.drop(docs, texts)

    of_a, of_b = (
        members.select(F.col("text").alias(k), F.col("user_id").alias(f"u{k}"), F.col("ids").alias(f"i{k}")) for k in "ab"
    )
    once = F.when(F.col("a") == F.col("b"), F.col("ua") < F.col("ub")).otherwise(F.col("ua") != F.col("ub"))
    authors = text_pairs.join(of_a, "a").join(of_b, "b").where(once)
    pairs = authors.select("similarity", "ib", F.explode("ia").alias("x")).select("similarity", "x", F.explode("ib").alias("y"))
    return pairs.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity")


def near_duplicate_posts(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    return near_duplicate_posts_of(tweets(spark, data_dir), threshold)
