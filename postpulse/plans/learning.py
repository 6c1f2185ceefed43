"""Learned models over posts: language identification, topics and account
embeddings. Training and scoring run as distributed jobs, for languages and
accounts with Spark ML; the fitted language model is saved so a later run can
reload it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import emojis, handle_of, hashtags, mentions
from postpulse.operators.topics import fit_topics
from postpulse.plans.posts import current_posts
from postpulse.plans.similarity import words_of
from postpulse.session import Workspace, scratch_path
from postpulse.sources.tables import tweets

# Language codes the classifier learns to tell apart.
CLASSIFIER_LANGS = ("en", "hi", "pa", "es")


# -- language identification ---------------------------------------------------

def _labelled_posts(posts: DataFrame) -> DataFrame:
    current = current_posts(posts.select("id", "content", "lang", "landed_at", "archive"))
    return current.where(
        F.col("content").isNotNull() & (F.col("content") != "") & F.col("lang").isin(*CLASSIFIER_LANGS)
    ).select("id", "lang", F.split(F.lower(F.col("content")), "").alias("chars"))


def character_counts() -> PipelineModel:
    """Counts of hashed characters and pairs of characters; nothing of it is learned."""
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    tf_chars = HashingTF(inputCol="chars", outputCol="tf_chars", numFeatures=1 << 14)
    tf_bigrams = HashingTF(inputCol="bigrams", outputCol="tf_bigrams", numFeatures=1 << 16)
    counts = VectorAssembler(inputCols=["tf_chars", "tf_bigrams"], outputCol="counts")
    return PipelineModel(stages=[bigrams, tf_chars, tf_bigrams, counts])


def language_pipeline() -> Pipeline:
    """TF-IDF weights of the counts and multinomial logistic regression."""
    weights = IDF(inputCol="counts", outputCol="features")
    labels = StringIndexer(inputCol="lang", outputCol="label")
    model = LogisticRegression(maxIter=40, regParam=0.001, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[weights, labels, model])


def train_language_model(posts: DataFrame, model_path: str) -> PipelineModel:
    """Fit on the training split (post id modulo 5 is not 0) and save to ``model_path``.

    Fitting reads its input several times, so the texts are counted once and the counts stored.
    """
    train = _labelled_posts(posts).where(F.pmod(F.col("id"), F.lit(5)) != 0)
    counting, space = character_counts(), Workspace(posts.sparkSession, "languages")
    counts = space.store(counting.transform(train).select("lang", "counts"))
    model = PipelineModel(stages=[*counting.stages, *language_pipeline().fit(counts).stages])
    model.write().overwrite().save(model_path)
    space.drop(counts)
    return model


def score_languages(posts: DataFrame, model_path: str) -> DataFrame:
    """Reload the saved model and predict the test split: ``(id, lang, predicted)``."""
    model = PipelineModel.load(model_path)
    test = _labelled_posts(posts).where(F.pmod(F.col("id"), F.lit(5)) == 0)
    scored = model.transform(test)
    labels = model.stages[-2].labels
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return names.transform(scored).select("id", "lang", "predicted")


def language_classifier(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    posts = tweets(spark, data_dir)
    path = model_path or scratch_path(spark, "language_model")
    train_language_model(posts, path)
    return score_languages(posts, path)


# -- topics ------------------------------------------------------------------------

#: Features that the words of the topic model are hashed to.
TOPIC_FEATURES = 1 << 18


def _feature_of(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TOPIC_FEATURES))


def post_topic_clusters_of(posts: DataFrame, topics: int = 8, seed: int = 3) -> DataFrame:
    """LDA topics over all words, hashtags and emojis of current posts.

    Words are hashed, so the model has the same size for any vocabulary.

    Returns ``(id, topic, weight, terms)``: the post's most likely topic, its
    probability and that topic's ten heaviest terms (fewer, or null, if it has no more).
    """
    spark = posts.sparkSession
    current = current_posts(posts.select("id", "content", "landed_at", "archive"))
    texts = current.where(F.col("content").isNotNull()).select("id", "content", words_of(F.col("content")).alias("w"))
    tokens = texts.select(
        "id",
        F.coalesce(
            F.concat(
                F.filter(F.col("w"), lambda t: t.rlike(r"^\p{L}+$")),
                F.transform(hashtags("content"), F.lower),
                emojis("content"),
            ),
            F.array().cast("array<string>"),
        ).alias("tokens"),
    )
    # Posts without tokens go after storing: a filter before it would find all tokens twice.
    stored = Workspace(spark, "topics").store(tokens.withColumn("features", F.transform("tokens", _feature_of)))
    tokens = stored.where(F.size("tokens") > 0)
    model = fit_topics(tokens, TOPIC_FEATURES, topics, passes=20, seed=seed)
    # Some features may belong to no word, so more than ten are looked up.
    heaviest = spark.createDataFrame(model.heaviest(50), "topic INT, place INT, feature INT")
    words = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("uses"))
    named = words.withColumn("feature", _feature_of(F.col("term"))).join(F.broadcast(heaviest), "feature")
    # Of the words that share a feature, the most used one names it.
    names = named.groupBy("topic", "place").agg(F.max_by("term", F.struct("uses", "term")).alias("term"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "term")))["term"]
    topic_terms = names.groupBy("topic").agg(F.slice(in_order, 1, 10).alias("terms"))
    return model.topics_of(tokens).join(F.broadcast(topic_terms), "topic", "left").select("id", "topic", "weight", "terms")


def post_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_topic_clusters_of(tweets(spark, data_dir))


# -- account embeddings ------------------------------------------------------------

def numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``, whole numbers from 0 without gaps, to the rows of a stored table.

    Each input split numbers its own rows, after the counts of the splits before it.
    """
    placed = rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("_split", F.shiftright("_at", 33))
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)  # one row per split
    firsts = placed.groupBy("_split").count().select("_split", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    number = F.col("_first") + F.col("_at").bitwiseAND((1 << 33) - 1)
    return placed.join(firsts, "_split").withColumn("number", number.cast("int")).drop("_at", "_split", "_first")


def author_mention_embeddings_of(posts: DataFrame, rank: int = 16, seed: int = 5) -> DataFrame:
    """Vectors for accounts from the mention graph, by implicit-feedback ALS.

    The author x mentioned-handle matrix of mention counts is made symmetric
    (mentioning and being mentioned are both ties) and factorised; each
    account's factor vector is its embedding. Returns ``(handle, embedding)``.
    """
    rows = posts.where(F.col("user.username").isNotNull()).select(
        F.lower(F.col("user.username")).alias("a"), F.explode(F.transform(mentions("content"), handle_of)).alias("b")
    ).where(F.col("a") != F.col("b"))
    ties = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b"))).groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("float").alias("w")
    )
    space = Workspace(posts.sparkSession, "accounts")
    ties = space.store(ties)
    numbers = space.store(numbered(space.store(ties.select(F.col("a").alias("handle")).distinct())))
    ratings = ties.join(numbers.select(F.col("handle").alias("a"), F.col("number").alias("u")), "a").join(
        numbers.select(F.col("handle").alias("b"), F.col("number").alias("v")), "b"
    ).select("u", "v", "w")
    als = ALS(rank=rank, implicitPrefs=True, alpha=10.0, regParam=0.05, maxIter=10, seed=seed,
              userCol="u", itemCol="v", ratingCol="w", coldStartStrategy="drop")
    model = als.fit(ratings)
    factors = model.userFactors.select(F.col("id").alias("number"), F.col("features").alias("embedding"))
    return factors.join(numbers, "number").select("handle", "embedding")


def author_mention_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_mention_embeddings_of(tweets(spark, data_dir))


def similar_accounts(embeddings: DataFrame, handle: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts whose embeddings are closest (cosine) to ``handle``'s."""
    sized = embeddings.select(
        "handle", "embedding", F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)).alias("n")
    )
    unit = sized.select("handle", F.transform("embedding", lambda x: x / F.col("n")).alias("u"))
    probe = unit.where(F.col("handle") == handle).first()
    if probe is None:
        return unit.select("handle", F.lit(0.0).alias("cosine")).limit(0)
    query = F.lit([float(x) for x in probe["u"]])
    scored = unit.where(F.col("handle") != handle).select(
        "handle", F.aggregate(F.zip_with("u", query, lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b).alias("cosine")
    )
    return scored.orderBy(F.col("cosine").desc(), "handle").limit(k)
