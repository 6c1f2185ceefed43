"""URL filtering by rules and, where none fits, by a logistic regression on character n-grams.

The model reads the host and the path as hashed sequences of three to five
characters and learns from a small table of labelled URLs, so it also judges
hosts that it has never seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
FEATURES = 1 << 16
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; null if none does.

    A rule is a host and the start of a path, as in ``example.com/en/``, with a
    verdict. It fits its host and all subdomains. The list should be short.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda x: (len(x[0]), x[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _sequences(text: Column, n: int, mark: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))


def grams(host: Column, path: Column) -> Column:
    """All character sequences of host and path, each marked with the part that it comes from."""
    parts = ((mark, F.concat(F.lit("^"), part, F.lit("$"))) for mark, part in (("h", host), ("p", path)))
    return F.concat(*[_sequences(text, n, mark) for mark, text in parts for n in GRAMS])


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Fit on ``(url, blocked)`` rows with ``blocked`` 0 or 1; both must occur."""
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = labelled.select(grams(host, path).alias("grams"), F.col("blocked").cast("double").alias("label"))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(regParam=0.01, maxIter=100).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page; a null ``url`` is judged as an empty one."""
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    found = parts.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = fit_urls(labelled).transform(found.withColumn("grams", grams(F.col("host"), F.col("path"))))
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"))
