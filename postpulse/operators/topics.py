"""Topics of texts by latent Dirichlet allocation, for corpora of any size.

A pass infers the topics of all texts, a block of texts at a time, adds up per word
what the topics had in it and moves the model towards these sums. This is online
variational Bayes with the whole corpus as its batch, where only the sums, one per
feature and topic, leave the tasks. Words are given as features, whole numbers from 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A pass moves the model by ``(OFFSET + pass) ** -DECAY`` of the way.
OFFSET, DECAY = 1024.0, 0.51
#: The topics of a text are settled when their weights change by less than this on average.
TOLERANCE = 1e-3
#: Pairs of steps that are carried on further in the search for a text's topics.
LEAPS = 50
#: Words that are worked on together, few enough for the processor's cache.
_CELLS = 8192
#: Stands for the feature in the row that holds the sums over texts.
_TEXTS = -1


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``a`` and ``b`` with ``digamma(x) = log(a) - b``: the series at ``x + 4``, and four steps back."""
    y, u = x + 3.5, x * (x + 3)
    s = 1 / (y * y)
    return y + (1 / 24 - s * (37 / 5760 - s * (10313 / 2903040))) / y, (2 * x + 3) * (2 * u + 2) / (u * (u + 2))


def digamma(x: np.ndarray) -> np.ndarray:
    series, steps = _digamma_parts(x)
    return np.log(series) - steps


def exp_digamma(x: np.ndarray) -> np.ndarray:
    series, steps = _digamma_parts(x)
    return series * np.exp(-steps)


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    return sum(1 / (x + i) ** 2 for i in range(8)) + 1 / y + 1 / (2 * y**2) + 1 / (6 * y**3) - 1 / (30 * y**5)


def _blocks(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length: their rows, features (place x text) and which places they fill."""
    flat, offsets = column.flatten().to_numpy(), column.offsets.to_numpy()
    starts, lengths = offsets[:-1] - offsets[0], np.diff(offsets)
    order, done = np.argsort(-lengths, kind="stable"), 0
    while done < len(order) and lengths[order[done]]:
        longest = lengths[order[done]]
        rows = order[done : done + max(1, _CELLS // longest)]
        places = np.arange(longest)[:, None]
        yield rows, flat[np.minimum(starts[rows] + places, len(flat) - 1)], (places < lengths[rows]).astype(float)
        done += len(rows)


def _infer(weights: np.ndarray, filled: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The topic weights (topic x text) of a block, from its words' weights (topic x place x text).

    Where topics are alike, plain steps creep towards the result, so each pair of steps is carried on
    as far as its slowing down suggests (SQUAREM). Texts that still move after ``LEAPS`` pairs go on with plain steps.
    """
    found = now = np.ones((len(prior), filled.shape[1]))
    left, pairs = np.arange(filled.shape[1]), 0

    def step(now: np.ndarray) -> np.ndarray:
        shares = exp_digamma(now)
        of_words = filled / np.einsum("knd,kd->nd", weights, shares)
        return prior[:, None] + shares * np.einsum("knd,nd->kd", weights, of_words)

    while len(left):
        one = step(now)
        two = step(one)
        moving = np.abs(two - one).mean(axis=0) > TOLERANCE
        if 2 * np.count_nonzero(moving) <= len(left):  # the others are settled
            found[:, left] = two
            left, weights, filled = left[moving], weights[:, :, moving], filled[:, moving]
            now, one, two = now[:, moving], one[:, moving], two[:, moving]
        pairs += 1
        if pairs <= LEAPS:
            way, bend = one - now, two - 2 * one + now
            reach = np.sqrt((way**2).sum(axis=0) / np.maximum((bend**2).sum(axis=0), 1e-300)).clip(1, 64)
            now = np.maximum(now + 2 * reach * way + reach**2 * bend, prior[:, None])
        else:
            now = two
    return found


@dataclass
class TopicModel:
    """``weights`` of every feature in each topic (topic x feature) and each topic's ``prior`` in a text."""

    weights: np.ndarray
    prior: np.ndarray

    def _expected(self) -> np.ndarray:
        return exp_digamma(self.weights) / exp_digamma(self.weights.sum(axis=1, keepdims=True))

    def heaviest(self, n: int) -> list[tuple[int, int, int]]:
        """``(topic, place, feature)`` of the ``n`` heaviest features of each topic, places from 0."""
        order = np.argsort(-self.weights, axis=1, kind="stable")[:, :n]
        return [(topic, place, int(feature)) for topic, row in enumerate(order) for place, feature in enumerate(row)]

    def improve(self, texts: DataFrame, count: int, step: float) -> None:
        """One pass over all ``count`` texts."""
        expected, prior = self._expected(), self.prior
        shape = expected.shape
        shared = texts.sparkSession.sparkContext.broadcast(expected)
        names = [f"t{topic}" for topic in range(len(prior))]

        def add_up(batches):
            words, sums, of_texts = shared.value, np.zeros(shape), np.zeros(len(prior))
            for batch in batches:
                for _, features, filled in _blocks(batch.column(0)):
                    weights = words.take(features, axis=1)
                    found = _infer(weights, filled, prior)
                    shares = exp_digamma(found)
                    of_words = filled / np.einsum("knd,kd->nd", weights, shares)
                    for topic, share in enumerate(shares):
                        np.add.at(sums[topic], features.ravel(), (share * of_words).ravel())
                    of_texts += (digamma(found) - digamma(found.sum(axis=0))).sum(axis=1)
            seen = np.flatnonzero(sums.any(axis=0))
            columns = np.column_stack((of_texts, sums[:, seen]))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(_TEXTS, seen), pa.int32()), *map(pa.array, columns)], ["feature", *names])

        parts = texts.mapInArrow(add_up, ", ".join(["feature INT", *(f"{name} DOUBLE" for name in names)]))
        sums = parts.groupBy("feature").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
        shared.destroy()
        features = sums.column("feature").to_numpy()
        values = np.stack([sums.column(name).to_numpy() for name in names])
        target, words = np.full(expected.shape, 1 / len(prior)), features != _TEXTS
        target[:, features[words]] += values[:, words] * expected[:, features[words]]
        self.weights = (1 - step) * self.weights + step * target
        self._improve_prior(values[:, ~words].sum(axis=1) / count, step)

    def _improve_prior(self, mean_logs: np.ndarray, step: float) -> None:
        """A Newton step towards the prior that fits the texts' mean logarithmic shares."""
        slope = mean_logs - digamma(self.prior) + digamma(self.prior.sum())
        bend = -trigamma(self.prior)
        common = (slope / bend).sum() / (1 / trigamma(self.prior.sum()) + (1 / bend).sum())
        new = self.prior - step * (slope - common) / bend
        if (new > 0).all():
            self.prior = new

    def topics_of(self, texts: DataFrame) -> DataFrame:
        """``(id, topic, weight)``: the most likely topic of each text and its share of the text."""
        prior, shared = self.prior, texts.sparkSession.sparkContext.broadcast(self._expected())

        def choose(batches):
            for batch in batches:
                shares = np.repeat((prior / prior.sum())[:, None], len(batch), axis=1)
                for rows, features, filled in _blocks(batch.column("features")):
                    found = _infer(shared.value.take(features, axis=1), filled, prior)
                    shares[:, rows] = found / found.sum(axis=0)
                best = pa.array(shares.argmax(axis=0), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("id"), best, pa.array(shares.max(axis=0))], ["id", "topic", "weight"])

        kind = texts.schema["id"].dataType.simpleString()
        return texts.select("id", "features").mapInArrow(choose, f"id {kind}, topic INT, weight DOUBLE")


def fit_topics(texts: DataFrame, features: int, topics: int, passes: int, seed: int) -> TopicModel:
    """Learn ``topics`` topics from the texts' column ``features``, which every pass reads in full."""
    model = TopicModel(np.random.default_rng(seed).gamma(100, 1 / 100, (topics, features)), np.full(topics, 1 / topics))
    # Several equal parts for each core, so that no core waits long for another in any pass.
    parts = 3 * texts.sparkSession.sparkContext.defaultParallelism
    texts = cut_lineage(texts.select("features").repartition(parts))
    count = texts.count()
    for done in range(passes if count else 0):
        model.improve(texts, count, (OFFSET + done + 1) ** -DECAY)
    return model
