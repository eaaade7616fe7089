"""Score texts for toxicity with a classifier learnt from confirmed examples and unlabelled text.

Only confirmed toxic texts are taken as labelled.  All other training texts are
unlabelled: some of them are toxic too, by a share called the class prior.  The
classifier minimises a non-negative positive-unlabelled risk: the loss of calling
unlabelled text toxic, less the part that the prior attributes to hidden toxic
texts, never below zero.  It is a linear model on the distinct words and word stems of a text,
fitted in numpy on a bounded sample and applied to every text by Spark.

Null and empty texts get the score of a text without known words.  Repeated rows
are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrow import append_columns
from changeflow.session import fresh_dir

LETTERS = re.compile(r"[^\W\d_]+")
STEM = 5


def features_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and ``stem-`` for the beginnings of longer ones.

    Stems let the model know inflected and compound forms that it has not seen.
    """
    words = set(LETTERS.findall((text or "").lower()))
    return words | {word[:STEM] + "-" for word in words if len(word) > STEM}


@dataclass
class WordModel:
    """A linear model on the presence of words."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Estimated probability that a text is toxic."""
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & features_of(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


Incidence = tuple[np.ndarray, np.ndarray]


def _incidence(texts: list[bytes]) -> Incidence:
    """Rows and columns of the ones in the text-word matrix; a text is given by its packed word numbers."""
    sizes = [len(words) // 4 for words in texts]
    return np.repeat(np.arange(len(texts)), sizes), np.frombuffer(b"".join(texts), "<i4").astype(np.int64)


def fit_positive_unlabelled(names: list[str], positive: list[bytes], unlabelled: list[bytes], prior: float,
                            steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> WordModel:
    """Minimise the non-negative PU risk with logistic loss by full-batch Adam steps.

    Texts are given by the places in ``names`` of their features, as packed
    little-endian 32-bit numbers.
    """
    (pr, pc), (ur, uc) = _incidence(positive), _incidence(unlabelled)
    n_p, n_u = max(1, len(positive)), max(1, len(unlabelled))
    theta = np.zeros(len(names) + 1)
    theta[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        at_p = theta[-1] + np.bincount(pr, theta[pc], len(positive))
        at_u = theta[-1] + np.bincount(ur, theta[uc], len(unlabelled))
        as_toxic_p, as_toxic_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        clean_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        # slopes of the losses log(1 + e^z) for "clean" and log(1 + e^-z) for "toxic"
        slope_p, slope_u = -prior * as_toxic_p / n_p, as_toxic_u / n_u
        if clean_risk >= 0:
            slope_p = slope_p + prior * (as_toxic_p - 1) / n_p
        else:  # the estimate went below zero, which no true risk does: step back
            slope_p, slope_u = -slope_p, -slope_u
        slope = np.append(np.bincount(pc, slope_p[pr], len(names)) + np.bincount(uc, slope_u[ur], len(names)),
                          slope_p.sum() + slope_u.sum())
        slope[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope * slope
        theta -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return WordModel({w: float(x) for w, x in zip(names, theta, strict=False)}, float(theta[-1]))


def _telling_features(sample: DataFrame, least_texts: int, most_features: int) -> list[str]:
    """The features whose share differs most between the two samples, among those of ``least_texts`` texts."""
    sizes = {r.positive: r.n for r in sample.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    n_p, n_u = (max(1, sizes.get(side, 0)) for side in (True, False))
    counts = sample.select("positive", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
    both = F.col("p") + F.col("u")
    gain = F.abs(F.col("p") / n_p - F.col("u") / n_u) / F.sqrt(both / (n_p + n_u))
    best = counts.where(both >= least_texts).orderBy(gain.desc(), "feature").limit(most_features)
    return [r.feature for r in best.select("feature").collect()]


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_positive: int = 6_000, most_unlabelled: int = 14_000,
                         least_texts: int = 5, most_features: int = 20_000) -> WordModel:
    """Fit on at most ``most_positive`` toxic and ``most_unlabelled`` other texts, picked by hash.

    ``labels`` (``doc_id, toxic``) says which texts are confirmed toxic and how
    common they are; the unlabelled sample is drawn from all of its rows.  Spark
    counts the features and picks the ``most_features`` most telling ones, so the
    numbers fitted here are bounded whatever the texts hold.
    """
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "toxic")
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return WordModel({}, -30.0)
    by_hash = F.xxhash64("doc_id", F.lit("sample"))
    toxic = known.where("toxic = 1").orderBy(by_hash).limit(most_positive).select("doc_id", F.lit(True).alias("positive"))
    other = known.orderBy(F.xxhash64("doc_id")).limit(most_unlabelled).select("doc_id", F.lit(False).alias("positive"))
    chosen = F.broadcast(toxic.unionByName(other))  # bounded by the two sample sizes
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id").select("positive", "text")
    path = fresh_dir(docs.sparkSession, "toxicity-sample")
    append_columns(texts, "features array<string>", lambda rows: [
        [sorted(features_of(text)) for text in rows.column("text").to_pylist()]]).write.parquet(path)
    sample = docs.sparkSession.read.parquet(path).select("positive", "text", "features")
    names = _telling_features(sample, least_texts, most_features)
    index = {w: i for i, w in enumerate(names)}
    rows = append_columns(sample, "numbers binary", lambda rows: [
        [np.array([index[w] for w in own if w in index], "<i4").tobytes() for own in rows.column("features").to_pylist()]
    ]).select("positive", "numbers").collect()
    return fit_positive_unlabelled(names, [r.numbers for r in rows if r.positive],
                                   [r.numbers for r in rows if not r.positive], prior)


def score_toxicity(spark: SparkSession, docs: DataFrame, model: WordModel) -> DataFrame:
    """``docs`` with ``score``, the estimated probability that the text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    def score(rows: pa.RecordBatch) -> list:
        return [list(map(shared.value.score, rows.column("text").to_pylist()))]

    return append_columns(docs, "score double", score)
