"""Score texts for quality with support vectors on naive Bayes features.

A text is described by which n-grams it holds: its words, and runs of one to
three word shapes (``Aa.`` for ``House.``), where a word that repeats the one
before it has a shape of its own.  Shapes tell prose from menus, shouting and
stuttering, whatever the language.  Spark counts in how many good and how many
poor texts each n-gram occurs; the logarithm of the ratio scales the n-gram's
indicator.  On the scaled indicators a linear hinge-loss model is fitted by dual
coordinate descent, and a logistic curve turns its margin into a probability.

All labelled texts are counted; the linear model is fitted on a bounded sample.
N-grams are numbered by hash, so the model's size is fixed.  Null and empty texts
have no n-grams and get the score of the model's constant.  Repeated rows are
scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.arrow import append_columns, slices
from changeflow.llm.wordhash import FACTOR, mixed, split_words, word_numbers

#: Numbers that n-grams are hashed to.
BUCKETS = 1 << 18
LETTERS = re.compile(r"[^\W\d_]+")
AGAIN = np.uint64(0x5EED)  # the shape of a word that repeats the one before
REMEMBERED = 1_000_000


def _letters(run: re.Match) -> str:
    word = run[0]
    return "A" if word.isupper() and len(word) > 1 else "Aa" if word[0].isupper() else "a"


def shape(word: str) -> str:
    """A word with its letters and digits summed up: ``Aa.`` for ``House.``, ``A0`` for ``USB3``."""
    return re.sub(r"(.)\1+", r"\1\1", re.sub(r"\d+", "0", LETTERS.sub(_letters, word)))


class _Shapes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(shape(word.decode()))
        return number


_shapes = _Shapes()


def ngrams_of(text: str | None) -> np.ndarray:
    """The distinct n-grams of a text as sorted numbers below ``BUCKETS``."""
    words = split_words(text)
    if not words:
        return np.zeros(0, np.int64)
    numbers = word_numbers(words)
    shapes = np.fromiter(map(_shapes.__getitem__, words), np.uint64, len(words))
    shapes[1:][numbers[1:] == numbers[:-1]] = AGAIN
    pairs = shapes[:-1] * FACTOR + shapes[1:]
    found = [numbers, shapes + np.uint64(1), pairs, pairs[:-1] * FACTOR + shapes[2:] + np.uint64(2)]
    return np.unique(mixed(np.concatenate(found)) % np.uint64(BUCKETS)).astype(np.int64)


@dataclass
class QualityModel:
    """A linear model on the presence of n-grams, with the curve from its margin to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        """Estimated probability that a text is good."""
        margin = self.weights[ngrams_of(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def log_count_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """For each n-gram, the logarithm of its share among good texts' n-grams over that among poor texts'."""
    return np.log((good + 1) / (good + 1).sum()) - np.log((poor + 1) / (poor + 1).sum())


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, good: np.ndarray, cost: float = 0.1,
              rounds: int = 15) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent.

    A text has the value ``values[i]`` for each number ``i`` in its row.  Each step
    sets one text's dual variable, between 0 and ``cost``, to its best value given
    all others.
    """
    sign = np.where(good, 1.0, -1.0)
    weights, dual = np.zeros(len(values)), np.zeros(len(rows))
    norms = [float((values[row] ** 2).sum()) for row in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)).tolist():
            if norms[i]:
                own = values[rows[i]]
                error = sign[i] * float(weights[rows[i]] @ own) - 1
                new = min(max(dual[i] - error / norms[i], 0.0), cost)
                if new != dual[i]:
                    weights[rows[i]] += (new - dual[i]) * sign[i] * own
                    moved = max(moved, abs(new - dual[i]))
                    dual[i] = new
        if moved < 1e-4 * cost:
            break
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by damped Newton steps."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (weight * (p - good)) + 1e-2 * (theta - [1.0, 0.0])
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-3))[:, None]).T @ x + 1e-2 * np.eye(2)
        theta -= np.linalg.solve(curve, slope)
    return max(float(theta[0]), 0.0), float(theta[1])


def _ngram_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many good and poor texts each n-gram occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for good, text in zip(part.column("good").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counts[int(good), ngrams_of(text)] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, counts[1, held], counts[0, held])],
                                         ["ngram", "good", "poor"])

    totals = texts.mapInArrow(count, "ngram long, good long, poor long").groupBy("ngram").agg(
        F.sum("good").alias("good"), F.sum("poor").alias("poor"))
    good, poor = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in totals.collect():  # one row for each of BUCKETS numbers at most
        good[r.ngram], poor[r.ngram] = r.good, r.poor
    return good, poor


def train_quality_model(docs: DataFrame, labels: DataFrame, most_of_each: int = 6_000) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality``, 1 for good) and the texts of ``docs``.

    N-grams are counted in all labelled texts.  The linear model is fitted on at
    most ``most_of_each`` good and as many poor texts, picked by hash; every fifth
    of them only sets the curve.  Without labels of both kinds every text gets the
    share of good labels, or 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    sizes = {r.good: r.n for r in known.groupBy("good").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    if len(sizes) < 2:
        share = np.clip(sizes.get(True, 0) / total if total else 0.5, 1e-6, 1 - 1e-6)
        return QualityModel(np.zeros(BUCKETS), 0.0, float(np.log(share / (1 - share))))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    # labels grow with the corpus, so they are not broadcast, whatever their number is today
    ratios = log_count_ratios(*_ngram_counts(texts.join(known.hint("merge"), "doc_id").select("good", "text")))
    by_hash = F.xxhash64("doc_id", F.lit("sample"))
    picked = known.where("good").orderBy(by_hash).limit(most_of_each).unionByName(
        known.where("not good").orderBy(by_hash).limit(most_of_each))
    # bounded by the two sample sizes
    sample = append_columns(texts.join(F.broadcast(picked), "doc_id"), "ngrams binary", lambda rows: [
        [ngrams_of(text).astype("<i4").tobytes() for text in rows.column("text").to_pylist()]]).select(
        "doc_id", "good", "ngrams").collect()
    sample.sort(key=lambda r: xxhash.xxh3_64_intdigest(str(r.doc_id)))
    rows = [np.frombuffer(r.ngrams, "<i4") for r in sample]
    good = np.array([r.good for r in sample])
    for_curve = np.arange(len(rows)) % 5 == 4
    weights = ratios * fit_hinge([r for r, c in zip(rows, for_curve, strict=True) if not c], ratios, good[~for_curve])
    margins = np.array([weights[r].sum() for r, c in zip(rows, for_curve, strict=True) if c])
    own = good[for_curve]
    # each kind counts by its share of all labels
    weight = np.where(own, sizes[True] / max(1, own.sum()), sizes[False] / max(1, (~own).sum())) * len(own) / total
    return QualityModel(weights, *fit_curve(margins, own, weight))


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the estimated probability that the text is good."""
    shared = spark.sparkContext.broadcast(model)
    return append_columns(docs, "score double", lambda rows: [
        list(map(shared.value.score, rows.column("text").to_pylist()))])
