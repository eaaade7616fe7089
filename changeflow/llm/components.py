"""Connected components of a large undirected graph.

Alternating star contraction: in each round every vertex links its larger
neighbours, then its smaller ones, to the smallest vertex it knows.  The number
of rounds grows with the logarithm of the longest path.  Each round is written
to the shared checkpoint folder, which keeps the lineage short and survives lost
executors.  Minima are aggregated before the shuffle, so a vertex with very many
neighbours is no hot spot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import fresh_dir


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of ``n`` vertices, given edges ``a - b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _saved(spark: SparkSession, frame: DataFrame) -> DataFrame:
    path = fresh_dir(spark, "components")
    frame.write.parquet(path)
    return spark.read.parquet(path)


def _contract(edges: DataFrame) -> DataFrame:
    """One round on edges ``(a, b)`` with ``b < a``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
             .where("b < a").distinct())
    lower = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(lower, "a").select(
        F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
        .alias("e")).select("e.*")
    return small.where("b < a").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``vertex, component`` for each vertex that has an edge, the component being its smallest vertex.

    ``edges`` has two columns of integers; direction, loops and repeats don't
    matter, and edges with a null end are ignored.  An empty table gives none.
    """
    x, y = edges.columns
    now = _saved(spark, edges.select(F.greatest(x, y).cast("long").alias("a"), F.least(x, y).cast("long").alias("b"))
                 .where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))).distinct())
    before, digest = None, _digest(now)
    while digest != before:
        now = _saved(spark, _contract(now))
        before, digest = digest, _digest(now)
    roots = now.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
