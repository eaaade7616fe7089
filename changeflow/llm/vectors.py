"""Find near-duplicate embeddings with an exact range join in angular distance.

Vectors are compared within a label.  Equal vectors are collapsed first.  Pivots
split each label into cells; the triangle inequality says which vectors of other
cells can lie within the search radius of a cell's members, and only those visit
it.  Cells are joined independently, large ones as pairs of blocks, and report
link counts and a spanning forest, never all pairs.

Vectors that are null, zero or hold null or non-finite components, and those
without a label, link with nothing.  Repeated rows count as separate vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components, smallest_linked
from changeflow.session import fresh_dir

#: Vectors of a cell that one task compares with as many visitors.
BLOCK = 2048
#: Pivots of a label at most; larger cells are split into blocks.
MOST_PIVOTS = 64
#: Added to the replication radius so that rounding never loses a link, in radians.
SLACK = 1e-6


def _usable(vector: str) -> F.Column:
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)) & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _pivots(distinct: DataFrame) -> dict[int, list[np.ndarray]]:
    """Up to ``MOST_PIVOTS`` members of each label, picked by hash, about one for each ``BLOCK`` vectors.

    The member with the smallest id is always a candidate, so that each label has a pivot.
    """
    sizes = distinct.groupBy("label").agg(F.count("*").alias("count"), F.min("vec_id").alias("first_id"))
    share = F.least(F.ceil(F.col("count") / BLOCK), F.lit(MOST_PIVOTS))
    # a label's members with the smallest hashes, kept small before the shuffle
    by_hash = F.pmod(F.xxhash64("vec_id"), F.greatest(F.floor(F.col("count") / (4 * share)), F.lit(1))) == 0
    picked = (distinct.join(sizes, "label").where(by_hash | (F.col("vec_id") == F.col("first_id")))
              .groupBy("label").agg(F.slice(F.collect_list("vector"), 1, F.first(share).cast("int")).alias("vectors")))
    return {r["label"]: _unit(pa.array(r["vectors"])) for r in picked.collect()}


def _visits(distinct: DataFrame, pivots: dict, radius: float) -> DataFrame:
    """Each vector in its own cell, and as a visitor in each cell that may hold a link."""
    names = ["label", "cell", "owned", "vec_id", "copies", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for label in np.unique(labels):
                part = batch.take(pa.array(np.flatnonzero(labels == label)))
                far = np.arccos(np.clip(_unit(part.column("vector")) @ pivots[label].T, -1, 1))
                own = far.argmin(axis=1)
                row, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + 2 * radius + SLACK)
                kept = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [kept.column("label"), pa.array(cell, pa.int32()), pa.array(own[row] == cell),
                     *(kept.column(c) for c in names[3:])], names)

    return distinct.mapInArrow(run, "label long, cell int, owned boolean, vec_id long, copies long, vector array<double>")


def _join_blocks(similarity: float):
    """Compare the visitors of one pair of blocks with its members."""
    def join(rows: pa.Table) -> pa.Table:
        member = rows.column("member").to_numpy()
        ids, copies = rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy()
        unit = _unit(rows.column("vector").combine_chunks())
        a, b = np.flatnonzero(~member), np.flatnonzero(member)
        links = np.zeros(len(a), np.int64)
        edges = [(np.zeros(0, np.int64),) * 2]
        for start in range(0, len(a), 512):
            near = unit[a[start:start + 512]] @ unit[b].T >= similarity
            near &= ids[a[start:start + 512], None] != ids[None, b]
            links[start:start + 512] = near @ copies[b]
            x, y = np.nonzero(near)
            edges.append((a[start + x], b[y]))
        x, y = (np.concatenate(e) for e in zip(*edges, strict=True))
        _, same = np.unique(ids, return_inverse=True)
        order = np.unique(ids)
        root = smallest_linked(len(order), same[x], same[y])
        return pa.table({"vec_id": pa.array(ids[a]), "links": pa.array(links), "root": pa.array(order[root[same[a]]])})

    return join


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding, label``)."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(_usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    # equal vectors: one stands for all
    members = usable.select("vec_id", "label", F.xxhash64("vector").alias("low"), F.md5(F.to_json("vector")).alias("high"), "vector")
    path = fresh_dir(spark, "distinct-vectors")
    members.groupBy("label", "low", "high").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).write.parquet(path)
    distinct = spark.read.parquet(path)
    visits = _visits(distinct.select("label", "vec_id", "copies", "vector"), _pivots(distinct), math.acos(similarity))
    path = fresh_dir(spark, "vector-cells")
    visits.write.parquet(path)
    visits = spark.read.parquet(path)
    # a cell is a grid of blocks: members lie in one column of it, visitors in one row
    sizes = visits.groupBy("label", "cell").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("blocks"))
    dealt = visits.join(sizes, ["label", "cell"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["label", "cell", "vec_id", "copies", "vector"]
    grid = (dealt.select(*columns, F.lit(False).alias("member"), F.col("own").alias("row"), every.alias("column"))
            .unionByName(dealt.where("owned").select(*columns, F.lit(True).alias("member"), F.col("own").alias("column"), every.alias("row"))))
    joined = grid.groupBy("label", "cell", "row", "column").applyInArrow(
        _join_blocks(similarity), "vec_id long, links long, root long")
    path = fresh_dir(spark, "vector-links")
    joined.write.parquet(path)
    joined = spark.read.parquet(path)
    links = joined.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(spark, joined.where("root != vec_id").select("vec_id", "root"))
    found = (distinct.join(links, "vec_id").join(components.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
             .select("label", "low", "high", (F.col("links") + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "vec_id").alias("component")))
    linked = members.drop("vector").join(found, ["label", "low", "high"]).select("vec_id", "links", "component")
    rest = rows.where(~(_usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    return linked.unionByName(rest).select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"))
