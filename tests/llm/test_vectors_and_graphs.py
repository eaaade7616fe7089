"""Vector links and connected components against brute force, and the pipeline on small rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.llm import vectors
from changeflow.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_vector_links_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)  # several pivots, cells and blocks
    source = np.random.default_rng(5)
    centres = source.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + 0.12 * source.normal(size=8)).tolist(), i % 2) for i in range(150)]
    rows += [(200 + i, rows[3][1], rows[3][2]) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 8, 0), (302, [None] * 8, 0), (303, [float("nan")] * 8, 0), (304, rows[0][1], None)]
    unit = np.array([np.float32(r[1]) for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = near.copy()
    for _ in range(8):
        reach = reach.astype(int) @ reach > 0
    ids = np.array([r[0] for r in rows])
    expected = {(int(i), int(n.sum()) - 1, int(ids[r].min()), bool(ids[r].min() == i)) for i, n, r in zip(ids, near, reach, strict=True)}
    found = vectors.near_duplicate_vectors(spark, spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert {tuple(r) for r in found} == expected | {(r[0], 0, r[0], True) for r in odd}
    assert vectors.near_duplicate_vectors(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_label_without_sampled_pivots_is_compared(spark):
    # of eight vectors, those with an even hash are sampled: here none
    unsampled = F.pmod(F.xxhash64("id"), F.lit(2)) != 0
    ids = [r.id for r in spark.range(100).where(unsampled).orderBy("id").limit(8).collect()]
    rows = [(i, [float(n == k) for k in range(8)], 0) for n, i in enumerate(ids)]
    rows[-1] = (ids[-1], [1.0, 0.1] + [0.0] * 6, 0)
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             vectors.near_duplicate_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (0, i) for i in ids[1:-1]} | {ids[0]: (1, ids[0]), ids[-1]: (1, ids[0])}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (1, 0)]
    found = dict(map(tuple, connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_pipeline_keeps_clean_documents_and_their_columns(spark, tmp_path):
    words = np.random.default_rng(2)
    text = [" ".join(f"word{w}" for w in words.integers(0, 5000, 120)) for _ in range(6)]
    # the credential is made up for the test
    rows = [(0, text[0]), (1, text[1]), (2, text[0] + " end"), (3, "too short"), (4, None),
            (5, text[2] + " password=abcdefgh12345678"), (6, text[3] + " " + " ".join(text[1].split()[:40]))]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {
        0: text[0], 1: text[1], 5: text[2] + " [secret]", 6: text[3]}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 5, 6}
