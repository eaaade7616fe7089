"""The quality classifier on held-out made-up texts, and token links against whole-text encoding."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np

from changeflow.llm import quality_model, token_links
from changeflow.llm.pieces import tokenizer_path

MADE_UP = random.Random(23)
SYLLABLES = ["ka", "lo", "mi", "tu", "ren", "sol", "ta", "vi"]


def word():
    return "".join(MADE_UP.choice(SYLLABLES) for _ in range(MADE_UP.randrange(1, 4)))


def prose():
    return " ".join(" ".join(word() for _ in range(8)).capitalize() + "." for _ in range(MADE_UP.randrange(2, 9)))


def poor():
    words = prose().split()
    return MADE_UP.choice([" | ".join(words), "!! ".join(words).upper(), " ".join(w for w in words for _ in range(5))])


def test_quality_of_held_out_texts(spark):
    texts = [(i, prose() if i % 4 else poor()) for i in range(1200)]
    docs = spark.createDataFrame([*texts, (5000, None), (5001, ""), (None, "No id.")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(900, None), (7777, 1)], "doc_id long, quality int")
    model = quality_model.train_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_quality(spark, docs, model).collect()}
    held_out = range(800, 1200)
    assert sum((scores[i] >= 0.7) == (i % 4 > 0) for i in held_out) >= 0.98 * len(held_out)
    assert scores[5000] == scores[5001] and all(0 <= s <= 1 for s in scores.values())
    one_kind = quality_model.train_quality_model(docs, labels.where("quality = 1"))
    assert one_kind.score("Any text.") > 0.99
    assert quality_model.train_quality_model(docs.limit(0), labels.limit(0)).score("Any text.") == 0.5


def test_hinge_loss_reaches_its_least_value():
    rows = [np.array(MADE_UP.sample(range(12), 4)) for _ in range(60)]
    good = np.array([MADE_UP.random() < 0.2 + 0.6 * (0 in row) for row in rows])
    values = np.linspace(-1.5, 1.5, 12)
    weights = quality_model.fit_hinge(rows, values, good, cost=0.5, rounds=3000)
    x = np.zeros((60, 12))
    for i, row in enumerate(rows):
        x[i, row] = values[row]

    def loss(w):
        return 0.5 * w @ w + 0.5 * np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w)).sum()

    steps = np.random.default_rng(1).normal(size=(2000, 12)) * 0.02
    assert loss(weights) <= min(loss(weights + step) for step in steps) + 1e-6


def test_links_equal_those_of_whole_texts(spark):
    parts = ["the", "a ", " ", "  ", "\n", "\t", "é", "漢", "<s>", "<|endoftext|>", "▁", "　", "23", ".", "'s", "\r", "ab"]
    texts = ["".join(MADE_UP.choice(parts) for _ in range(MADE_UP.randrange(1, 12))) for _ in range(150)]
    texts += [None, "", "Same text, told often."] + ["Same text, told often."] * 40 + [prose() * 40]
    byte_bpe, piece_bpe = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    aligner, plain, counts = token_links.token_aligner(byte_bpe, piece_bpe), {}, Counter()
    for text in filter(None, texts):
        spaced = f" {text}".encode()
        ids = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
        told = [[table[i] for i in own] for own, table in zip(ids, (aligner.a_bytes, aligner.b_bytes))]
        if b"".join(told[0]) == b"".join(told[1]) == spaced:
            ends = [{len(b"".join(side[:i + 1])): i for i in range(len(side))} for side in told]
            links = [(ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys())]
            plain[text] = ids, links
            counts.update((ids[0][i], ids[1][j]) for i, j in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    aligned = token_links.align_texts(spark, docs, byte_bpe, piece_bpe)
    pairs = token_links.count_pairs(aligned)
    assert {(r.pair >> 32, r.pair & 0xFFFFFFFF): r.n for r in pairs.collect()} == counts
    found = {bytes(r.text_key): r for r in token_links.measure_links(spark, aligned, pairs).collect()}
    assert found.keys() == {sha256(text.encode()).digest() for text in plain}
    for text, ((a, b), links) in plain.items():
        row = found[sha256(text.encode()).digest()]
        n = [counts[a[i], b[j]] for i, j in links]
        starts = [(-1, -1), *links]
        groups = ";".join(",".join(map(str, a[p + 1:i + 1])) + "|" + ",".join(map(str, b[q + 1:j + 1]))
                          for (p, q), (i, j) in zip(starts, links))
        assert row.groups == groups
        assert [row.n_a, row.n_b, row.n_groups, row.n_links, row.count_sum] == [len(a), len(b), len(links), len(links), sum(n)]
        assert row.n_best == sum(x == best[b[j]] for x, (_, j) in zip(n, links))
    nothing = token_links.align_texts(spark, docs.limit(0), byte_bpe, piece_bpe)
    assert not token_links.measure_links(spark, nothing, token_links.count_pairs(nothing)).collect()
