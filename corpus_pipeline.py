"""Turn a raw document table into packed training sequences.

Each stage reads what the one before it kept and is written as Parquet, so a run
that is cut short loses one stage at most and no stage repeats another's work.
All stages but the last return the columns of ``documents``.

    python -c "import corpus_pipeline as p, changeflow.session as s; p.run(s.build_session(), '/data').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import near_duplicates, packing, quality, repeats, secrets
from changeflow.llm.pieces import tokenizer_path
from changeflow.session import fresh_dir


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and its length, in the given columns."""
    out = docs.withColumn("text", text)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return quality.quality_ledger(docs).where(quality.passes("strict")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates; rows without an id stay."""
    classes = near_duplicates.near_duplicate_classes(spark, docs)
    first = classes.where("doc_id = component_id").select("doc_id").distinct().hint("shuffle_hash")
    kept = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing else go."""
    cut = repeats.remove_repeats(spark, docs).where("n_removed = 0 or n_removed < n_words")
    return _with_text(cut, F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    found = secrets.find_secrets(docs)
    return _with_text(found, secrets.redacted(F.col("text"), F.col("secret_spans")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of at most 4096 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
