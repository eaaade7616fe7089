"""Ready-made jobs over a folder of tables: each applies one operator to a whole table.

Every function takes the session and the folder and returns one row per document
or vector, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (
    bpe, near_duplicates, packing, personal_data, quality, quality_model, repeats, secrets, token_files, token_links, toxicity,
    vectors,
)
from changeflow.llm.pieces import tokenizer_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and the verdict of the strict policy for each document."""
    ledger = quality.quality_ledger(_documents(spark, folder))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes("base")).alias("base_failed"), quality.passes("strict").alias("kept"),
                         "failed_rules")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in sequences of at most 4096 tokens."""
    return packing.pack_documents(spark, _documents(spark, folder), tokenizer_path("word_bpe_49k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from newly written token-id files."""
    return token_files.token_file_digests(spark, _documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.decode_ids(bpe.encode_texts(spark, _documents(spark, folder), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts by pattern and all spans."""
    found = secrets.find_secrets(_documents(spark, folder))
    counts = [secrets.count_of("pattern_spans", kind).alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list("pattern_spans"), 256).alias("base_sha256"),
                        secrets.span_list("secret_spans").alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of each embedding among those of its label."""
    return vectors.near_duplicate_vectors(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt without the labels of one document in five."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    score = F.col("score")
    return toxicity.score_toxicity(spark, docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (score >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts by pattern and all spans."""
    found = personal_data.find_personal_data(spark, _documents(spark, folder))
    counts = [secrets.count_of("pattern_spans", kind).alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(secrets.span_list("pattern_spans"), 256).alias("base_sha256"),
                        secrets.span_list("personal_spans").alias("spans"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents hold."""
    cut = repeats.remove_repeats(spark, _documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(spark, _documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learnt without the labels of one document in four."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = quality_model.train_quality_model(docs, labels)
    return quality_model.score_quality(spark, docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_link_measures(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    docs = _documents(spark, folder)
    aligned = token_links.align_texts(spark, docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    measured = token_links.measure_links(spark, aligned, token_links.count_pairs(aligned))
    digests = measured.select(
        "text_key", *token_links.MEASURES, F.sha2("groups", 256).alias("groups_sha256"))
    found = docs.select("doc_id", token_links.text_key().alias("text_key")).join(digests, "text_key", "left")
    return found.select("doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in token_links.MEASURES],
                        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
