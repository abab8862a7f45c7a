"""The text operators over stored tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (
    filter_audit,
    languages,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    pii,
    quality,
    ranked_search,
    token_counts,
)
from eventlake.llm.common import read_table, store


def _tokenizer(spark: SparkSession, name: str) -> bytes:
    return token_counts.read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by base kind, a digest of the base spans, and all spans."""
    found = pii.private_spans(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), F.array_max("spans.score").alias("top_score"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), _tokenizer(spark, "piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), _tokenizer(spark, "byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).drop("id", "root")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    judged = quality.judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that stay, and how many it had."""
    docs = read_table(spark, tables_dir, "documents")
    lines = F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0))
    kept = line_dedup.dedup_lines(docs.select("doc_id", "text", lines.alias("n_lines")))
    return kept.withColumn("n_kept", F.when(F.col("text") == "", 0).otherwise(lines))


def mixed_documents(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, at 150% of all words and two epochs at most."""
    docs = read_table(spark, tables_dir, "documents")
    sized = store(docs.select("doc_id", "source", mixing.word_count().alias("size"), mixing.seeded_place(seed).alias("place")),
                  "mix-sizes")
    plan = mixing.mixing_plan(sized, mixing.ranked_weights(sized))
    return mixing.with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page; the text model learns from the documents' language labels."""
    model = languages.train(read_table(spark, tables_dir, "documents"))
    return languages.identify(read_table(spark, tables_dir, "pages"), model)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or quotes; the ``base`` columns count those named by a phrase."""
    found = licenses.find_notices(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x["phrase"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    starts = F.transform(base, lambda x: x["start"])
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes at each step of every order, per source."""
    return filter_audit.filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
