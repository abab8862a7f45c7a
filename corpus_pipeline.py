"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and stores its result, so a stage can
be repeated alone and a lost executor costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm import line_dedup, mixing, near_dedup, packing, quality
from eventlake.llm.common import read_table, store
from eventlake.llm.token_counts import read_model


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the voting quality rules accept."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those left empty go."""
    return line_dedup.dedup_lines(docs, keep_emptied=False)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources repeated or sampled to their target weights."""
    return mixing.mix_documents(docs, mixing.ranked_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens, as pieces of documents."""
    return packing.pack(docs, read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
