"""From raw documents to packed training sequences: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, sf_dir), where ``docs`` has the columns of the
table ``documents``, and returns documents again; the last returns pieces of
tokens with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import decontamination, near_duplicates, packing, quality_rules, secret_scan
from tidepool.llm.jobs import SEQUENCE
from tidepool.llm.tokens import tokenizer_file
from tidepool.session import read_table, written_copy


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind in brackets."""
    return secret_scan.redact_secrets(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of at most 2048 tokens with their sequence and offset."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE), SEQUENCE)


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("secrets", redact_credentials),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written_copy(stage(spark, docs, sf_dir), name)
    return docs
