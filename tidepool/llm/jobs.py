"""Jobs over the tables ``documents``, ``benchmark`` and ``labels`` of a folder, one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    alignment, decontamination, exact_copies, language_id, near_duplicates, packing, personal_data,
    quality_model, quality_rules, repeated_text, secret_scan, token_files, vector_codes,
)
from tidepool.llm.tokens import tokenizer_file
from tidepool.session import read_table, scratch_dir

SEQUENCE = 2048


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens and an end token, packed into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 0, SEQUENCE)
    return packing.pack_pieces(pieces, SEQUENCE)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that start twice in the corpus."""
    return repeated_text.remove_repeats(read_table(spark, sf_dir, "documents"))


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by models of two thirds of the documents; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = language_id.fold(3) == 1
    models = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    return quality_rules.judge_quality(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of each document among texts that share 85 % of their runs of three words."""
    return near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is good text, by a model of four fifths of the labels; the rest is held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = language_id.fold(5) == 0
    model = quality_model.learn_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return quality_model.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def token_corpus(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as flat token files and list each document's place in them, as read back."""
    folder = f"{scratch_dir(spark, 'token_files')}/corpus"
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json", tokenizer_dir), 1)
    return token_files.read_token_files(spark, folder)


def personal_data_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, sf_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.train_tagger(personal_data.sample_labelled(docs)))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))


def token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut every document, and how common the pairs of their ids are."""
    files = [tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_documents(read_table(spark, sf_dir, "documents"), *files)


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The document that stays for every text, the one with the largest id.

    A new index takes the documents in two loads, the later half of the ids
    first, so that an older document finds the newer one that replaces it.
    """
    rows = exact_copies.digest_rows(read_table(spark, sf_dir, "documents"))
    index = exact_copies.DigestIndex(spark, scratch_dir(spark, "digest_index"))
    is_late = F.coalesce(F.col("doc_id") >= (rows.approxQuantile("doc_id", [0.5], 0.1) or [0])[0], F.lit(False))
    index.add(rows.where(is_late))
    index.add(rows.where(~is_late))
    return index.verdicts(rows).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of four bytes for all embeddings, with their errors."""
    return vector_codes.compress_vectors(read_table(spark, sf_dir, "embeddings"))
