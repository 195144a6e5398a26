"""Corpus queries: each reads its tables from a data folder and returns the operator's result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm import (
    filter_audit,
    fingerprints,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    sentence_pieces,
    surrogates,
    token_counts,
    url_filter,
)
from salescast.sources.tables import read_table


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the lower-casing word vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def document_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that 13-word windows of earlier documents already hold."""
    return repeated_passages.repeated_window_digest(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % in common."""
    return near_duplicates.near_duplicate_report(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and verdict of the quality rules for every document."""
    return quality_rules.quality_report(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy."""
    return fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))


def document_piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return sentence_pieces.encode_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation.

    The outcome of a page is the label with its id; toxic or poor pages are bad.
    """
    labels = read_table(spark, data_dir, "labels")
    bad = F.greatest(F.col("toxic"), 1 - F.col("quality"))
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad")))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learnt quality score of every document."""
    return rule_ensemble.score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_surrogates(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced; ``key`` keeps the replacements secret.

    Without one, SURROGATE_KEY from the environment or a random key is used.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.with_surrogates(docs, key or surrogates.surrogate_key(), count="n_replaced")


def document_packing(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 to 16,384 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.packed_texts(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order and on average."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
