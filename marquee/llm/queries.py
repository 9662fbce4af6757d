"""The operators applied to the stored tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from . import filteraudit, mixing, neardup, packing, pieces, quality, repeats, secretscan, tokens, topk, urls, vectorcodes

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality.judge_quality(read_table(spark, sf_dir, "documents"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents mixed to smoothed source weights."""
    return mixing.mix_sources(read_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return tokens.count_tokens(read_table(spark, sf_dir, "documents"), vocabulary_path())


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack(read_table(spark, sf_dir, "documents"), vocabulary_path())


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return urls.judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"))


def document_secrets(spark: SparkSession, sf_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in all documents.  With the ``ledger`` of earlier runs, only texts that are new to it are scanned."""
    return secretscan.secret_report(read_table(spark, sf_dir, "documents"), ledger)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return repeats.removed_repeats(read_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return neardup.near_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.search(read_table(spark, sf_dir, "embeddings"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents encoded to word pieces and decoded again."""
    return pieces.piece_digests(read_table(spark, sf_dir, "documents"), vocabulary_path(PIECES))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five text filters interact on all documents, per language and order."""
    return filteraudit.audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings compressed to eight codebook entries each."""
    return vectorcodes.compress(read_table(spark, sf_dir, "embeddings"))
