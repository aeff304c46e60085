"""Named queries that run each corpus operator over a full table in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
When an operator's output is as large as its input, the query returns a digest instead.
"""

import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from dayvane.llm import warc
from dayvane.llm.bpe import Vocabulary, encode_documents
from dayvane.llm.decontamination import find_contamination
from dayvane.llm.documents import in_fold
from dayvane.llm.language_model import score_documents
from dayvane.llm.minhash import SimilarityConfig
from dayvane.llm.near_dedup import group_near_duplicates
from dayvane.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from dayvane.llm.quality_rules import apply_quality_rules
from dayvane.llm.secret_scan import BASE_RULES, SecretRule, find_secrets
from dayvane.llm.spans import total_length
from dayvane.llm.substring_dedup import remove_repeated_passages
from dayvane.llm.texts import configure_arrow_batch_size
from dayvane.llm.url_filter import ALLOW, BLOCK, apply_url_rules, rule_table
from dayvane.sources.scratch import create_scratch_folder

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
MIN_QUALITY = 0.7
VOCABULARY_FILE = "byte_bpe_50k.json"

# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_AT = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_vocabulary() -> Vocabulary:
    """Return the vocabulary from the directory in the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on ``docs``, holding out a quarter of the labels for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~in_fold(2, 4)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicable rule and its allow/block verdict for each page's URL."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES)
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and flag outliers by language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest for the base rules."""

    def filter_spans(rules: Iterable[SecretRule]) -> Column:
        return F.filter(
            "secrets", lambda span: span["kind"].isin([rule.kind for rule in rules])
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans([rule])).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        sha2(format_spans(filter_spans(BASE_RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label at the ``MIN_QUALITY`` threshold."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored_df = score_quality(docs, quality_model(docs, data_dir))
    return scored_df.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, in passages of 50 bytes or more."""
    configure_arrow_batch_size(spark)
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, default_vocabulary(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        total_length(col("spans")).alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a trigram model trained on 6/7 of the corpus."""
    held_out = in_fold(2, 7)
    scored_df = score_documents(
        read_table(spark, data_dir, "documents"), learn_from=~held_out
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, read it back and return the record metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    records = warc.read_records(warc.read_index(spark, archive_dir), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at an 80% word-bigram similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2, percent=80))
