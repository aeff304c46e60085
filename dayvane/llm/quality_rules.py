"""Reject documents that are statistical outliers for their language and source.

Two fixed rules reject short or repetitive documents. The rest are used to fit a robust mean and
covariance of the text statistics per language and source. A document with a large Mahalanobis
distance from its group is an outlier.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, to_json

from dayvane.llm import documents
from dayvane.llm.arrays import (
    ngram_hashes,
    is_duplicated,
    mix64,
    run_offsets,
    segment_sums,
)
from dayvane.llm.robust_distance import chi_squared_quantile, with_robust_distance
from dayvane.llm.texts import Texts, Words, byte_class, iter_chunks
from dayvane.sources.scratch import materialize, releasing_shuffles

REPEAT_WINDOW = 5

# Each feature's variance-stabilising transform and noise floor (its spread in ordinary prose).
FEATURES = {
    "word_length": ("ln((word_chars + 1) / (n_words + 1))", 0.10),
    "symbols": ("asin(sqrt(n_symbols / (word_chars + 1)))", 0.03),
    "punctuation": ("asin(sqrt(n_punctuation / (word_chars + 1)))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / (word_chars + 1)))", 0.05),
    "dup_lines": ("asin(sqrt(n_dup_lines / (n_lines + 1)))", 0.18),
    "repeats": ("asin(sqrt(n_repeat_words / (n_words + 1)))", 0.18),
}

# Byte-level counts. Excluding UTF-8 continuation bytes (0x80-0xBF) counts each character once.
_BYTE_COUNTS = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_punctuation": byte_class(rb"[!-/:-@\[-`{-~]"),
    "n_capitals": byte_class(rb"[A-Z]"),
}
STATISTICS = ["n_words", "n_repeat_words", "n_lines", "n_dup_lines", *_BYTE_COUNTS]


def apply_quality_rules(
    docs: DataFrame,
    group_cols: tuple[str, ...] = ("lang", "source"),
    min_words: int = 10,
    max_repeat_percent: int = 20,
    support: float = 0.75,
    false_positive_rate: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    Words are split on ASCII whitespace. Only lines containing a word are counted; ``n_dup_lines``
    counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that
    repeats within the text. ``base_failed`` flags documents with fewer than ``min_words`` words or
    over ``max_repeat_percent`` repeated words. All other documents contribute to their group's
    estimate and are ``kept`` unless their distance exceeds the threshold that gives
    ``false_positive_rate`` on normally distributed data.

    Null and empty texts have no words and fail; long texts are not truncated. Null is a valid
    language or source. Groups with a single document or identical documents have no outliers.
    Duplicate rows and rows with null ids are all counted and returned. Other columns are ignored,
    and empty input produces empty output.
    """
    group_key = to_json(
        array(*(col(name).cast("string") for name in group_cols))
    ).alias("group")
    schema = "doc_id long, group string, " + ", ".join(
        f"{name} long" for name in STATISTICS
    )
    stats_df = docs.select(documents.doc_id(), group_key, documents.text()).mapInArrow(
        _compute_text_statistics, schema
    )
    is_usable = f"n_words >= {min_words} AND 100 * n_repeat_words <= {max_repeat_percent} * n_words"
    features_df = materialize(stats_df, "statistics").selectExpr(
        "*",
        f"{is_usable} AS usable",
        *(f"{sql} AS {name}" for name, (sql, _) in FEATURES.items()),
    )
    noise_floors = {name: floor for name, (_, floor) in FEATURES.items()}
    with releasing_shuffles(docs.sparkSession):
        scored_df = with_robust_distance(features_df, noise_floors, support)
    threshold = math.sqrt(chi_squared_quantile(1 - false_positive_rate, len(FEATURES)))
    kept_expr = f"usable AND distance <= {threshold} AS kept"
    return scored_df.selectExpr(
        "doc_id", *STATISTICS, "NOT usable AS base_failed", "distance", kept_expr
    )


def _compute_text_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        texts = words.texts
        byte_counts = (
            segment_sums(texts.matches(kind), texts.bounds)
            for kind in _BYTE_COUNTS.values()
        )
        counts = [
            words.counts,
            _count_repeated_words(words),
            *_count_lines(words),
            *byte_counts,
        ]
        keys = {name: chunk[name] for name in ("doc_id", "group")}
        yield pa.record_batch(keys | dict(zip(STATISTICS, counts, strict=True)))


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    texts, n_texts = words.texts, len(words.counts)
    lines = Texts(texts.raw, np.append(0, np.flatnonzero(texts.data == ord("\n")) + 1))
    non_blank_idx = np.flatnonzero(np.diff(np.searchsorted(words.starts, lines.bounds)))
    doc_idx = (
        np.searchsorted(texts.bounds, lines.bounds[non_blank_idx], side="right") - 1
    )
    line_codes = lines.to_arrow().dictionary_encode().indices.to_numpy()[non_blank_idx]
    unique_idx = run_offsets(np.sort(doc_idx << 32 | line_codes))[:-1]
    n_lines = np.bincount(doc_idx, minlength=n_texts)
    return n_lines, n_lines - np.bincount(doc_idx[unique_idx], minlength=n_texts)


def _count_repeated_words(words: Words) -> np.ndarray:
    salts = np.repeat(mix64(np.arange(len(words.counts))), words.counts)
    window_hashes = ngram_hashes(words.hashes(), REPEAT_WINDOW) + salts
    starts = words.gram_starts(REPEAT_WINDOW)
    duplicate_starts = starts[is_duplicated(window_hashes[starts])]
    is_repeated = np.zeros(len(window_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[duplicate_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)
