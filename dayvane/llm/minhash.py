"""Compute word shingle sets, MinHash signatures, and prefix tokens for an inverted index.

The probability that two signatures match at a coordinate equals the Jaccard similarity of their
sets. A *token* identifies a coordinate-value pair. If two sets of ``n`` tokens share ``t`` tokens,
they share at least one among their ``n - t + 1`` rarest, their *prefixes*. Prefix filtering indexes
only those tokens, which skips the long posting lists of common phrases.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayvane.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    is_duplicated,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from dayvane.llm.corpus_counts import with_corpus_counts
from dayvane.llm.texts import Texts, Words, iter_chunks

DOCUMENTS_PER_BLOCK = 5_000

_MAX_CELLS_PER_BATCH = 1 << 22
_BLOCK_SCHEMA = (
    "n_keys long, doc_ids array<long>, sizes binary, digests binary, signatures binary"
)
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, sketch binary, tokens array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents with at least ``percent`` Jaccard similarity on ``shingle_words``-grams.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions
    to become a candidate. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        n, p = self.n_coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_rate for probability in binomial_cdf), 1
        )


def shingle_sets(
    strings: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, and the per-text offsets.

    Text is split on ASCII whitespace and ASCII-lowercased. A text with at least one but fewer than
    ``shingle_words`` words produces a single shingle.
    """
    words = Words(strings, lower=True)
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(words.counts + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[concat_ranges(starts[:-1], counts)]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def pairwise_intersection_sizes(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a square matrix of intersection sizes for a bounded batch of sets.

    Only off-diagonal entries are meaningful.
    """
    n_sets = len(offsets) - 1
    is_shared = is_duplicated(elements)
    set_ids = segment_ids(offsets)[is_shared]
    distinct, columns = np.unique(elements[is_shared], return_inverse=True)
    counts = np.zeros((n_sets, n_sets), np.int64)
    width = _MAX_CELLS_PER_BATCH // n_sets
    for start in range(0, len(distinct), width):
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((n_sets, min(width, len(distinct) - start)), np.float32)
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def profile_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize a similarity search profile for each row of ``texts``, excluding the text.

    ``digest`` is a 128-bit fingerprint of the shingle set. ``tokens`` holds the prefix tokens
    shared with another row, rarest first. If there are any, ``sketch`` holds one byte per
    coordinate. That suffices to count collisions, since accidental matches only add candidates.
    """
    width = similarity.n_coordinates
    prefix_length = width - similarity.min_collisions + 1

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_BLOCK):
                block = batch[start : start + DOCUMENTS_PER_BLOCK]
                column_parts = zip(
                    *(
                        _compute_signatures(chunk["text"], similarity)
                        for chunk in iter_chunks([block])
                    )
                )
                columns = {
                    "n_keys": [len(block) * width],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                }
                for name, parts in zip(
                    ("sizes", "digests", "signatures"), column_parts
                ):
                    columns[name] = [b"".join(parts)]
                yield pa.record_batch(columns)

    def count_tokens(block: dict) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.frombuffer(block["signatures"], np.uint64), return_counts=True
        )

    def select_prefixes(block: dict, _: np.ndarray, totals: np.ndarray) -> pa.Table:
        sizes = np.frombuffer(block["sizes"], np.int64)
        signatures = np.frombuffer(block["signatures"], np.uint64).reshape(-1, width)
        frequencies = totals[np.unique(signatures, return_inverse=True)[1]].reshape(
            -1, width
        )
        prefix_indices = np.argsort(frequencies * width + np.arange(width))[
            :, :prefix_length
        ]
        is_shared = np.take_along_axis(frequencies, prefix_indices, axis=1) > 1
        tokens = np.take_along_axis(signatures, prefix_indices, axis=1)[is_shared].view(
            np.int64
        )

        n_tokens = np.zeros(len(sizes), np.int64)
        n_tokens[sizes > 0] = is_shared.sum(axis=1)
        sketches = signatures[is_shared.any(axis=1)].astype(np.uint8).tobytes()
        return pa.table(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "n_shingles": sizes,
                "digest": _to_binary_array(block["digests"], 16 * (sizes > 0)),
                "sketch": _to_binary_array(sketches, width * (n_tokens > 0)),
                "tokens": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_tokens).astype(np.int32), tokens
                ),
            }
        )

    blocks = texts.mapInArrow(to_blocks, _BLOCK_SCHEMA)
    return with_corpus_counts(blocks, count_tokens, select_prefixes, _PROFILE_SCHEMA)


def _compute_signatures(
    strings: pa.Array, similarity: SimilarityConfig
) -> tuple[bytes, bytes, bytes]:
    """Return all shingle set sizes, plus the digests and signatures of the non-empty sets."""
    shingles, offsets = shingle_sets(strings, similarity.shingle_words)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    digest_halves = [
        np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))
    ]
    # Multiplying by an odd number permutes the 64-bit integers.
    permutations = mix64(np.arange(similarity.n_coordinates)) | np.uint64(1)
    minhashes = np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in permutations
        ],
        axis=1,
    )
    return (
        sizes.tobytes(),
        np.stack(digest_halves, axis=1).tobytes(),
        mix64(minhashes + permutations).tobytes(),
    )


def _to_binary_array(raw: bytes, lengths: np.ndarray) -> pa.Array:
    return Texts(raw, lengths_to_offsets(lengths)).to_arrow().cast(pa.binary())
