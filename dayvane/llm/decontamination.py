"""Find benchmark passages in documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of a text, the word k-gram with the lowest hash is a fingerprint. Two texts that
share a window share that fingerprint, so joining on fingerprints misses no shared window. Each
match is then expanded to the few windows around it, which are verified by their words, not hashes.

Thousands of items may share a template. To avoid a fan-out of one row per match and item, both
joins are against deduplicated keys, and a document looks up each list of items only once, however
often it matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sha2,
    sort_array,
    to_json,
)

from dayvane.llm import documents
from dayvane.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    concat_ranges,
    run_offsets,
    sliding_argmin,
)
from dayvane.llm.documents import DOCUMENT_KEY
from dayvane.llm.spans import merge_spans
from dayvane.llm.texts import Words, byte_class, iter_chunks
from dayvane.operators.lookup import Lookup
from dayvane.sources.scratch import materialize

WORD_BYTE_CLASS = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
MAX_FILTER_BYTES = 32 << 20

# Words per fingerprint. Results are unaffected: larger means more fingerprints, fewer false matches.
NGRAM_WORDS = 7

_FINGERPRINT_BATCH_SIZE = 1 << 15
_FILTER_SHIFTS = (40, 46, 52)
_FINGERPRINT_SCHEMA = (
    "fingerprint long, size long, position long, context array<binary>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and ``items`` per row of ``docs``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. A
    passage is ``window`` consecutive words of an item's ``text``, or all of a shorter item.
    ``spans`` are the maximal runs of a document's words, indexed from 0, that lie in such a
    passage. ``items`` are the ``item_id`` values of those passages, as sorted strings.

    A null or empty text has no words, in either table, and a long one is read in full. A duplicate
    id in the benchmark is listed once, and an item with a null id contributes spans but is not
    listed. Documents with a duplicate or null id are each checked on their own text. Other columns
    are ignored, and either table may be empty.
    """
    word_counts, candidates, passages = _find_candidate_windows(docs, benchmark, window)
    sorted_ids = sort_array(collect_set("item_id")).alias("items")
    passage_items = passages.groupBy("passage").agg(sorted_ids)
    passage_items = materialize(
        passage_items.withColumn("list", sha2(to_json("items"), 256)), "passages"
    )
    item_lists = Lookup(passage_items.select("list", "items").distinct(), ["list"])

    matches = Lookup(passage_items.select("passage", "list"), ["passage"]).join_to(
        candidates
    )
    spans = merge_spans(
        matches.select(*DOCUMENT_KEY, "start", "end").distinct(), DOCUMENT_KEY
    )
    matched_lists = item_lists.join_to(matches.select(*DOCUMENT_KEY, "list").distinct())
    items = (
        matched_lists.withColumn("item_id", explode("items"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_ids)
    )
    result = Lookup(spans.join(items, DOCUMENT_KEY, "left"), DOCUMENT_KEY).join_to(
        word_counts, "left"
    )
    array_columns = (coalesce(name, array()).alias(name) for name in ("spans", "items"))
    return result.select("doc_id", "n_words", *array_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` match, keeping all columns."""
    _, candidates, passages = _find_candidate_windows(docs, benchmark, window)
    matches = Lookup(passages.select("passage").distinct(), ["passage"]).join_to(
        candidates
    )
    contaminated = Lookup(matches.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY)
    keyed_docs = documents.wrap_in_struct(docs, *documents.document_key_columns())
    return contaminated.join_to(keyed_docs, "left_anti").select("row.*")


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, ...]:
    """Return document word counts, the windows around fingerprint matches, and benchmark windows.

    The document texts are scanned once.
    """

    def winnow_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], WORD_BYTE_CLASS, lower=True)
            hashes = words.hashes()
            sizes = np.minimum(words.counts, window)
            for size in np.unique(sizes[sizes > 0]).tolist():
                starts = concat_ranges(
                    words.bounds[:-1], (sizes == size) * (words.counts - size + 1)
                )
                yield from _winnow(hashes, starts, size).rows(
                    chunk.select(["item_id"]), words
                )

    items = benchmark.select(col("item_id").cast("string"), documents.text())
    item_fingerprints = materialize(
        items.mapInArrow(winnow_items, f"item_id string, {_FINGERPRINT_SCHEMA}"),
        "items",
    )
    lookup = Lookup(
        item_fingerprints.select("fingerprint", "size").distinct(),
        ["fingerprint", "size"],
    )
    window_sizes = [row.size for row in lookup.rows.select("size").distinct().collect()]
    bloom_filter = _build_bloom_filter(lookup)

    def winnow_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"], WORD_BYTE_CLASS, lower=True)
            hashes = words.hashes()
            metadata = chunk.drop_columns("text").append_column(
                "n_words", pa.array(words.counts)
            )
            yield _placeholder_fingerprint_batch(metadata)
            for size in window_sizes:
                fingerprints = _winnow(hashes, words.gram_starts(size), size)
                yield from fingerprints.passing(bloom_filter).rows(metadata, words)

    texts = docs.select(
        documents.doc_id(), *documents.document_key_columns(), documents.text()
    )
    schema = (
        f"doc_id long, id_key long, text_key long, n_words long, {_FINGERPRINT_SCHEMA}"
    )
    doc_fingerprints = materialize(
        texts.mapInArrow(winnow_documents, schema), "fingerprints"
    )

    matches = lookup.join_to(
        doc_fingerprints.filter("fingerprint IS NOT NULL"), "left_semi"
    )
    word_counts = doc_fingerprints.filter("fingerprint IS NULL").select(
        *DOCUMENT_KEY, "doc_id", "n_words"
    )
    return (
        word_counts,
        _expand_to_windows(matches),
        _expand_to_windows(item_fingerprints),
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Return a row with ``start``, ``end`` and ``passage`` per window containing the k-gram."""
    shifts = expr("explode(sequence(0, array_size(context) - int(size)))")
    return fingerprints.withColumn("shift", shifts).selectExpr(
        "* EXCEPT (context)",
        "position + shift AS start",
        "position + shift + size AS end",
        "array_join(CAST(slice(context, shift + 1, int(size)) AS array<string>), ' ') AS passage",
    )


def _winnow(hashes: np.ndarray, starts: np.ndarray, size: int) -> "_Fingerprints":
    """Return the fingerprints of the windows of ``size`` words beginning at ``starts``."""
    ngram_size = min(NGRAM_WORDS, size)
    ngrams = ngram_hashes(hashes, ngram_size)
    positions = sliding_argmin(ngrams << 32, size - ngram_size + 1)[starts]
    positions = positions[run_offsets(positions)[:-1]]
    return _Fingerprints(size, positions, ngrams[positions])


@dataclass(frozen=True)
class _Fingerprints:
    """The start positions and hashes of the k-grams selected for windows of ``size`` words."""

    size: int
    places: np.ndarray
    hashes: np.ndarray

    def passing(self, bloom_filter: np.ndarray) -> "_Fingerprints":
        cells = bloom_filter[self.hashes.view(np.int64) & (len(bloom_filter) - 1)]
        bits = [
            cells >> (self.hashes >> shift & 63) & 1 != 0 for shift in _FILTER_SHIFTS
        ]
        might_match = np.logical_and.reduce(bits)
        return _Fingerprints(
            self.size, self.places[might_match], self.hashes[might_match]
        )

    def rows(self, metadata: pa.RecordBatch, words: Words) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row per fingerprint.

        ``context`` holds the words, starting at ``position``, that its windows can cover.
        """
        lookback = self.size - min(NGRAM_WORDS, self.size)
        for batch_start in range(0, len(self.places), _FINGERPRINT_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _FINGERPRINT_BATCH_SIZE)
            positions = self.places[batch_slice]
            text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            starts = np.maximum(positions - lookback, words.bounds[text_indices])
            counts = (
                np.minimum(positions + self.size, words.bounds[text_indices + 1])
                - starts
            )
            indices = concat_ranges(starts, counts)
            offsets = lengths_to_offsets(counts).astype(np.int32)
            context = words.texts.cut(
                words.starts[indices], words.lengths[indices]
            ).to_arrow()
            columns = dict(
                zip(metadata.column_names, metadata.take(text_indices).columns)
            ) | {
                "fingerprint": self.hashes[batch_slice].view(np.int64),
                "size": np.full(len(positions), self.size),
                "position": starts - words.bounds[text_indices],
                "context": pa.ListArray.from_arrays(offsets, context.cast("binary")),
            }
            yield pa.record_batch(columns)


def _placeholder_fingerprint_batch(metadata: pa.RecordBatch) -> pa.RecordBatch:
    null_ints, null_lists = (
        pa.nulls(len(metadata), dtype) for dtype in (pa.int64(), pa.list_(pa.binary()))
    )
    return pa.record_batch(
        dict(zip(metadata.column_names, metadata.columns))
        | dict.fromkeys(("fingerprint", "size", "position"), null_ints)
        | {"context": null_lists}
    )


def _build_bloom_filter(lookup: Lookup) -> np.ndarray:
    """Build a blocked Bloom filter that sets three bits in one 64-bit cell per fingerprint.

    It rejects nearly all other fingerprints before they become rows. Its size is capped: a larger
    benchmark only lets more false positives through to the join.
    """
    n_cells = min(1 << (8 * lookup.n_rows).bit_length(), MAX_FILTER_BYTES // 8)
    bits = (
        f"shiftleft(1L, int(shiftright(fingerprint, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    cell = pmod("fingerprint", lit(n_cells)).alias("cell")
    masks = (
        lookup.rows.groupBy(cell)
        .agg(expr(f"bit_or({' | '.join(bits)}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return cells.view(np.uint64)
