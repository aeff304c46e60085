"""Exact substring deduplication (Lee et al., 2022): remove passages found in earlier documents.

A suffix array over the whole corpus is too large for one task, and sharding by document would miss
duplicates across shards. The corpus is therefore sharded by content, as described in :mod:`pieces`.
Each shard concatenates its pieces and builds a suffix array, in which all occurrences of a passage
form one run of long common prefixes. Hashes are only used for routing; matching compares bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    substring,
    zip_with,
)

from dayvane.llm import documents
from dayvane.llm.arrays import hash_bucket, split_by_budget, concat_ranges, run_offsets
from dayvane.llm.packets import (
    PACKET_SCHEMA,
    Routing,
    choose_shard_count,
    deserialize_packets,
)
from dayvane.llm.pieces import Cutter
from dayvane.llm.spans import bind_once, merge_spans
from dayvane.llm.suffix_array import permuted_lcp, suffix_array
from dayvane.llm.texts import Texts
from dayvane.operators.lookup import Lookup
from dayvane.sources.scratch import releasing_shuffles

TEXT_BYTES_PER_SHARD = 6 << 20
PIECES_PER_ARRAY = 60_000
COPIES_PER_BUFFER = 32

_NO_DOC_ID = np.iinfo(np.int64).max
_ROW_KEY = ["doc_id", "variant"]
_SPAN_SCHEMA = "doc_id long, variant long, start long, end long"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, anchor_bytes: int = 16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` text for each row.

    A UTF-8 byte is removed if it lies in a ``min_bytes`` window that also occurs in the original
    text of a document with a smaller id. Spans are maximal and sorted. ``kept`` is binary because
    a span may end mid-character. ``anchor_bytes`` only affects performance: short anchors shuffle
    less data, while long ones stay selective in a large corpus. Use 24 to 32 at terabyte scale.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts
    are not truncated. A text is not deduplicated against itself or other rows with the same id, and
    every row is returned. Rows with a null id are excluded from matching. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 8 <= anchor_bytes <= min_bytes:
        raise ValueError("anchor_bytes must be at least 8 and at most min_bytes")
    spark = docs.sparkSession
    texts = _with_variants(docs.select(documents.doc_id(), documents.text()))
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    cutter = Cutter(min_bytes, anchor_bytes).balanced_for(texts_with_id)
    n_bytes = docs.select(F.sum(octet_length(documents.text()))).first()[0] or 0
    n_shards = choose_shard_count(spark, n_bytes, TEXT_BYTES_PER_SHARD)

    def assign_shards(pieces: pa.Table) -> np.ndarray:
        salt = pieces["doc_id"].to_numpy() * (pieces["n_settled"].to_numpy() > 0)
        return hash_bucket(
            cutter.anchor_hashes(pieces) + salt.view(np.uint64), n_shards
        )

    routing = Routing(
        assign_shards, n_shards, ascending=("doc_id",), combine=_deduplicate_hot_pieces
    )

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return routing.pack(
            pieces.append_column("n_settled", pa.array(np.zeros(len(pieces), np.int32)))
            for pieces in cutter.pieces(batches)
        )

    def search_shard(packets: pa.Table) -> pa.Table:
        return _find_duplicate_spans(deserialize_packets(packets), cutter)

    duplicates = routing.deliver(
        texts_with_id.mapInArrow(pack_pieces, PACKET_SCHEMA)
    ).applyInArrow(search_shard, _SPAN_SCHEMA)
    with releasing_shuffles(spark):
        span_lookup = Lookup(merge_spans(duplicates, _ROW_KEY), _ROW_KEY)
    spans = coalesce("spans", array())
    return span_lookup.join_to(texts, "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        bind_once(
            col("text").cast("binary"), lambda raw: _remove_spans(raw, spans)
        ).alias("kept"),
    )


def _with_variants(texts: DataFrame) -> DataFrame:
    """Add ``variant``: a text hash to disambiguate duplicate ids, else 0 (free to shuffle)."""
    duplicate_ids = Lookup(
        texts.groupBy("doc_id").count().filter("count > 1"), ["doc_id"]
    )
    with_counts = duplicate_ids.join_to(texts, "left")
    return with_counts.selectExpr(
        "doc_id", "if(count > 1, xxhash64(text), 0L) AS variant", "text"
    )


def _remove_spans(raw: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(raw)))
    gaps = zip_with(
        starts, ends, lambda start, end: substring(raw, start + 1, end - start)
    )
    return array_join(gaps.cast("array<string>"), "").cast("binary")


def _distinct_pieces(pieces: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, each piece's index into them, and each text's minimum doc id."""
    encoded = pieces["text"].combine_chunks().dictionary_encode()
    text_indices = encoded.indices.to_numpy().astype(np.int64)
    min_doc_ids = np.full(len(encoded.dictionary), _NO_DOC_ID)
    np.minimum.at(min_doc_ids, text_indices, pieces["doc_id"].to_numpy())
    return encoded.dictionary, text_indices, min_doc_ids


def _deduplicate_hot_pieces(pieces: pa.Table) -> pa.Table:
    """Keep only the earliest copy of each frequent piece's text, to avoid skew from boilerplate.

    Later copies are removed in full anyway, so they carry just their length in ``n_settled``.
    """
    text_indices, min_doc_ids = _distinct_pieces(pieces)[1:]
    is_hot = np.bincount(text_indices)[text_indices] > COPIES_PER_BUFFER
    is_hot &= pieces["n_settled"].to_numpy() == 0
    is_duplicate = is_hot & (pieces["doc_id"].to_numpy() > min_doc_ids[text_indices])
    texts = pieces["text"]
    if not is_duplicate.any():
        return pieces
    lengths = pc.binary_length(texts).cast("int32")
    updates = {
        "n_settled": pc.if_else(is_duplicate, lengths, pieces["n_settled"]),
        "text": pc.if_else(is_duplicate, pa.scalar(b"", texts.type), texts),
    }
    return pa.table(
        dict(zip(pieces.column_names, pieces.columns)) | updates, pieces.schema
    )


def _find_duplicate_spans(shard: pa.Table, cutter: Cutter) -> pa.Table:
    """Find a shard's duplicate spans, building one suffix array per range of anchor hashes."""
    n_settled = shard["n_settled"].to_numpy()
    known_duplicates = np.flatnonzero(n_settled)
    span_tables = [
        _build_span_table(shard, known_duplicates, 0, n_settled[known_duplicates])
    ]

    shard = shard.filter(n_settled == 0)
    shard = shard.filter(cutter.may_match(shard))
    anchor_hashes = cutter.anchor_hashes(shard)
    order = np.argsort(anchor_hashes)
    group_offsets = run_offsets(anchor_hashes[order])
    for start, stop in split_by_budget(np.diff(group_offsets), PIECES_PER_ARRAY):
        pieces = shard.take(order[group_offsets[start] : group_offsets[stop]])
        span_tables.append(_find_repeated_windows(pieces, cutter.min_bytes))
    return pa.concat_tables(span_tables).combine_chunks()


def _find_repeated_windows(pieces: pa.Table, min_bytes: int) -> pa.Table:
    distinct_texts, text_indices, min_doc_ids = _distinct_pieces(pieces)
    texts = Texts.of(distinct_texts)
    n_windows = np.diff(texts.bounds) - min_bytes + 1
    suffixes = suffix_array(texts.data)
    run_starts = np.flatnonzero(permuted_lcp(texts, suffixes)[suffixes] < min_bytes)

    # Suffixes whose window crosses a piece boundary are sorted too, but get no doc id.
    window_min_ids = np.full(len(suffixes), _NO_DOC_ID)
    window_min_ids[concat_ranges(texts.bounds[:-1], n_windows)] = np.repeat(
        min_doc_ids, n_windows
    )
    run_min_ids = np.minimum.reduceat(window_min_ids[suffixes], run_starts)
    window_min_ids[suffixes] = np.repeat(
        run_min_ids, np.diff(run_starts, append=len(suffixes))
    )

    n_windows = n_windows[text_indices]
    starts = texts.bounds[text_indices]
    piece_idx = np.repeat(np.arange(len(pieces)), n_windows)
    offsets = concat_ranges(0, n_windows)
    is_duplicate = (
        window_min_ids[starts[piece_idx] + offsets]
        < pieces["doc_id"].to_numpy()[piece_idx]
    )
    piece_idx = piece_idx[is_duplicate]
    offsets = offsets[is_duplicate]
    # All windows in a piece overlap, so its duplicate windows merge into a single span.
    bounds = run_offsets(piece_idx)
    first, last = bounds[:-1], bounds[1:] - 1
    return _build_span_table(
        pieces, piece_idx[first], offsets[first], offsets[last] + min_bytes
    )


def _build_span_table(
    pieces: pa.Table, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray
) -> pa.Table:
    piece_starts = pieces["start"].to_numpy()[rows].astype(np.int64)
    key_columns = {name: pieces[name].to_numpy()[rows] for name in _ROW_KEY}
    return pa.table(
        key_columns | {"start": piece_starts + start, "end": piece_starts + end}
    )
