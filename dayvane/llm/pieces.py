"""Split texts into overlapping pieces so that sharding by content co-locates identical windows.

Each *window* of ``min_bytes`` has an *anchor*, or minimizer: its substring of ``anchor_bytes`` with
the lowest hash. Consecutive windows with the same anchor form a *piece*. Identical windows have
identical anchors, so grouping pieces by anchor puts them in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, xxhash64

from dayvane.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    hash_bucket,
    is_duplicated,
    mix64,
    concat_ranges,
    run_offsets,
    sliding_argmin,
)
from dayvane.llm.texts import Texts, iter_chunks

PIECES_PER_ANCHOR = 32_000
PLANNING_FRACTION = 1 / 128

_WINDOW_BATCH_SIZE = 1 << 16
_ANCHOR_SLOTS = 1 << 22
_WHOLE_WINDOW = -1


@dataclass(frozen=True)
class Cutter:
    """Splits texts into pieces and computes their shuffle keys.

    An anchor shared by too many distinct pieces would skew its shard. If an anchor hashes to a slot
    in ``crowded``, each of its windows becomes a separate piece, anchored on the whole window.
    """

    min_bytes: int
    anchor_bytes: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def balanced_for(self, texts: DataFrame) -> "Cutter":
        """Return a copy configured with the skewed slots found in a sample of ``texts``.

        As in range partitioning, the sample affects only routing, not the results.
        """

        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pieces in filter(len, self.pieces(batches)):
                anchors = self.anchor_hashes(pieces).view(np.int64)
                slots = hash_bucket(anchors, _ANCHOR_SLOTS)
                text = pieces["text"].cast(pa.binary())
                yield from pa.table(
                    {"slot": slots, "anchor": anchors, "text": text}
                ).to_batches()

        sample = texts.sample(PLANNING_FRACTION, seed=0)
        sampled_pieces = sample.mapInArrow(
            extract_anchors, "slot long, anchor long, text binary"
        )
        sizes = sampled_pieces.groupBy("slot", "anchor").agg(
            count_distinct(xxhash64("text")).alias("n")
        )
        skewed_slots = sizes.filter(
            col("n") > PIECES_PER_ANCHOR * PLANNING_FRACTION
        ).select("slot")
        return replace(
            self, crowded=np.sort(skewed_slots.distinct().toArrow()["slot"].to_numpy())
        )

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield each piece's ``text``, ``start`` and ``anchor``, plus its row's other columns."""
        for chunk in iter_chunks(batches):
            texts = Texts.of(chunk["text"])
            metadata = pa.table(chunk.drop_columns("text"))
            octets = texts.octets()
            padded = np.pad(texts.data, (0, self.min_bytes))
            for first in range(
                0, len(texts.raw) - self.min_bytes + 1, _WINDOW_BATCH_SIZE
            ):
                starts, n_windows, anchors = self._runs(texts.bounds, octets, first)
                rows = np.searchsorted(texts.bounds, starts, side="right") - 1
                yield (
                    metadata.take(rows)
                    .append_column(
                        "start", pa.array(starts - texts.bounds[rows], pa.int32())
                    )
                    .append_column("anchor", pa.array(anchors, pa.int32()))
                    .append_column("text", self._copy(padded, starts, n_windows))
                )

    def anchor_hashes(self, pieces: pa.Table) -> np.ndarray:
        """Return each piece's shuffle key, or 0 if its text has been cleared."""
        texts = Texts.of(pieces["text"])
        anchors = pieces["anchor"].to_numpy()
        octets = texts.octets()
        has_text = np.diff(texts.bounds) > 0
        starts = texts.bounds[:-1] + np.maximum(anchors, 0)
        hashes = np.zeros(len(pieces), "u8")
        for is_whole_window, width in (
            (False, self.anchor_bytes),
            (True, self.min_bytes),
        ):
            indices = np.flatnonzero(
                has_text & ((anchors == _WHOLE_WINDOW) == is_whole_window)
            )
            hashes[indices] = _hash_windows(octets, starts[indices], width)
        return hashes

    def may_match(self, pieces: pa.Table) -> np.ndarray:
        """Return a mask of pieces that may share a window with another, with no false negatives.

        At least half of a window's non-anchor bytes lie on one side of the anchor. Two pieces that
        share a window therefore match on the anchor plus that margin, either left or right.
        """
        texts = Texts.of(pieces["text"])
        anchors = np.maximum(pieces["anchor"].to_numpy(), 0)
        margin = (self.min_bytes - self.anchor_bytes + 1) // 2
        octets = texts.octets()
        width = self.anchor_bytes + margin
        left = texts.bounds[:-1] + np.maximum(anchors - margin, 0)
        right = np.minimum(texts.bounds[:-1] + anchors, texts.bounds[1:] - width)
        left_match, right_match = (
            is_duplicated(_hash_windows(octets, starts, width))
            for starts in (left, right)
        )
        return left_match | right_match

    def _runs(
        self, offsets: np.ndarray, octets: np.ndarray, first: int
    ) -> tuple[np.ndarray, ...]:
        """Return the start, window count and anchor offset of each piece in a batch of windows."""
        size = min(_WINDOW_BATCH_SIZE, offsets[-1] - self.min_bytes + 1 - first)
        anchors_per_window = self.min_bytes - self.anchor_bytes + 1
        hashes = np.zeros(size + anchors_per_window - 1, np.uint64)
        for byte_offset in _octet_starts(self.anchor_bytes):
            hashes += octets[first + byte_offset :][: len(hashes)]
            hashes *= GOLDEN_RATIO_64
        minimizers = sliding_argmin(hashes, anchors_per_window)

        ends = (
            offsets[(offsets > first) & (offsets < first + size + self.min_bytes)]
            - first
        )
        cross_boundary = ends[:, None] - np.arange(1, self.min_bytes)
        minimizers[cross_boundary[(cross_boundary >= 0) & (cross_boundary < size)]] = -1
        runs = run_offsets(minimizers)
        is_valid = minimizers[runs[:-1]] >= 0
        starts = runs[:-1][is_valid]
        n_windows = np.diff(runs)[is_valid]
        starts, anchors = first + starts, minimizers[starts] - starts

        slots = hash_bucket(
            _hash_windows(octets, starts + anchors, self.anchor_bytes), _ANCHOR_SLOTS
        )
        is_skewed = np.searchsorted(self.crowded, slots) < np.searchsorted(
            self.crowded, slots, "right"
        )
        n_parts = np.where(is_skewed, n_windows, 1)
        anchors = np.repeat(np.where(is_skewed, _WHOLE_WINDOW, anchors), n_parts)
        return (
            concat_ranges(starts, n_parts),
            np.repeat(n_windows // n_parts, n_parts),
            anchors,
        )

    def _copy(
        self, padded: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> pa.Array:
        lengths = n_windows + self.min_bytes - 1
        max_length = 2 * self.min_bytes - self.anchor_bytes
        rows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
        mask = np.tri(max_length, dtype=bool)[lengths - 1]
        return Texts(rows[mask].tobytes(), lengths_to_offsets(lengths)).to_arrow()


def _octet_starts(width: int) -> list[int]:
    return [*range(0, width - 8, 8), width - 8]


def _hash_windows(octets: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in _octet_starts(width):
        hashes = mix64(hashes + octets[starts + byte_offset])
    return hashes
