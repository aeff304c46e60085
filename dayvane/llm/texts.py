"""Represent an Arrow batch of texts as one byte buffer for vectorised processing."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from dayvane.llm.arrays import lengths_to_offsets, mix64, split_by_budget, concat_ranges

BATCH_BYTES = 8 << 20
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table marking the byte values that match ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES`` unless a limit is already configured.

    Several copies of each batch are held off-heap, and Spark's default is eight times this size.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``max_bytes`` of ``text``. A text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        for start, stop in split_by_budget(sizes, max_bytes):
            yield batch[start:stop]


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts and their byte offsets."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array | pa.ChunkedArray, end: bytes = b"") -> "Texts":
        """Build from Arrow strings, treating nulls as empty and appending ``end`` to each text."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        if end:
            empty, separator = (pa.scalar(value, strings.type) for value in (b"", end))
            strings = pc.binary_join_element_wise(strings, empty, separator)
        if isinstance(strings, pa.ChunkedArray):
            strings = strings.combine_chunks()
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def matches(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def octets(self) -> np.ndarray:
        """Return the eight bytes at each offset, including the end, as a zero-padded uint64."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the given byte ranges as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, lengths)].tobytes(),
            lengths_to_offsets(lengths),
        )


class Words:
    """Texts tokenised into words, where a word is a maximal run of bytes in a :func:`byte_class`.

    ``starts`` and ``lengths`` locate the words in ``texts``, which has a newline appended to each
    text. ``bounds`` gives each text's range of word indices. ``lower`` lowercases ASCII only.
    """

    def __init__(
        self, strings: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        texts = Texts.of(strings, end=b"\n")
        self.texts = Texts(texts.raw.lower(), texts.bounds) if lower else texts
        edges = np.flatnonzero(np.diff(self.texts.matches(word_bytes), prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def gram_starts(self, size: int) -> np.ndarray:
        """Return the first word index of each n-gram of ``size`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        octets = self.texts.octets()
        starts = self.starts
        lengths = self.lengths
        hashes = mix64(octets[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = (
            octets[starts[word_idx] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks + mix64(offsets)), lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes
