"""Encode and decode with a byte-level BPE vocabulary, matching the tokenizers library's ids exactly.

A task pre-tokenizes megabytes of text into words at once and stores the symbols of all distinct
words in one flat array. In each round, every word merges its lowest-ranked pair, and the ranks of
the new pairs are found by binary search in the sorted merge table.

A very long word would take thousands of rounds, so it is split into short parts. This is exact
wherever the two tokens at a split point stay separate when re-encoded on their own: the first merge
across that point in the whole word would happen there too. Any other split point is dropped, and
the parts are encoded again.
"""

import json
import os
import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from dayvane.llm import documents
from dayvane.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    split_by_budget,
    concat_ranges,
    run_offsets,
)
from dayvane.llm.texts import Texts, iter_chunks

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHUNK_BYTES = 1 << 20
_ID_BATCH_SIZE = 1 << 20
_LONG_WORD_BYTES = 4096
_PART_BYTES = 32
_NO_MERGE = np.iinfo(np.int32).max


def encode_documents(
    docs: DataFrame, vocabulary: "Vocabulary", round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row of ``docs``, plus ``decoded`` if ``round_trip``.

    No tokens are added or truncated, but a special token that appears in a text gets its own id.
    A null or empty text has no ids, and a long one is encoded in full. Among equal pairs in a word,
    the leftmost merges first. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input gives empty output. No shuffle is needed.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            columns = {
                "doc_id": chunk["doc_id"],
                "ids": vocabulary.encode(chunk["text"]),
            }
            if round_trip:
                columns["decoded"] = vocabulary.decode(columns["ids"])
            yield pa.record_batch(columns)

    texts = docs.select(
        documents.doc_id(), make_valid_utf8(documents.text()).alias("text")
    )
    return texts.mapInArrow(
        encode, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_documents(encoded: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids`` for each row of ``encoded``.

    Special tokens are kept in the text. Null and unknown ids are skipped, a null list gives an
    empty text, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, stop in split_by_budget(sizes, _ID_BATCH_SIZE):
                texts = vocabulary.decode(batch["ids"][start:stop])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    ids = encoded.select(documents.doc_id(), col("ids").cast("array<int>"))
    return ids.mapInArrow(decode, "doc_id long, text string")


class Vocabulary:
    """A tokenizer file as flat lookup tables, read on the driver and serialized with the tasks."""

    def __init__(self, path: str | os.PathLike):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        byte_map = _unicode_to_bytes()
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.classes = _character_classes()
        self.byte_ids = np.array(
            [ids[char] for char in sorted(byte_map, key=byte_map.get)], np.int32
        )

        id_to_bytes = {
            token_id: bytes(map(byte_map.get, token)) for token, token_id in ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        self.unknown = max(id_to_bytes) + 1
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(self.unknown + 1)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self.merged = np.array([ids[left + right] for left, right in merges], np.int32)
        self.pairs = np.append(np.sort(pairs), np.iinfo(np.int64).max)
        self.ranks = np.append(np.argsort(pairs), _NO_MERGE).astype(np.int32)

    def encode(self, strings: pa.Array) -> pa.ListArray:
        texts = Texts.of(strings)
        word_offsets = self._word_bounds(texts, pc.utf8_length(strings).to_numpy())
        splits, radius = self._seams(word_offsets), 0
        while True:
            part_offsets = np.insert(
                word_offsets, np.searchsorted(word_offsets, splits), splits
            )
            ids, offsets = self._encode_parts(Texts(texts.raw, part_offsets))
            invalid = splits[
                self._would_merge(ids, offsets[np.searchsorted(part_offsets, splits)])
            ]
            if not len(invalid):
                text_offsets = offsets[
                    np.searchsorted(part_offsets, texts.bounds)
                ].astype(np.int32)
                return pa.ListArray.from_arrays(text_offsets, ids)
            # Also drop splits in a growing radius, or a shift could propagate one split per pass.
            lower, upper = np.searchsorted(
                invalid, [splits - radius, splits + radius + 1]
            )
            splits = splits[lower == upper]
            radius = 8 * radius + _PART_BYTES

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy().view(np.uint32)
        tokens = Texts.of(self.spellings.take(np.minimum(ids, self.unknown)))
        offsets = tokens.bounds[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            tokens.raw[start:end].decode(errors="replace")
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    def _word_bounds(self, texts: Texts, n_characters: np.ndarray) -> np.ndarray:
        """Pre-tokenize texts and return the byte offsets of the words.

        Words are contractions and runs of letters, numbers, whitespace or other characters. The
        last character of a whitespace run is split off, and joins the next word if it is a space.
        """
        text = texts.raw.decode()
        text_offsets = lengths_to_offsets(n_characters)
        codepoints = np.frombuffer((text + "   ").encode("utf-32-le"), np.uint32)
        classes = self.classes.take(codepoints)
        special_spans = list(self._find_special(text, text_offsets))
        is_boundary = np.zeros(len(codepoints), bool)
        is_boundary[text_offsets] = is_boundary[np.array(special_spans, np.int64)] = (
            True
        )

        is_start = np.append(True, classes[1:] != classes[:-1])
        is_last_space = (classes[:-1] == _SPACE) & is_start[1:] & ~is_boundary[1:]
        is_start[1:] &= ~(is_last_space & (codepoints[:-1] == ord(" ")))
        is_start[:-1] |= is_last_space
        is_start |= is_boundary

        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for suffix in CONTRACTIONS:
            hits = apostrophes
            for step, letter in enumerate(suffix, start=1):
                hits = hits[
                    (codepoints[hits + step] == ord(letter)) & ~is_boundary[hits + step]
                ]
            is_start[hits + 1], is_start[hits + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        is_first_byte = np.append(texts.data & 0xC0 != 0x80, True)
        is_first_byte[is_first_byte.copy()] = is_start[: len(text) + 1]
        return np.flatnonzero(is_first_byte)

    def _find_special(
        self, text: str, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if present := [token for token in self.special if token in text]:
            pattern = re.compile(
                "|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in pairwise(offsets):
                yield from (
                    match.span() for match in pattern.finditer(text, start, end)
                )

    def _seams(self, word_offsets: np.ndarray) -> np.ndarray:
        """Return the initial split points of very long words. Special tokens are never split."""
        lengths = np.diff(word_offsets)
        max_word_bytes = max(
            [_LONG_WORD_BYTES, *(len(token.encode()) for token in self.special)]
        )
        long_words = np.flatnonzero(lengths > max_word_bytes)
        n_splits = (lengths[long_words] - 1) // _PART_BYTES
        return np.repeat(
            word_offsets[long_words], n_splits
        ) + _PART_BYTES * concat_ranges(1, n_splits)

    def _would_merge(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether each position's token and its predecessor change if encoded together."""
        if not len(positions):
            return np.zeros(0, bool)
        tokens = Texts.of(
            self.spellings.take(
                ids[np.column_stack([positions - 1, positions]).ravel()]
            )
        )
        reencoded, offsets = self._encode_parts(
            Texts(tokens.raw, tokens.bounds[::2].copy())
        )
        return reencoded[offsets[:-1]] != ids[positions - 1]

    def _encode_parts(self, parts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of words or word parts. Duplicates are encoded once."""
        encoded = parts.to_arrow().dictionary_encode()
        ids, offsets = self._merge(*self._symbols(encoded.dictionary))
        indices = encoded.indices.to_numpy().astype(np.int64)
        sizes = np.diff(offsets)[indices]
        return ids[concat_ranges(offsets[indices], sizes)], lengths_to_offsets(sizes)

    def _symbols(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per byte or special token, and the word index of each symbol."""
        words = Texts.of(distinct_words)
        symbols = self.byte_ids.take(words.data)
        keep_mask = np.ones(len(words.raw), bool)
        for token, token_id in self.special.items():
            word_id = distinct_words.index(token.encode()).as_py()
            if word_id >= 0:
                start, end = words.bounds[word_id : word_id + 2]
                symbols[start], keep_mask[start + 1 : end] = token_id, False
        return symbols[keep_mask], segment_ids(words.bounds).astype(np.int32)[keep_mask]

    def _merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return token ids and offsets. Finished words skip later rounds."""
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        results = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            offsets = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            results.append((symbols[finished], word_ids[finished]))

            to_merge = np.flatnonzero(is_active & (ranks == min_ranks))
            overlap_offsets = run_offsets(to_merge - np.arange(len(to_merge)))
            to_merge = to_merge[concat_ranges(0, np.diff(overlap_offsets)) & 1 == 0]
            symbols[to_merge] = self.merged.take(ranks[to_merge])
            is_active[to_merge + 1] = False
            ranks[to_merge] = ranks[to_merge - 1] = -1

            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks_at(changed, symbols, word_ids)
        symbols, word_ids = map(np.concatenate, zip(*results))
        return symbols[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids)
        )

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the pair rank at each position; ``_NO_MERGE`` if it cannot merge within a word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        pairs[
            (next_positions == positions)
            | (word_ids[next_positions] != word_ids[positions])
        ] = -1
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, distinct_pairs)
        ranks = np.where(
            self.pairs[indices] == distinct_pairs, self.ranks[indices], _NO_MERGE
        )
        return ranks.take(encoded.indices.to_numpy())


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, model_options),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _unicode_to_bytes() -> dict[str, int]:
    """Map the characters in a tokenizer file to byte values.

    Visible Latin-1 bytes are stored as themselves, and the others as characters from U+0100 onward.
    """
    visible = [
        value for value in range(256) if chr(value).isprintable() and value != ord(" ")
    ]
    remapped = enumerate(sorted(set(range(256)) - set(visible)), start=256)
    return {chr(value): value for value in visible} | {
        chr(code): value for code, value in remapped
    }


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library's Unicode version, not Python's."""
    codepoints = np.append(
        np.arange(0xD800), np.arange(0xE000, sys.maxunicode + 1)
    ).astype("<u4")
    parts = [
        part.tobytes().decode("utf-32-le") for part in np.array_split(codepoints, 32)
    ]
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        splitter = Split(Regex(f"[^{pattern}]+"), "removed")
        members = "".join(
            run for part in parts for run, _ in splitter.pre_tokenize_str(part)
        )
        classes[list(map(ord, members))] = char_class
    return classes
