"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and their LCP arrays.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix
that follows an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two scans
induce the order of the rest. The scans are vectorised over runs of slots that are already filled.
"""

import numpy as np

from dayvane.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from dayvane.llm.texts import Texts

_EMPTY_SLOT = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols are small non-negative integers."""
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def permuted_lcp(texts: Texts, suffixes: np.ndarray) -> np.ndarray:
    """Return each position's longest common prefix length with its predecessor in ``suffixes``.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position.
    Only the remaining, irreducible values are computed by comparison (Kärkkäinen, Manzini and
    Puglisi, 2009), eight bytes at a time.
    """
    size = len(suffixes)
    prev_suffix = np.empty(size, np.int64)
    prev_suffix[suffixes] = np.append(size, suffixes)[:-1]
    prev_byte = np.concatenate([[-1], texts.data[:-1], [-2]], dtype=np.int16)
    active = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])

    octets = texts.octets()
    match_ends = np.zeros(size, np.int64)
    offset = 0
    while len(active):
        left = active + offset
        right = prev_suffix[active] + offset
        diff_bits = octets[left] ^ octets[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        n_matched = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[active] = left + n_matched
        active = active[n_matched == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS recursively. ``text`` must end with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, counts)

    by_substring = buckets.induce(lms_starts[np.argsort(text[lms_starts])])
    lms_order = (
        np.cumsum(is_lms, dtype=np.int32)[by_substring[is_lms[by_substring]]] - 1
    )
    return buckets.induce(
        lms_starts[_sort_suffixes(_rank_lms_substrings(text, lms_starts, lms_order))]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes in a run of equal symbols share a type."""
    run_bounds = run_offsets(text)
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds))


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced string: the rank of each LMS substring, in text order."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        text[concat_ranges(starts[same_length + shift], lengths[same_length])]
        for shift in (0, 1)
    )
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[same_length + 1] = (
        segment_sums(left != right, lengths_to_offsets(lengths[same_length])) > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type before S-type in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray):
        self.text = text
        self.bounds = lengths_to_offsets(counts)
        n_s_type = np.bincount(text[is_s_type], minlength=len(counts))
        type_counts = np.stack([counts - n_s_type, n_s_type], axis=1).ravel()
        self.for_smaller = np.repeat(np.tile([False, True], len(counts)), type_counts)
        # For each suffix, the bucket that a scan induces its predecessor into, or -1. The S-type
        # scan runs right to left, so its buckets are numbered from the right.
        no_bucket = np.int32(-1)
        reversed_buckets = len(counts) - 1 - text
        self.larger_before = np.append(
            no_bucket, np.where(is_s_type, no_bucket, text)[:-1]
        )
        self.smaller_before = np.append(
            no_bucket, np.where(is_s_type, reversed_buckets, no_bucket)[:-1]
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS ``seeds``, given in bucket order.

        The result is sorted only to the extent that the seeds are.
        """
        # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first scan skips.
        slots = np.where(self.for_smaller, np.int32(0), np.int32(_EMPTY_SLOT))
        n_seeds = np.bincount(self.text[seeds], minlength=len(self.bounds) - 1)
        slots[concat_ranges(self.bounds[1:] - n_seeds, n_seeds)] = seeds
        _scan(slots, self.larger_before, self.bounds[:-1].copy())
        slots[1:][self.for_smaller[1:]] = _EMPTY_SLOT
        reversed_slots = slots[::-1].copy()
        _scan(reversed_slots, self.smaller_before, len(slots) - self.bounds[:0:-1])
        return reversed_slots[::-1].astype(np.int64)


def _scan(
    slots: np.ndarray, predecessor_buckets: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots in order, inserting each suffix's predecessor at the head of its bucket."""
    cursor, lookahead = 0, 256
    while cursor < len(slots):
        batch = slots[cursor : cursor + lookahead]
        if batch[gap := batch.argmin()] == _EMPTY_SLOT:
            batch = batch[:gap]
        cursor = cursor + len(batch)
        lookahead = 3 * len(batch) + 256

        buckets = predecessor_buckets.take(batch)
        active = (buckets >= 0).nonzero()[0]
        sort_keys = buckets[active].astype(np.int64) << 32 | active
        sort_keys.sort()
        buckets = sort_keys >> 32
        ranks = np.arange(len(sort_keys))
        # NumPy keeps the last write to a repeated index, so each head is offset by its first rank.
        heads[buckets[::-1].copy()] -= ranks[::-1]
        positions = heads[buckets] + ranks
        slots[positions] = batch[sort_keys & 0xFFFFFFFF] - 1
        heads[buckets] = positions + 1
