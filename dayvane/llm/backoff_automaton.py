"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Every observed n-gram is an arc from the state of its history. A token without an arc backs off: it
follows the failure arc to the state with one token less of history, adds that arc's weight and
retries. The root state has no history and has an arc for every token.

Each token or n-gram is identified by a 64-bit *key*. A common word's key is a small integer, and up
to three of those are bit-packed into an n-gram's key, which compresses well. Other keys are hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from dayvane.llm.arrays import mix64

END_SYMBOL = 1
SYMBOL_BITS = 21
HASHED_FLAG = np.uint64(1 << 63)

_ROOT_STATE = 0
_LANE_LENGTH = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each history's counts with a prior, the lower-order estimate.

    ``P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m)``, with ``m = strength * c(h)**growth``.
    This is Witten-Bell smoothing with the number of distinct successors estimated by Heaps' law. It
    needs only counts, so the successors of a common word never have to be grouped in one task.
    """

    order: int = 3
    strength: float = 8.0
    growth: float = 0.75

    def prior_mass(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.growth


def extend_ngram_keys(histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the key of each history extended by its token. The empty history's key is 0."""
    keys = histories << SYMBOL_BITS | tokens
    needs_hash = (histories >= HASHED_FLAG >> SYMBOL_BITS) | (tokens >= HASHED_FLAG) & (
        histories != 0
    )
    keys[needs_hash] = (
        mix64(mix64(histories[needs_hash]) + tokens[needs_hash]) | HASHED_FLAG
    )
    return keys


def ngram_keys(tokens: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """For n from 2 to ``order``, yield the key of the n-gram ending at each token, or 0 if none.

    Each text ends with ``END_SYMBOL``, which is also the entire initial history of the next text.
    """
    keys = padded = np.append(np.uint64(END_SYMBOL), tokens)
    for length in range(2, order + 1):
        has_history = (keys[:-1] != 0) & ((padded[:-1] != END_SYMBOL) | (length == 2))
        keys = np.append(
            np.uint64(0), extend_ngram_keys(keys[:-1], tokens) * has_history
        )
        yield keys[1:]


class BackoffAutomaton:
    """The part of a model reachable by ``tokens``. N-gram ``i`` is arc ``i`` and state ``i``.

    ``keys`` holds the distinct tokens and those of their distinct n-grams that occur in the corpus,
    and ``counts`` holds their corpus frequencies. A token's unigram probability is
    ``(count + 1) / denominator``.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        denominator: int,
        smoothing: Smoothing,
    ):
        self.order = smoothing.order
        self.keys = np.append(np.uint64(0), keys)
        counts = np.append(0, counts)
        self.arcs = pd.Index(self.keys, copy=False)
        self.failures = np.full(len(counts), _ROOT_STATE, np.int32)
        self.targets = np.arange(len(counts), dtype=np.int32) * (self.order > 1)

        masses = smoothing.prior_mass(counts)
        probabilities = (counts + 1) / denominator
        lower_order = self._arcs_of(np.append(np.uint64(END_SYMBOL), tokens))
        for length, ngrams in enumerate(ngram_keys(tokens, self.order), start=2):
            arcs = self._arcs_of(ngrams)
            seen = arcs > _ROOT_STATE
            seen_arcs = arcs[seen]
            sources = lower_order[:-1][seen]
            failures = lower_order[1:][seen]
            smoothed_counts = (
                counts[seen_arcs] + masses[sources] * probabilities[failures]
            )
            probabilities[seen_arcs] = smoothed_counts / (
                counts[sources] + masses[sources]
            )
            self.failures[seen_arcs] = failures
            # Highest-order n-grams are never a history, and history resets at the end of a text.
            drops_history = (length == self.order) | (tokens[seen] == END_SYMBOL)
            self.targets[seen_arcs[drops_history]] = self.targets[
                failures[drops_history]
            ]
            lower_order = np.insert(arcs, 0, _ROOT_STATE)
        self.weights = np.log10(probabilities, out=probabilities)
        self.failure_weights = np.log10(masses / (counts + masses), out=masses)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Scan texts from left to right and return the log10 probability of each token.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane first reads those, unscored, to reach its correct state.
        """
        n_warmup = self.order - 1
        tokens = np.asarray(tokens, np.uint64)
        padded = np.pad(
            tokens, (n_warmup, -len(tokens) % _LANE_LENGTH), constant_values=END_SYMBOL
        )
        lanes = sliding_window_view(padded, n_warmup + _LANE_LENGTH)[::_LANE_LENGTH]
        states = np.full(len(lanes), _ROOT_STATE)
        log_probs = [self._advance(states, column) for column in lanes.T.copy()]
        return np.stack(log_probs[n_warmup:]).T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by its token; return the total weight of the arcs taken."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        for _ in range(self.order):
            arcs = self._arcs_of(
                extend_ngram_keys(self.keys[states[pending]], tokens[pending])
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return log_probs

    def _arcs_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the arc index of each key; -1 for an unseen n-gram."""
        return self.arcs.get_indexer(keys).astype(np.int32)
