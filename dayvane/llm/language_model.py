"""Score documents with a word n-gram model trained on the corpus itself.

The model is not pruned, so it grows with the corpus and is never collected on one node. Each block
of documents fetches the corpus-wide counts of its own n-grams, builds the reachable part of the
backoff automaton from them, and traverses it.

The vocabulary is unbounded. A broadcast lexicon assigns short keys to the most frequent words,
solely to reduce shuffle size; all other words are keyed by hash and counted the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log2

from dayvane.llm import documents
from dayvane.llm.arrays import lengths_to_offsets, run_offsets, segment_sums
from dayvane.llm.backoff_automaton import (
    END_SYMBOL,
    HASHED_FLAG,
    SYMBOL_BITS,
    BackoffAutomaton,
    Smoothing,
    ngram_keys,
)
from dayvane.llm.corpus_counts import with_corpus_counts
from dayvane.llm.packets import decode, encode
from dayvane.llm.texts import Words, iter_chunks
from dayvane.sources.scratch import releasing_shuffles, temporary_copy

BLOCK_BYTES = 5 << 20

# Placeholder symbol for words that are not in the broadcast lexicon.
_OOV_SYMBOL = 0
_END_KEY = HASHED_FLAG
_BLOCK_SCHEMA = "n_keys long, documents binary, symbols binary, rare_words binary"
_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    smoothing: Smoothing = Smoothing(),
    max_symbols: int = 1 << 19,
) -> DataFrame:
    """Score each row of ``docs`` with a model trained on the rows where ``learn_from`` is true.

    Text is split on ASCII whitespace, ASCII-lowercased, and terminated with an end token. Words and
    rare n-grams are identified by 63-bit hashes. ``score`` is the log10 probability of all
    ``n_tokens``. ``base_score`` is the same under an add-one smoothed unigram model with one extra
    entry for unknown words. ``n_known`` counts the tokens that occur among the ``train_tokens``.
    ``max_symbols`` caps the broadcast lexicon of frequent words and does not affect the results.

    Null or empty text yields only the end token, and long text is not truncated. Duplicate rows
    are each counted and returned, even with a null id. Without training rows, all scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    if END_SYMBOL + max_symbols >= 1 << SYMBOL_BITS:
        raise ValueError(f"{max_symbols} symbols do not fit into {SYMBOL_BITS} bits")
    is_training = coalesce(learn_from.cast("int"), lit(0)).alias("learns")
    texts = docs.select(documents.doc_id(), is_training, documents.text())
    lexicon = _build_lexicon(texts.where("learns = 1"), max_symbols)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BLOCK_BYTES):
            tokens, n_tokens = _tokenize(chunk)
            symbols = lexicon.symbols_of(tokens)
            rows = chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(n_tokens)
            )
            tables = {
                "documents": pa.table(rows),
                "symbols": pa.table({"symbol": symbols}),
                "rare_words": pa.table({"word": tokens[symbols == _OOV_SYMBOL]}),
            }
            size = {"n_keys": [len(symbols) * max(smoothing.order - 1, 1)]}
            yield pa.record_batch(
                size | {name: [encode(table)] for name, table in tables.items()}
            )

    return with_corpus_counts(
        texts.mapInArrow(to_blocks, _BLOCK_SCHEMA),
        partial(_count_block, smoothing),
        partial(_score_block, smoothing, lexicon),
        _SCORE_SCHEMA,
    )


@dataclass(frozen=True)
class _Lexicon:
    """Total and distinct training token counts, with lookup tables for the frequent tokens.

    ``tables`` holds the sorted token keys, the symbol for each key, and the count for each symbol.
    """

    n_tokens: int
    n_distinct: int
    tables: Broadcast

    @property
    def counts(self) -> np.ndarray:
        return self.tables.value[2]

    @property
    def denominator(self) -> int:
        return self.n_tokens + self.n_distinct + 1

    def symbols_of(self, tokens: np.ndarray) -> np.ndarray:
        keys, symbols, _ = self.tables.value
        codes, unique_tokens = pd.factorize(tokens, sort=True)
        indices = np.searchsorted(keys, unique_tokens, side="right") - 1
        token_symbols = np.where(
            keys[indices] == unique_tokens, symbols[indices], _OOV_SYMBOL
        )
        return token_symbols.astype(np.int32)[codes]


def _tokenize(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token keys and the token count of each text."""
    tokens, n_tokens = [], []
    for chunk in iter_chunks([rows]):
        words = Words(chunk["text"], lower=True)
        tokens.append(
            np.insert(words.hashes() | HASHED_FLAG, words.bounds[1:], _END_KEY)
        )
        n_tokens.append(words.counts + 1)
    return np.concatenate(tokens), np.concatenate(n_tokens)


def _build_lexicon(texts: DataFrame, max_symbols: int) -> _Lexicon:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 4 * BLOCK_BYTES):
            keys, counts = np.unique(_tokenize(chunk)[0], return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "n": counts})

    spark = texts.sparkSession
    partial_counts = texts.select("text").mapInArrow(count_tokens, "key long, n long")
    word_counts = partial_counts.groupBy("key").agg(F.sum("n").alias("n"))
    with releasing_shuffles(spark), temporary_copy(word_counts, "words") as words:
        bucket = floor(4 * log2("n"))
        histogram = sorted(
            words.groupBy(bucket).agg(count("*"), F.sum("n")).collect(), reverse=True
        )
        buckets, n_distinct, n_tokens = np.array(histogram, np.int64).reshape(-1, 3).T
        cutoff_bucket = buckets[np.cumsum(n_distinct) > max_symbols].max(initial=0)
        is_end = col("key") == int(_END_KEY.view(np.int64))
        frequent = words.where((bucket > int(cutoff_bucket)) | is_end).toArrow()

    keys, counts = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    reserved_counts = [0, counts[keys == _END_KEY].sum()]
    # The most frequent words get the smallest symbols, which compress best.
    ranked = np.lexsort((keys, -counts))
    ranked = ranked[keys[ranked] != _END_KEY]
    keys, counts = np.append(_END_KEY, keys[ranked]), np.append(
        reserved_counts, counts[ranked]
    )
    symbols = np.arange(END_SYMBOL, len(counts))
    order = np.argsort(keys)
    tables = spark.sparkContext.broadcast(
        (keys[order], symbols[order].astype(np.int32), counts)
    )
    return _Lexicon(int(n_tokens.sum()), int(n_distinct.sum()), tables)


def _deserialize_block(block: dict) -> tuple[pa.Table, np.ndarray]:
    """Decode a block into its document rows and token keys."""
    rows, symbols, rare_words = (
        decode(block[name]) for name in ("documents", "symbols", "rare_words")
    )
    tokens = symbols["symbol"].to_numpy().astype(np.uint64)
    tokens[tokens == _OOV_SYMBOL] = rare_words["word"].to_numpy()
    return rows, tokens


def _count_block(smoothing: Smoothing, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's n-gram and hashed word keys, with their counts in its training documents."""
    rows, tokens = _deserialize_block(block)
    is_training = np.repeat(
        rows["learns"].to_numpy().astype(np.uint8), rows["n_tokens"].to_numpy()
    )
    # The top bit is constant within a key group, so shift it out to sort the training flag too.
    key_groups = []
    hashed = [(tokens << 1 | is_training)[tokens >= HASHED_FLAG]]
    for keys in ngram_keys(tokens, smoothing.order):
        packed = keys << 1 | is_training
        key_groups.append((packed[(keys != 0) & (keys < HASHED_FLAG)], np.uint64(0)))
        hashed.append(packed[keys >= HASHED_FLAG])
    key_counts = []
    for packed, top_bit in [*key_groups, (np.concatenate(hashed), HASHED_FLAG)]:
        packed.sort()
        runs = run_offsets(packed >> 1)
        key_counts.append(
            (
                packed[runs[:-1]] >> 1 | top_bit,
                np.diff(lengths_to_offsets(packed & 1)[runs]),
            )
        )
    keys, counts = map(np.concatenate, zip(*key_counts))
    return keys, counts


def _score_block(
    smoothing: Smoothing,
    lexicon: _Lexicon,
    block: dict,
    keys: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    rows, tokens = _deserialize_block(block)
    codes, words = pd.factorize(tokens, sort=True)
    symbols, hashed_words = np.split(words, [np.searchsorted(words, HASHED_FLAG)])
    word_counts = np.append(
        lexicon.counts[symbols], totals[np.searchsorted(keys, hashed_words)]
    )
    counts = word_counts[codes]

    is_arc = totals > 0
    is_arc[np.searchsorted(keys, hashed_words)] = False
    automaton = BackoffAutomaton(
        tokens,
        np.append(words, keys[is_arc]),
        np.append(word_counts, totals[is_arc]),
        lexicon.denominator,
        smoothing,
    )
    offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": rows["n_tokens"],
            "n_known": segment_sums(counts > 0, offsets),
            "train_tokens": np.full(len(rows), lexicon.n_tokens),
            "base_score": segment_sums(
                np.log10((counts + 1) / lexicon.denominator), offsets
            ),
            "score": segment_sums(automaton.traverse(tokens), offsets),
        }
    )
