"""A supervised text classifier on subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its feature embeddings, and a softmax layer classifies it as high or low
quality. Both layers are trained by stochastic gradient descent. The model size is fixed.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from dayvane.llm import documents
from dayvane.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
)
from dayvane.llm.texts import Texts, Words, iter_chunks

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and memory limits.

    Labelled documents are loaded in a deterministic order, based on a hash of their ids, up to
    ``max_examples`` documents or ``max_features`` features (distinct per document, eight bytes
    each). These limits bound the memory of the single task that runs the SGD ``steps``.
    """

    max_examples: int = 6_000
    max_features: int = 12_000_000
    dimensions: int = 8
    steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per feature bucket, and the softmax weights for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text; 0.5 if null or without words."""
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        margins = (self.vectors @ (self.output[1] - self.output[0])).astype(np.float32)

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            logits = [Features(chunk["text"]).means(margins) for chunk in chunks]
            return pa.array((1 + np.tanh(np.concatenate([[], *logits]) / 2)) / 2)

        return probability(text.cast("string"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Null ids, null labels and texts without words are skipped. For duplicate ids, labels are
    averaged and the lexicographically greatest text is used. With no training data, this warns and
    returns a model that scores every text 0.5. Other columns are ignored.
    """
    targets = (
        labels.groupBy(documents.doc_id()).agg(avg("quality").alias("target")).dropna()
    )
    matched = targets.join(docs.select(documents.doc_id()), "doc_id", "left_semi")
    hashed = matched.withColumn("draw", xxhash64(lit(config.seed), "doc_id"))
    sample = broadcast(hashed.orderBy("draw").limit(config.max_examples))
    training_df = (
        docs.select(documents.doc_id(), documents.text())
        .join(sample, "doc_id")
        .groupBy("draw", "target")
        .agg(F.max("text").alias("text"))
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if examples := list(_load_training_examples(batches, config.max_features)):
            embeddings, weights = _train_sgd(examples, config)
            yield pa.record_batch(
                {"vectors": [embeddings.tobytes()], "output": [weights.tobytes()]}
            )

    sorted_df = training_df.repartition(1).sortWithinPartitions("draw")
    model_rows = sorted_df.mapInArrow(fit, "vectors binary, output binary").collect()
    if not model_rows:
        warnings.warn("no labelled text to learn quality from", stacklevel=2)
        return QualityModel(np.zeros((1 << BUCKET_BITS, 1)), np.zeros((2, 1)))
    params = (np.frombuffer(raw, np.float32) for raw in model_rows[0])
    return QualityModel(*(flat.reshape(-1, config.dimensions) for flat in params))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row of ``docs``, including duplicates.

    The score depends only on the text (see :meth:`QualityModel.score`). No shuffle is needed.
    """
    return docs.select(documents.doc_id(), model.score(col("text")).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns."""
    return docs.where(model.score(col("text")) >= min_score)


class Features:
    """Hashed features for a batch of texts. Subwords are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        hashes = words.hashes()
        self.bounds = words.bounds
        self.spelling_of, unique_hashes = pd.factorize(hashes)
        self.n_spellings = len(unique_hashes)

        # Bigrams use the difference of their word hashes, so all doubled words share an embedding.
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
        self.pairs = _feature_bucket(mix64(hashes - prev_hashes))

        word_idx = np.empty(len(unique_hashes), np.int64)
        word_idx[self.spelling_of] = np.arange(len(hashes))
        ngrams = _character_ngrams(
            words.texts.cut(words.starts[word_idx], words.lengths[word_idx])
        )
        self.subwords = [
            (np.arange(len(unique_hashes)), _feature_bucket(unique_hashes)),
            *ngrams,
        ]

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket ``values`` over each text's features; 0 for a text with none."""
        word_sums = np.zeros(self.n_spellings)
        counts = np.ones(self.n_spellings)
        for word_ids, buckets in self.subwords:
            word_sums += np.bincount(word_ids, values[buckets], self.n_spellings)
            counts += np.bincount(word_ids, minlength=self.n_spellings)
        doc_sums = segment_sums(
            word_sums[self.spelling_of] + values[self.pairs], self.bounds
        )
        return doc_sums / np.maximum(
            segment_sums(counts[self.spelling_of], self.bounds), 1
        )

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        word_ids, buckets = map(np.concatenate, zip(*self.subwords))
        buckets = buckets[np.argsort(word_ids, kind="stable")]
        sizes = np.bincount(word_ids)
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(self.bounds):
            ids = self.spelling_of[start:end]
            features = np.append(
                buckets[concat_ranges(offsets[ids], sizes[ids])], self.pairs[start:end]
            )
            unique_buckets, counts = np.unique(
                features.astype(np.int32), return_counts=True
            )
            yield unique_buckets, (counts / max(len(features), 1)).astype(np.float32)


def _feature_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - BUCKET_BITS)).view(np.int64)


def _character_ngrams(words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and buckets for each n-gram length from 2. Spaces mark word boundaries."""
    padded = " " + Texts.of(words.to_arrow(), end=b" ").raw.decode(errors="replace")
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_space = code_points == ord(" ")
    word_ids = np.cumsum(is_space) - 1
    hashes = code_points * GOLDEN_RATIO_64
    within_word = np.ones(len(code_points), bool)
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * GOLDEN_RATIO_64
        starts = np.flatnonzero(within_word[:-1])
        yield word_ids[starts], _feature_bucket(hashes[starts])
        within_word = within_word[:-1] & ~is_space[offset:]


def _load_training_examples(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[tuple]:
    """Yield (buckets, frequencies, target) per example, up to ``capacity`` features in total.

    Examples are views into two large buffers, because a reused worker releases that memory but
    would retain the memory of many small arrays.
    """
    all_buckets = np.empty(capacity, np.int32)
    all_freqs = np.empty(capacity, np.float32)
    end = 0
    for chunk in iter_chunks(batches):
        if end < capacity:
            for (buckets, freqs), target in zip(
                Features(chunk["text"]).bags(), chunk["target"]
            ):
                start, end = end, end + len(buckets)
                if start < end <= capacity:
                    all_buckets[start:end], all_freqs[start:end] = buckets, freqs
                    yield all_buckets[start:end], all_freqs[start:end], target.as_py()


def _train_sgd(
    examples: list[tuple], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-document SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(size=(2, config.dimensions)).astype(np.float32)
    weights /= np.linalg.norm(weights[1] - weights[0])
    row_view = embeddings.view(f"V{embeddings.strides[0]}").ravel()

    epochs = [
        rng.permutation(len(examples)) for _ in range(config.steps // len(examples) + 1)
    ]
    lr_schedule = np.linspace(config.learning_rate, 0, config.steps, dtype=np.float32)
    for example_idx, lr in zip(np.concatenate(epochs), lr_schedule):
        buckets, freqs, target = examples[example_idx]
        active_embeddings = embeddings.take(buckets, axis=0)
        hidden = freqs @ active_embeddings
        logits = weights @ hidden
        exp_logits = np.exp(logits - logits.max())
        error = lr * (np.float32([1 - target, target]) - exp_logits / exp_logits.sum())
        # Normalise both updates so the mean embedding moves equally far for any number of features.
        active_embeddings += np.outer(freqs / (freqs @ freqs), error @ weights)
        weights += np.outer(error, hidden) / (1 + hidden @ hidden) / 10
        row_view[buckets] = active_embeddings.view(row_view.dtype).ravel()
    return embeddings, weights
