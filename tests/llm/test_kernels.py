"""Test executor-side kernels against pure-Python references on generated input."""

import os
import random
import re
import string
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayvane.llm.backoff_automaton import (
    END_SYMBOL,
    BackoffAutomaton,
    Smoothing,
    ngram_keys,
)
from dayvane.llm.bpe import Vocabulary
from dayvane.llm.minhash import (
    SimilarityConfig,
    pairwise_intersection_sizes,
    shingle_sets,
)
from dayvane.llm.quality_classifier import BUCKET_BITS, Features
from dayvane.llm.queries import default_vocabulary
from dayvane.llm.robust_distance import chi_squared_quantile
from dayvane.llm.secret_scan import RULES
from dayvane.llm.suffix_array import permuted_lcp, suffix_array
from dayvane.llm.texts import Texts, Words
from dayvane.llm.trigram_query import MATCH_ALL, TrigramQuery, trigram_query
from tests.llm import brute_force

deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def texts_strategy(*fragments: str) -> st.SearchStrategy:
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=30).map("".join), min_size=1
    )


@deterministic_settings
@given(texts_strategy("a", "A", "abcdefgh", "\0", "é", " ", "\n"))
def test_hashes_match_iff_words_are_equal(texts):
    words = [
        word for text in texts for word in re.findall(brute_force.WORD_PATTERN, text)
    ]
    hashes = Words(pa.array(texts)).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@deterministic_settings
@given(texts_strategy("a", "b", "ab", "aab", "\0", "ÿ", "abracadabra").map("".join))
def test_suffix_array_and_lcp_match_reference(text):
    texts = Texts.of(pa.array([text]))
    order = suffix_array(texts.data)
    suffixes = [texts.raw[start:] for start in order]
    assert suffixes == sorted(texts.raw[start:] for start in range(len(texts.raw)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert permuted_lcp(texts, order)[order].tolist() == expected_lcp


@pytest.fixture(scope="module")
def tokenizers():
    return default_vocabulary(), brute_force.load_tokenizer()


@deterministic_settings
@given(
    texts_strategy(
        *"as'1. \n\t\u00a0é日😀", "ll", "re", "the", "<|endoftext|>", "<|", "\U00011de0"
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizers, texts):
    vocab, reference = tokenizers
    ids = vocab.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert vocab.decode(ids).to_pylist() == texts


@pytest.mark.parametrize(
    "pieces",
    [
        string.ascii_letters,
        "ACGT",
        "01",
        "-=.",
        "日本語é",
        ["the", "inter", "ation", "s"],
    ],
)
def test_long_word_encoding_matches_reference(tokenizers, pieces):
    vocab, reference = tokenizers
    long_word = "".join(random.Random(0).choices(pieces, k=30_000))
    runs = [pieces[1] * shift + pieces[0] * 20_000 for shift in range(4)]
    texts = [f"a {long_word} b<|endoftext|>{long_word[7:]}", "", *runs, "\n" * 9_001]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert vocab.encode(pa.array(texts)).to_pylist() == expected


def test_long_word_needs_few_merge_rounds(tokenizers):
    vocab = tokenizers[0]
    word = "".join(random.Random(0).choices(string.ascii_letters, k=100_000))
    with mock.patch.object(vocab, "_ranks_at", wraps=vocab._ranks_at) as ranks_spy:
        vocab.encode(pa.array([word]))
    assert ranks_spy.call_count < 500


@deterministic_settings
@given(st.lists(st.integers(0, 255) | st.integers(50_000, 50_300)))
def test_decoding_arbitrary_ids_matches_reference(tokenizers, ids):
    vocab, reference = tokenizers
    decoded = vocab.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        RULES[0].pattern,
        "ab(cd|e*)fgh",
        "x[ab]y?z+(one|two){2}",
        "a(bcd)*e[^f]ghi",
        "(ab|abc)(d|)é",
    ],
)
@settings(deterministic_settings, max_examples=30)
@given(st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert matches_query(text, trigram_query(pattern))


def test_trigram_query_rejects_texts_missing_required_trigrams():
    query = trigram_query("(?i)api_?key")
    assert query.trigrams() == {"api", "pik", "ike", "key", "pi_", "i_k", "_ke"}
    assert matches_query("key _ke i_k pi_ api", query) and not matches_query(
        "api key pik _ke", query
    )
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|d", "(abc)?", r"\p{L}abc", "[a[bc]]de", "(?iu)key"]
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_conditional_probabilities_sum_to_one(order):
    smoothing = Smoothing(order, strength=1.0)
    alphabet = np.arange(1, 6)
    symbols = np.append(np.random.default_rng(0).choice(alphabet, 300), END_SYMBOL)
    tokens = symbols.astype(np.uint64)
    ngrams = np.concatenate([tokens, *ngram_keys(tokens, smoothing.order)])
    keys, counts = np.unique(ngrams[ngrams != 0], return_counts=True)
    automaton = BackoffAutomaton(
        tokens, keys, counts, len(tokens) + len(set(tokens)), smoothing
    )
    for history in (
        [],
        [2],
        [3, 3],
        [5, 4, 2],
        [2, END_SYMBOL],
        [2, END_SYMBOL, 3],
        symbols[:128],
    ):
        log_probs = [
            automaton.traverse(np.array([*history, symbol]))[-1] for symbol in alphabet
        ]
        assert np.power(10, log_probs).sum() == pytest.approx(1)


def test_scoring_and_training_use_same_features():
    features = Features(pa.array(["an ant, an ant", None, "é", " ", "x" * 99]))
    values = np.random.default_rng(0).normal(size=1 << BUCKET_BITS)
    expected_means = [weights @ values[buckets] for buckets, weights in features.bags()]
    assert features.means(values) == pytest.approx(expected_means)


@deterministic_settings
@given(texts_strategy("a ", "b ", "C ", "c\n"))
def test_shingle_set_sizes_and_intersections_match_reference(texts):
    doc_words = [text.lower().split() for text in texts]
    expected_sets = [
        set(brute_force.ngrams(words, min(len(words), 3))) for words in doc_words
    ]
    shingles, offsets = shingle_sets(pa.array(texts), 3)
    intersection_sizes = pairwise_intersection_sizes(shingles, offsets)
    np.fill_diagonal(intersection_sizes, np.diff(offsets))
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in expected_sets] for a in expected_sets
    ]


def test_min_collisions_scales_with_similarity_threshold():
    assert [
        SimilarityConfig(percent=percent).min_collisions for percent in (1, 80, 100)
    ] == [1, 79, 128]


def test_chi_squared_quantiles_match_published_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
