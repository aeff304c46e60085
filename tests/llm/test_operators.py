"""Test operator outputs and parameters, and the code paths that only large inputs reach."""

import io
import random
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from dayvane.llm import (
    language_model,
    minhash,
    near_dedup,
    packets,
    pieces,
    queries,
    substring_dedup,
    warc,
)
from dayvane.llm.backoff_automaton import Smoothing
from dayvane.llm.bpe import decode_documents
from dayvane.llm.decontamination import drop_contaminated, find_contamination
from dayvane.llm.documents import in_fold
from dayvane.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_model,
    score_quality,
)
from dayvane.llm.robust_distance import with_robust_distance
from dayvane.llm.secret_scan import SecretRule, find_secrets, redact_secrets
from dayvane.llm.url_filter import apply_url_rules, rule_table
from dayvane.operators import lookup
from tests.llm import brute_force
from tests.llm.awkward_corpus import make_df, make_junk_text, make_text, read
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Force salted shuffle joins, multi-hop packet routing and groups that span Arrow batches."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


def test_nested_url_rules_apply_across_partitions(spark):
    rng = random.Random(0)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(
            rng.choices(["x", "y/", "x" * 17], k=rng.randint(0, 7))
        )

    rules = [
        (rng.choice(["allow", "block"]), *make_host_and_path()) for _ in range(400)
    ]
    urls = ["".join(make_host_and_path()) for _ in range(600)] + ["a.b/xy/"] * 300
    pages = make_df(
        spark, "pages", [(n, f"http://{url}") for n, url in enumerate(urls)]
    )
    rules_df = spark.createDataFrame(
        pd.DataFrame(rules, columns=["verdict", "host", "path"])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            apply_url_rules(pages, rules_df),
            brute_force.url_verdicts(collect_rows(pages), rules),
        )


@pytest.mark.parametrize(
    "rules, expected",
    [
        ([], (None, "block")),
        ([("allow", "A.com", None), ("block", None, "")], ("a.com", "allow")),
    ],
)
def test_missing_and_incomplete_rules(spark, rules, expected):
    pages = make_df(spark, "pages", [(1, "http://a.com")])
    (row,) = apply_url_rules(pages, rule_table(spark, rules), default="block").collect()
    assert (row.rule, row.verdict) == expected


def test_robust_distance_resists_outlier_masking(spark):
    noise = np.random.default_rng(0).normal(size=(2000, 2))
    inliers = noise @ [[1, 1], [0.1, -0.1]]
    cluster = 0.05 * noise[:400] + [0.8, -0.8]
    points = pd.DataFrame([*inliers, *cluster, *cluster, [9, 9]], columns=["x", "y"])
    points = points.assign(
        n=points.index, group=["a"] * 2400 + ["b"] * 400 + ["c"], usable=True
    )
    scored_df = with_robust_distance(
        spark.createDataFrame(points), {"x": 0.01, "y": 0.01}, 0.75
    )
    distances = scored_df.toPandas().sort_values("n")["distance"].to_numpy()
    assert (
        distances[2000:2400].min()
        > 5
        > max(distances[:2000].max(), distances[2400:].max())
    )


def test_secrets_use_code_point_offsets_and_are_fully_redacted(spark):
    # These credentials are fake test values.
    text = f"😀 token={'ab' * 12}\ufeff, ghp_{'Z' * 36} xoxb-1234567890-ZZ"
    docs = make_df(spark, "documents", [(1, text), (1, "no token here"), (None, None)])
    actual = sorted(
        [tuple(span) for span in row.secrets] for row in find_secrets(docs).collect()
    )
    expected_spans = [
        ("assign", 2, 32),
        ("hex", 8, 32),
        ("github", 35, 75),
        ("slack", 76, 94),
    ]
    assert actual == [[], [], expected_spans]
    redacted_df = redact_secrets(docs, marker="#")
    assert redacted_df.dtypes == docs.dtypes
    assert {row.text for row in redacted_df.collect()} == {
        "😀 #\ufeff, # #",
        "no token here",
        None,
    }


def test_rules_without_trigrams_skip_index_join(spark):
    secrets_df = find_secrets(
        make_df(spark, "documents", [(1, "a 1234")]), [SecretRule("pin", r"\d{4}")]
    )
    assert "Join" not in get_query_plan(secrets_df)
    assert [tuple(span) for span in secrets_df.first().secrets] == [("pin", 2, 6)]


def test_classifier_is_deterministic_and_neutral_on_blank_text(spark):
    rows = [(n, make_text(30, n) if n % 2 else make_junk_text(n)) for n in range(60)]
    labels = make_df(spark, "labels", [(n, n % 2) for n in range(60)])
    config = TrainingConfig(max_examples=40, steps=500)
    first_model, second_model = (
        fit_quality_model(make_df(spark, "documents", train_rows), labels, config)
        for train_rows in (rows, rows[::-1])
    )
    assert np.array_equal(first_model.vectors, second_model.vectors)
    holdout_df = make_df(
        spark,
        "documents",
        [(1, make_text(30, 99)), (2, make_junk_text(99)), (3, " "), (4, None)],
    )
    scores = dict(score_quality(holdout_df, first_model).collect())
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] == scores[4] == 0.5


def test_classifier_warns_without_training_data(spark):
    docs = make_df(spark, "documents", [(1, "some words")])
    with pytest.warns(UserWarning, match="no labelled text"):
        model = fit_quality_model(docs, make_df(spark, "labels", []))
    assert score_quality(docs, model).first().score == 0.5


def test_skewed_anchors_do_not_change_spans(
    spark, awkward_corpus_dir, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(pieces, "PLANNING_FRACTION", 1.0)
    monkeypatch.setattr(pieces, "PIECES_PER_ANCHOR", 2)
    monkeypatch.setattr(substring_dedup, "COPIES_PER_BUFFER", 3)
    monkeypatch.setattr(substring_dedup, "PIECES_PER_ARRAY", 2_000)
    expected = brute_force.repeated_passages(read(awkward_corpus_dir, "documents"))
    assert_same_rows(queries.repeated_passages(spark, awkward_corpus_dir), expected)


def test_substring_dedup_with_duplicates_skewed_to_one_partition(spark):
    docs = make_df(
        spark,
        "documents",
        [(2, "<abcdefghij|0123456789>"), (1, "0123456789abcdefghij")],
    )
    duplicates_df = make_df(
        spark, "documents", [(n, "abcdefghij!") for n in range(3, 50)]
    )
    docs = docs.coalesce(2).union(duplicates_df.coalesce(1))
    rows = substring_dedup.remove_repeated_passages(
        docs, min_bytes=9, anchor_bytes=8
    ).collect()
    assert {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in rows} == {
        1: ([], b"0123456789abcdefghij"),
        2: ([(1, 11), (12, 22)], b"<|>"),
        3: ([(0, 10)], b"!"),
        **dict.fromkeys(range(4, 50), ([(0, 11)], b"")),
    }


def test_decoding_skips_invalid_token_ids(spark):
    rows = [(1, [15496, None, -1, 999_999, 995]), (2, None), (None, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    decoded_df = decode_documents(encoded_df, queries.default_vocabulary())
    assert dict(decoded_df.collect()) == {1: "Hello world", 2: "", None: ""}


def test_contaminated_spans_and_items(spark, nothing_is_small):
    docs = make_df(spark, "documents", [(1, "x a b c d x b c x A, B, C")] * 7)
    result_df = find_contamination(
        docs, make_df(spark, "benchmark", [(9, "a b c d"), (10, "b c d")]), 3
    )
    spans = [dict(start=1, end=5), dict(start=9, end=12)]
    assert (
        collect_rows(result_df)
        == [dict(doc_id=1, n_words=12, spans=spans, items=["10", "9"])] * 7
    )


def test_shared_benchmark_template_avoids_join_explosion(spark):
    # One row per (match, item) pair would produce over a hundred million rows.
    template = "the following are multiple choice questions with answers about the subject below"
    benchmark = make_df(
        spark, "benchmark", [(n, f"{template} item{n}") for n in range(10_000)]
    )
    contaminated_text = " ".join(f"{template} gap{n}" for n in range(10_000))
    docs = make_df(
        spark, "documents", [(1, contaminated_text), (2, "the following are clean")]
    )
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(find_contamination(docs, benchmark))
    }
    assert rows_by_id[1]["spans"] == [
        dict(start=13 * n, end=13 * n + 12) for n in range(10_000)
    ]
    assert rows_by_id[1]["items"] == sorted(map(str, range(10_000)))
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [2]


def test_item_with_null_id_produces_spans_but_is_not_listed(spark):
    docs = make_df(spark, "documents", [(1, "a b")])
    benchmark = [(None, "b")]
    result_df = find_contamination(
        docs, spark.createDataFrame(benchmark, "item_id long, text string")
    )
    assert collect_rows(result_df) == [
        dict(doc_id=1, n_words=2, spans=[dict(start=1, end=2)], items=[])
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    docs = make_df(spark, "documents", [(1, "a b")])
    benchmark = make_df(spark, "benchmark", [])
    expected = [dict(doc_id=1, n_words=2, spans=[], items=[])]
    assert collect_rows(find_contamination(docs, benchmark)) == expected


def test_scores_do_not_depend_on_block_size(
    spark, awkward_corpus_dir, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    smoothing = Smoothing(order=4, strength=2.0)
    docs = queries.read_table(spark, awkward_corpus_dir, "documents")
    scored_df = language_model.score_documents(
        docs, ~in_fold(2, 7), smoothing, max_symbols=30_000
    )
    expected = brute_force.language_model_scores(
        read(awkward_corpus_dir, "documents"), smoothing
    )
    assert_same_rows(scored_df.withColumn("held_out", in_fold(2, 7)), expected)


@pytest.mark.parametrize("max_symbols", [0, 2])
def test_scores_do_not_depend_on_max_symbols(spark, max_symbols):
    rows = [(0, "a a a a a a a a b b b b c c d d e"), (1, "c d e f a b")]
    docs = make_df(spark, "documents", rows)
    scored_df = language_model.score_documents(
        docs, ~in_fold(2, 7), max_symbols=max_symbols
    )
    expected = brute_force.language_model_scores(collect_rows(docs))
    assert_same_rows(scored_df.withColumn("held_out", in_fold(2, 7)), expected)


def test_scores_are_zero_without_training_text(spark):
    docs = make_df(spark, "documents", [(1, "a b")])
    assert tuple(language_model.score_documents(docs, lit(False)).first()) == (
        1,
        3,
        0,
        0,
        0,
        0,
    )


def test_tiled_comparison_alone_finds_all_near_duplicates(
    spark, awkward_corpus_dir, monkeypatch
):
    monkeypatch.setattr(near_dedup, "NEIGHBOURS", 0)
    monkeypatch.setattr(near_dedup, "POSTINGS_PER_PART", 16)
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_MEETING", 2_000)
    monkeypatch.setattr(minhash, "DOCUMENTS_PER_BLOCK", 20)
    expected = brute_force.near_duplicate_groups(read(awkward_corpus_dir, "documents"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        assert_same_rows(
            queries.near_duplicate_groups(spark, awkward_corpus_dir), expected
        )


def test_archive_is_valid_warc_and_round_trips(spark, awkward_corpus_dir, tmp_path):
    pages = queries.read_table(spark, awkward_corpus_dir, "pages")
    archive_dir = str(tmp_path)
    size_options = dict(min_revisit_bytes=6, frame_bytes=2_000, bundle_bytes=4_000)
    warc.write_archive(pages, archive_dir, datetime(2024, 1, 2), **size_options)
    index_df = warc.read_index(spark, archive_dir)
    input_pages = read(awkward_corpus_dir, "pages")

    expected = [
        dict(page_id=page["page_id"], html=page["html"] or "") for page in input_pages
    ]
    assert_same_rows(warc.read_pages(index_df, archive_dir), expected)
    revisits = warc.read_records(
        index_df.where("record_id != response_id"), archive_dir
    ).collect()
    assert {(row.record_type, row.payload_bytes >= 6) for row in revisits} == {
        ("revisit", True)
    }

    bundles = list(tmp_path.glob("bundles/*.warc.zst"))
    n_records = 0
    for bundle in bundles:
        decompressor = zstandard.ZstdDecompressor()
        reader = decompressor.stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BufferedReader(reader)
        while version := stream.readline():
            headers = dict(
                line.split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            stream.read(int(headers[b"Content-Length"]))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
            n_records += headers[b"WARC-Type"] != b"warcinfo\r\n"
    assert n_records == len(input_pages) and len(bundles) > 3
    with pytest.raises(AnalysisException):
        warc.write_archive(pages, archive_dir, datetime(2024, 1, 2))


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.secret_spans])
def test_query_runs_no_python_on_executors(spark, empty_corpus_dir, monkeypatch, query):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_plan))
    plans.append(get_query_plan(query(spark, empty_corpus_dir)))
    assert len(plans) > 1
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD|Cartesian", "".join(plans)
    )
