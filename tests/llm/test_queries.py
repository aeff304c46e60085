"""Compare corpus queries with reference implementations on sample, edge-case and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pytest

from dayvane.llm import queries
from tests.llm import brute_force
from tests.llm.awkward_corpus import read
from tests.support import assert_same_rows

DATA_DIR_FIXTURES = ["awkward_corpus_dir", "sample_dir", "empty_corpus_dir"]
EXPECTED = {
    "near_duplicate_groups": lambda path: brute_force.near_duplicate_groups(
        read(path, "documents")
    ),
    "url_verdicts": lambda path: brute_force.url_verdicts(
        read(path, "pages"), queries.URL_RULES
    ),
    "quality_outliers": lambda path: brute_force.quality_statistics(
        read(path, "documents")
    ),
    "secret_spans": lambda path: brute_force.secret_spans(read(path, "documents")),
    "repeated_passages": lambda path: brute_force.repeated_passages(
        read(path, "documents")
    ),
    "token_round_trips": lambda path: brute_force.token_round_trips(
        read(path, "documents")
    ),
    "language_model_scores": lambda path: brute_force.language_model_scores(
        read(path, "documents")
    ),
    "archived_pages": lambda path: brute_force.archived_pages(read(path, "pages")),
    "benchmark_overlap": lambda path: brute_force.benchmark_overlap(
        read(path, "documents"), read(path, "benchmark")
    ),
    "quality_scores": lambda path: (
        dict(doc_id=doc["doc_id"], held_out=brute_force.in_fold(doc, 4))
        for doc in read(path, "documents")
    ),
}

pytestmark = pytest.mark.filterwarnings("ignore:no labelled text")


@pytest.fixture(scope="module")
def result(spark, request):
    """Yield a function that returns a query's rows for a data directory fixture.

    The selected queries run concurrently because their threads mostly wait on Spark.
    """

    def run_query(name: str, data_dir: str) -> list[dict]:
        return getattr(queries, name)(spark, data_dir).toArrow().to_pylist()

    @cache
    def submit_query(name: str, dir_fixture: str) -> Future:
        return pool.submit(run_query, name, request.getfixturevalue(dir_fixture))

    with ThreadPoolExecutor(max_workers=6) as pool:
        for test in request.session.items:
            if test.module is request.module and hasattr(test, "callspec"):
                submit_query(
                    test.callspec.params["name"], test.callspec.params["folder"]
                )
        yield lambda name, dir_fixture: submit_query(name, dir_fixture).result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_reference_implementation(result, request, name, folder):
    expected = list(EXPECTED[name](request.getfixturevalue(folder)))
    columns = expected[0].keys() if expected else ()
    actual = [
        {column: row[column] for column in columns} for row in result(name, folder)
    ]
    assert_same_rows(actual, expected)


def read_quality_labels(data_dir: str) -> dict[int, int]:
    return {label["doc_id"]: label["quality"] for label in read(data_dir, "labels")}


def test_classifier_is_accurate_on_held_out_labels(result, sample_dir):
    labels = read_quality_labels(sample_dir)
    scored = result("quality_scores", "sample_dir")
    held_out = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    n_misclassified = sum(row["predicted"] != labels[row["doc_id"]] for row in held_out)
    assert n_misclassified <= 0.5 * sum(labels[row["doc_id"]] == 0 for row in held_out)


def test_classifier_assigns_probability_to_every_document(result):
    for row in result("quality_scores", "awkward_corpus_dir"):
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.7)


def test_outlier_filter_removes_low_quality_documents(result, sample_dir):
    labels = read_quality_labels(sample_dir)
    rows = result("quality_outliers", "sample_dir")
    low_quality_kept, high_quality_kept = (
        [r["kept"] for r in rows if labels.get(r["doc_id"]) == label]
        for label in (0, 1)
    )
    assert sum(high_quality_kept) >= 0.9 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.3 * len(low_quality_kept)


def test_documents_failing_base_rules_are_always_dropped(result):
    outcomes = {
        (r["base_failed"], r["kept"])
        for r in result("quality_outliers", DATA_DIR_FIXTURES[0])
    }
    assert outcomes == {(True, False), (False, False), (False, True)}
