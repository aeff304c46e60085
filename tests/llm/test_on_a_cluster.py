"""Test the corpus queries on a cluster whose shared directory is a path without a URI scheme."""

import pytest

import corpus_pipeline
from dayvane.llm import queries
from tests.llm.test_queries import EXPECTED
from tests.support import assert_same_rows

QUERIES = [
    "archived_pages",
    "benchmark_overlap",
    "language_model_scores",
    "near_duplicate_groups",
    "quality_outliers",
    "repeated_passages",
    "secret_spans",
    "url_verdicts",
]

pytestmark = pytest.mark.usefixtures("on_a_cluster")


def test_pipeline_removes_duplicates(spark, empty_corpus_dir):
    docs = spark.sql(
        "VALUES (1, 'a b c'), (2, 'a b c'), (3, 'd e f') AS docs(doc_id, text)"
    )
    deduped_df = corpus_pipeline.deduplicate(spark, docs, empty_corpus_dir)
    assert_same_rows(
        deduped_df, [{"doc_id": 1, "text": "a b c"}, {"doc_id": 3, "text": "d e f"}]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, sample_dir, name):
    expected = list(EXPECTED[name](sample_dir))
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir).select(*expected[0]), expected
    )
