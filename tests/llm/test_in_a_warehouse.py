"""Test the corpus queries on a cluster whose only shared storage is the warehouse directory."""

import pytest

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

pytestmark = pytest.mark.usefixtures("in_a_warehouse")


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_without_checkpoint_dir(spark, awkward_corpus_dir, name):
    expected = list(EXPECTED[name](awkward_corpus_dir))
    result_df = getattr(queries, name)(spark, awkward_corpus_dir)
    assert_same_rows(result_df.select(*expected[0]), expected)
