"""Test the corpus pipeline end to end, and each stage in isolation on edge-case rows."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from dayvane.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.awkward_corpus import read
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.filterwarnings("ignore:no labelled text")


@pytest.fixture(scope="module")
def outputs(spark, awkward_corpus_dir, empty_corpus_dir, sample_dir):
    """Run each stage on the edge-case corpus and the full pipeline on the sample and empty ones."""
    docs_df = read_table(spark, awkward_corpus_dir, "documents")

    def run_stage(stage) -> list[dict]:
        return collect_rows(stage(spark, docs_df, awkward_corpus_dir))

    def run_pipeline(data_dir: str) -> list[dict]:
        return collect_rows(corpus_pipeline.run(spark, data_dir))

    with ThreadPoolExecutor(max_workers=7) as pool:
        futures = {
            path: pool.submit(run_pipeline, path)
            for path in (sample_dir, empty_corpus_dir)
        }
        futures |= {
            name: pool.submit(run_stage, stage)
            for name, stage in corpus_pipeline.STAGES
        }
        yield lambda key: futures[key].result()


@pytest.fixture(scope="module")
def docs(awkward_corpus_dir) -> list[dict]:
    return read(awkward_corpus_dir, "documents")


def test_quality_stage_drops_junk_and_blank_texts(outputs, docs):
    output_rows = outputs("quality_classifier")
    assert all(row in docs and row["text"].strip() for row in output_rows)
    labelled_ids = {row["doc_id"] for row in output_rows} & set(range(1000, 1200))
    assert labelled_ids == {n for n in range(1000, 1200) if n % 4}


def test_dedup_stage_keeps_one_document_per_group(outputs, docs):
    doc_results = zip(docs, brute_force.near_duplicate_groups(docs, size=5))
    expected = {
        (doc["doc_id"], doc["text"]): doc for doc, row in doc_results if row["kept"]
    }
    assert_same_rows(outputs("near_dedup"), expected.values())


def test_decontamination_stage_drops_only_contaminated_docs(
    outputs, docs, awkward_corpus_dir
):
    doc_results = zip(
        docs, brute_force.benchmark_overlap(docs, read(awkward_corpus_dir, "benchmark"))
    )
    clean_docs = [doc for doc, row in doc_results if not row["contaminated"]]
    assert_same_rows(outputs("decontamination"), clean_docs)


def test_secret_stage_changes_only_texts_with_secrets(outputs, docs):
    def has_no_secrets(doc: dict) -> bool:
        return next(brute_force.secret_spans([doc]))[
            "base_sha256"
        ] == brute_force.sha256("")

    redacted = outputs("secret_scan")
    changed = [row for row in redacted if "[REDACTED]" in (row["text"] or "")]
    assert len(redacted) == len(docs) and all(map(has_no_secrets, redacted))
    assert changed and all(row["n_chars"] == len(row["text"]) for row in changed)
    assert_same_rows(
        [row for row in redacted if row not in changed], filter(has_no_secrets, docs)
    )


def test_encoding_stage_is_lossless(outputs, docs):
    decode = brute_force.load_tokenizer().decode
    decoded = (
        (row["doc_id"], decode(row["ids"], False)) for row in outputs("bpe_encoding")
    )
    assert Counter(decoded) == Counter(
        (doc["doc_id"], doc["text"] or "") for doc in docs
    )


def test_pipeline_output_has_no_duplicates_contamination_or_secrets(
    outputs, sample_dir
):
    decode = brute_force.load_tokenizer().decode
    output_docs = [
        dict(row, text=decode(row["ids"], False)) for row in outputs(sample_dir)
    ]
    overlap = brute_force.benchmark_overlap(output_docs, read(sample_dir, "benchmark"))
    assert 0.6 < len(output_docs) / len(read(sample_dir, "documents")) < 0.9
    assert all(
        row["kept"] for row in brute_force.near_duplicate_groups(output_docs, size=5)
    )
    assert not any(row["contaminated"] for row in overlap)
    assert not any(
        row["n_assign"] or row["n_hex"] for row in brute_force.secret_spans(output_docs)
    )


def test_empty_corpus_returns_no_rows(outputs, empty_corpus_dir):
    assert outputs(empty_corpus_dir) == []
