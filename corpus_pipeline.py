"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes a session, the output of the previous stage, and the data directory containing
``labels`` and ``benchmark``. Its result is materialized as Parquet on the cluster's shared
storage, so losing an executor requires recomputing at most part of one stage.

All stages accept null and duplicate ids, null, empty and very long texts, arbitrary extra columns
and empty DataFrames. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from dayvane.llm.bpe import encode_documents
from dayvane.llm.decontamination import drop_contaminated
from dayvane.llm.minhash import SimilarityConfig
from dayvane.llm.near_dedup import drop_near_duplicates
from dayvane.llm.quality_classifier import filter_by_quality_score
from dayvane.llm.queries import (
    MIN_QUALITY,
    default_vocabulary,
    quality_model,
    read_table,
)
from dayvane.llm.secret_scan import redact_secrets
from dayvane.llm.texts import configure_arrow_batch_size
from dayvane.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels, including wordless texts."""
    configure_arrow_batch_size(spark)
    return filter_by_quality_score(docs, quality_model(docs, sf_dir), MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and remove duplicate rows."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a whole benchmark item or a word 10-gram from one."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving all rows and all other text."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for each row; null text yields no tokens."""
    configure_arrow_batch_size(spark)
    encoded = encode_documents(docs, default_vocabulary())
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
