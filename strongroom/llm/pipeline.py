"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory. Every stage
except the last preserves its input columns. See each operator's module for how it handles nulls, empty texts
and duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm.jaccard import JaccardJoin
from strongroom.llm.mixing import MixtureConfig
from strongroom.llm.quality import STANDARD_POLICY, filter_by_policy
from strongroom.llm.queries import (
    LANGUAGE_TARGETS,
    train_language_classifier,
    build_packing_manifest,
)
from strongroom.llm.secret_scan import redact_secrets
from strongroom.llm.storage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the rows that pass the standard quality policy. Null and empty texts are dropped."""
    return filter_by_policy(docs, STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, similarity=0.8).deduplicate(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping all rows."""
    return redact_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample as many rows as the target language mix allows without upsampling, which would undo deduplication."""
    return MixtureConfig(LANGUAGE_TARGETS, max_rate=1).sample(
        docs, train_language_classifier(spark, source_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Return the packed sequence and offset assigned to each piece of each document."""
    return build_packing_manifest(docs)


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    docs: DataFrame,
    source_dir: str,
) -> DataFrame:
    """Run the named stages in order, materializing each result as Parquet in shared storage and reading it back."""
    for name, stage in stages:
        docs = materialize(stage(spark, docs, source_dir), name)
    return docs
