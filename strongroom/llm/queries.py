"""Report queries that run the corpus operators with production settings on a directory of source tables."""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    map_from_arrays,
    sha2,
    size,
)

from strongroom.llm import quality
from strongroom.llm.columns import format_spans
from strongroom.llm.jaccard import JaccardJoin
from strongroom.llm.mixing import DomainClassifier, MixtureConfig
from strongroom.llm.packing import pack_pieces
from strongroom.llm.pii import DETECTORS, PiiSanitiser
from strongroom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from strongroom.llm.sharding import assign_shards
from strongroom.llm.substring_dedup import remove_repeated_passages
from strongroom.llm.suffix_dedup import remove_repeated_strings
from strongroom.llm.tokens import tokenize_into_pieces
from strongroom.sources.scratch import make_unique_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 16
# Target fraction of training tokens for each language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12}


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the ``documents`` table from the source directory."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and results under the minimal and standard policies."""
    ledger = quality.build_ledger(
        read_documents(spark, source_dir), make_unique_path(spark, "ledger")
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def hilbert_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by row count and clustered by source, language and length."""
    balance_by = "rows"
    sharded_df = assign_shards(
        read_documents(spark, source_dir),
        ["source", "lang", "n_chars"],
        NUM_SHARDS,
        balance_by,
    )
    # Splitting the Hilbert curve into more shards moves rows between all of them, so grown_shard is always null.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit(balance_by).alias("law"),
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern matches, plus all detected spans."""
    return _build_span_report(
        find_secrets(read_documents(spark, source_dir)), SECRET_PATTERNS
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_manifest(read_documents(spark, source_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the entity mentions, plus all spans including high-risk terms."""
    sanitised_df = PiiSanitiser(everywhere=True).sanitise(
        read_documents(spark, source_dir)
    )
    return _build_span_report(sanitised_df, [detector.kind for detector in DETECTORS])


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_strings(
        read_documents(spark, source_dir), length=200
    ).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document after removing all but the first occurrence of each 20-word passage."""
    deduplicated_df = remove_repeated_passages(
        read_documents(spark, source_dir), window=20
    )
    return deduplicated_df.select(
        "doc_id", "n_words", _removed_count(), sha2("kept", 256).alias("kept_sha256")
    )


def near_copy_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates (Jaccard threshold of 0.9 on three-word shingles)."""
    return JaccardJoin(shingle_words=3, similarity=0.9).components(
        read_documents(spark, source_dir)
    )


def mixture_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's language posteriors, and its sampling rate and copy count for the target language mix."""
    classifier = train_language_classifier(spark, source_dir)
    rates_df = MixtureConfig(LANGUAGE_TARGETS).rates(
        read_documents(spark, source_dir), classifier
    )
    posterior_by_language = map_from_arrays(
        array(*map(lit, classifier.domains)).cast("array<string>"), "posteriors"
    )
    posterior_cols = [
        coalesce(posterior_by_language[lang], lit(0.0)).alias(f"p_{lang}")
        for lang in LANGUAGE_TARGETS
    ]
    return rates_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def train_language_classifier(spark: SparkSession, source_dir: str) -> DomainClassifier:
    """Train a language classifier on the documents marked high-quality and non-toxic in the ``labels`` table."""
    docs = read_documents(spark, source_dir)
    clean_labels_df = spark.read.parquet(f"{source_dir}/labels.parquet").filter(
        "quality = 1 AND toxic = 0"
    )
    return DomainClassifier.train(
        docs,
        docs.selectExpr("doc_id", "lang AS domain").join(
            clean_labels_df, "doc_id", "left_semi"
        ),
    )


def _removed_count() -> Column:
    return expr(
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed"
    )


def _build_span_report(spans_df: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
