"""Test the pipeline stages end to end on a corpus with injected cases, and the reports against reference SQL."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import expr

from strongroom.crosscheck import get_reference_sql
from strongroom.llm import pipeline, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    replace_random_words,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

CLEANING_STAGES = [
    pipeline.drop_low_quality,
    pipeline.drop_near_duplicates,
    pipeline.hide_secrets,
]


def run_pipeline(spark, docs_df, source_dir, *stages):
    return pipeline.run_stages(
        spark, [(stage.__name__, stage) for stage in stages], docs_df, source_dir
    )


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    """Write the test corpus and its labels. Every tenth document is German. The password is fake."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_docs = [
        (n, generate_text(n, 120, "de" if n % 10 == 0 else "en")) for n in range(200)
    ]
    injected_docs = [
        (301, clean_docs[1][1]),
        (302, replace_random_words(clean_docs[2][1], 1, 1)),
        (303, f"{generate_text(303, 50)} password=hunter2hunter2"),
    ]
    docs_df = make_documents_df(
        spark,
        clean_docs
        + injected_docs
        + make_edge_case_documents()[:7]
        + make_edge_case_documents()[8:],
    )
    docs_df = docs_df.withColumn(
        "lang",
        expr("CASE WHEN doc_id % 10 = 0 THEN 'de' WHEN doc_id < 200 THEN 'en' END"),
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id % 7 = 3, NULL, 1) AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, source_dir):
    docs_df = queries.read_documents(spark, source_dir)
    cleaned_df = run_pipeline(spark, docs_df, source_dir, *CLEANING_STAGES)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in cleaned_df.collect()) == Counter(
        [*range(200), 303, 9009, None]
    )
    assert cleaned_df.filter("doc_id = 303").first().text.endswith(" password=[SECRET]")

    mixed_df = run_pipeline(spark, cleaned_df, source_dir, pipeline.mix_languages)
    language_counts = Counter(row.lang for row in mixed_df.collect())
    assert mixed_df.dtypes == docs_df.dtypes
    assert language_counts["de"] == 20 and language_counts["en"] == pytest.approx(
        20 * 0.5 / 0.19, rel=0.3
    )

    packed_df = run_pipeline(spark, mixed_df, source_dir, pipeline.pack_sequences)
    assert Counter(row.doc_id for row in packed_df.collect()) == Counter(
        row.doc_id for row in mixed_df.collect()
    )


def test_all_stages_handle_empty_input(spark, source_dir):
    stages = [*CLEANING_STAGES, pipeline.mix_languages, pipeline.pack_sequences]
    assert (
        run_pipeline(spark, make_documents_df(spark, []), source_dir, *stages).count()
        == 0
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages_removed, queries.near_copy_components]
)
def test_reports_match_reference_sql(spark, sample_dir, query):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert_same_rows(
        query(spark, sample_dir).toArrow(),
        conn.sql(get_reference_sql(query)).to_arrow_table(),
    )
