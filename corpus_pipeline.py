"""Turn raw documents into packed training sequences: filter, deduplicate, redact secrets, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.llm import pipeline
from strongroom.llm.queries import read_documents

STAGES = [
    ("quality_rules", pipeline.drop_low_quality),
    ("near_duplicates", pipeline.drop_near_duplicates),
    ("secret_scan", pipeline.hide_secrets),
    ("mixing", pipeline.mix_languages),
    ("packing", pipeline.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each remaining chunk's packed position."""
    return pipeline.run_stages(spark, STAGES, read_documents(spark, sf_dir), sf_dir)
