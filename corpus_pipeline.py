"""Turn a table of documents into packed training sequences.

See ``receiptlens.llm.stages`` for what each stage keeps, including null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.llm import stages
from receiptlens.llm.queries import read_table
from receiptlens.scratch import materialize_as_parquet

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("simhash_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
