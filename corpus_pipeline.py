"""End-to-end pipeline from raw documents to packed training sequences.

The stages filter by quality, remove exact and then near duplicates, mix the sources and pack the
result. Each stage reads the full output of the previous one and writes its own to Parquet, so
losing an executor only requires rerunning its active tasks. All stages but the last preserve their
input columns, regardless of column names. Texts are never truncated. See each operator's module
for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.jaccard_join import drop_near_duplicates
from tablewright.llm.packing import tokenize_into_pieces, pack_sequences
from tablewright.llm.quality_classifier import drop_low_quality
from tablewright.llm.source_mixing import SourceMix
from tablewright.sources.folders import create_scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled high quality. Drop texts with no words."""
    positive_labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        F.col("quality") == 1
    )
    return drop_low_quality(docs, positive_labels)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at a similarity threshold of 0.8 and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Copies keep their id."""
    return SourceMix(docs).documents()


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 1,024-token sequences."""
    return pack_sequences(tokenize_into_pieces(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents and return the packed sequences with their token ids.

    If `output_dir` is given, each stage's output is kept in a subdirectory named after the stage.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
