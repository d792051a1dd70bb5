"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as a table, and applies one
operator: poor documents go, then those that break the quality rules, then all
but one of each group of near-duplicates, then those that hold benchmark
questions; what is left is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlab.llm.packing import pack_documents
from tenantlab.llm.quality_model import drop_poor
from tenantlab.llm.risk_rules import drop_failures
from tenantlab.llm.simhash import drop_near_duplicates
from tenantlab.llm.templates import drop_leaks
from tenantlab.llm.tokens import vocabulary_path
from tenantlab.session import new_work_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the stored labels doesn't find poor."""
    return drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the rules fitted on the stored labels."""
    return drop_failures(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in few bits."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without questions of the stored benchmark."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    table = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = stage(spark, table, sf_dir)
        path = new_work_dir(spark, f"corpus/{name.replace(' ', '-')}")
        kept.write.parquet(path)
        table = spark.read.schema(kept.schema).parquet(path)
    return table
