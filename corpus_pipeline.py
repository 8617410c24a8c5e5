"""Prepare a document corpus for training: filter, deduplicate at three levels, and pack.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
source tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.llm.line_dedup import drop_repeated_lines
from epiflow.llm.packing import pack_documents
from epiflow.llm.passage_dedup import drop_repeated_passages
from epiflow.llm.simhash_documents import drop_near_duplicates
from epiflow.llm.storage import Scratch
from epiflow.llm.tokens import tokenizer_file
from epiflow.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return drop_repeated_passages(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("passage_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is written and reread."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, base_dir), name)
    return docs
