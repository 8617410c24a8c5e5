"""The operators of this package applied to the tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``labels.parquet``. Vocabulary files come from the folder in the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm import byte_bpe, language_id, packing, records, toxicity
from epiflow.llm.embedding_dedup import near_duplicate_embeddings
from epiflow.llm.passage_dedup import drop_repeated_passages
from epiflow.llm.phrases import collocations
from epiflow.llm.simhash_documents import near_duplicate_documents
from epiflow.llm.storage import Scratch
from epiflow.llm.tokens import tokenizer_file
from epiflow.llm.top_k import quantised, top_inner_products


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the ids of all documents as binary records, and list each record as read back."""
    scratch = Scratch(spark, "token-records")
    vocabulary = tokenizer_file("word_bpe_49k.json")
    shards = records.write_records(_documents(spark, base_dir), f"{scratch.path}/ids", vocabulary, end_id=2)
    return records.read_records(spark, scratch.save(shards, "shards"))


def closest_by_inner_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches in all embeddings for every fiftieth of them."""
    vectors = quantised(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents; of passages that occur in several places, one occurrence is left."""
    return drop_repeated_passages(_documents(spark, base_dir))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate clusters of all embeddings."""
    return near_duplicate_embeddings(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that aren't held out."""
    docs = _documents(spark, base_dir)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from those that aren't held out."""
    docs = _documents(spark, base_dir)
    found = language_id.identify_languages(docs, language_id.fit_dictionaries(docs))
    return found.select("doc_id", language_id.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")


def document_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate cluster of every document."""
    return near_duplicate_documents(_documents(spark, base_dir))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of what they decode to."""
    return byte_bpe.round_trip_digests(_documents(spark, base_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def frequent_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_documents(spark, base_dir))
