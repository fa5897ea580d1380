"""Turns a table of raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm import exact_dedup, language_id, packing, secret_scan, simhash
from kedai.llm.queries import byte_vocabulary
from kedai.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in; some must be labelled."""
    model = language_id.fit(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document with words has a lang, so no language can be learnt; label some first")
    return docs.where(~language_id.language("text", model)["rejected"])


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    kept = exact_dedup.deduplicate(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    kept = simhash.near_duplicates(docs, shingle=3, radius=3).where(F.col("doc_id") == F.col("component_id"))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials masked."""
    return secret_scan.redact(docs, secret_scan.scan(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document and its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, byte_vocabulary(), 2048)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("secret masking", without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table in ``folder``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
