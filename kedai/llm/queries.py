"""Corpus jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exact_dedup import deduplicate
from kedai.llm.fill_in_middle import fill_in_middle, restore
from kedai.llm.html_text import extract_text
from kedai.llm.language_id import fit, language
from kedai.llm.license_scan import find_licenses
from kedai.llm.line_dedup import drop_shared_lines
from kedai.llm.packing import pack_documents
from kedai.llm.piece_codec import default_model, round_trip
from kedai.llm.secret_scan import scan
from kedai.llm.sharding import balanced_shards
from kedai.llm.simhash import as_hex, near_duplicates
from kedai.llm.source_divergence import source_divergence
from kedai.llm.text import hash_128, in_small_batches, whole_text
from kedai.llm.vector_search import top_k, usable


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the long lines that five or more documents share."""
    lines = drop_shared_lines(_table(spark, folder, "documents"))
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text that occurs more than once, white space aside."""
    found = deduplicate(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints link at three or fewer bits."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=3)
    return found.select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def byte_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, folder, "documents"), byte_vocabulary(), 2048, keep_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards with equal row counts that keep copies of a text together."""
    text = whole_text()
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        hash_128(text).alias("group"))
    return balanced_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's SentencePiece ids and of the text they decode to."""
    coded = (in_small_batches(_table(spark, folder, "documents"))
             .select("doc_id", round_trip("text", default_model()).alias("_coded"))
             .select("doc_id", "_coded.ids", "_coded.text"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("_found"))
    return found.select("doc_id", "held_out", F.col("_found.lang").alias("lang_pred"),
                        F.col("_found.similarity").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products, in 64ths, for every twentieth vector against all others."""
    vectors = _table(spark, folder, "embeddings").where(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"))
    found = top_k(vectors, vectors.where(F.col("id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in the documents, its score and the verdict; values appear as digests only."""
    found = scan(_table(spark, folder, "documents"))
    return found.select("doc_id", "start", F.char_length("value").alias("length"),
                        F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document as half of them are rearranged for filling in the middle, and of the text restored."""
    moved = restore(fill_in_middle(_table(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("text", 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and where it names them."""
    named = F.filter("places", lambda p: p["named"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"])
    return find_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(_table(spark, folder, "documents"))
