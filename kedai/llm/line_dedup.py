"""Dropping lines that many documents share, such as licence headers and navigation text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.llm.text import ASCII_SPACE, ascii_lower, hash_128, whole_text
from kedai.session import materialize


def line_key(line: Column) -> Column:
    """The line as it is compared: stripped of ASCII white space at both ends, A-Z lower-cased."""
    return ascii_lower(F.trim(line, F.lit(ASCII_SPACE)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` with lines that many documents share removed.

    A line whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents stays only in the largest ``doc_id`` holding it, there with
    all its repeats.  Remaining lines keep their order and are joined by a newline.

    Only hashes and positions are exploded and shuffled to find such lines; a document
    counts once per key through partial sums, so a line of a third of all documents is
    no hot spot.  Null or empty text is one empty line; other columns are ignored.
    """
    text = docs.select("doc_id", F.split(whole_text(), "\n", -1).alias("_lines"))
    key = F.transform("_lines", line_key)
    lines = materialize(
        text.select("doc_id", F.posexplode(key).alias("pos", "_key")).where(F.char_length("_key") >= min_chars)
        .select("doc_id", "pos", hash_128(F.col("_key")).alias("key")), "lines")
    # (key, document) pairs first combine within the task that read the document.
    per_doc = lines.groupBy("key", "doc_id").agg(F.lit(1).alias("_one"))
    shared = (per_doc.groupBy("key").agg(F.count(F.lit(1)).alias("_docs"), F.max("doc_id").alias("_keeper"))
              .where(F.col("_docs") >= min_docs))
    dropped = (lines.join(shared, "key").where(F.col("doc_id") != F.col("_keeper"))
               .groupBy("doc_id").agg(F.collect_list("pos").alias("_dropped")))
    n = F.size("_lines")
    stay = F.array_except(F.sequence(F.lit(0), n - 1), F.col("_dropped"))
    kept = F.transform(F.array_sort(stay), lambda i: F.get(F.col("_lines"), i))
    return text.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.array_join(F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept), "\n").alias("text"),
        n.cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
