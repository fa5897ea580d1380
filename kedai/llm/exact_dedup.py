"""Exact deduplication against a stored index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.text import whole_text
from kedai.session import materialize, scratch_path


class DigestIndex:
    """A table of the digests seen so far, bucketed and sorted by digest.

    ``add`` sort-merge anti-joins new digests with it and appends only those it
    lacks, so a load never rewrites or reshuffles what is stored.  Give ``path`` and
    ``table`` to keep an index between sessions; without them it lives in the shared
    checkpoint folder.  ``buckets`` defaults to the session's shuffle partitions, so
    joins need no exchange; choose it for the size the index will reach, and keep it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, table: str | None = None,
                 buckets: int | None = None):
        self.spark = spark
        self.path = path or scratch_path(spark, "digest-index")
        self.table = table or f"digest_index_{uuid.uuid4().hex}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(self.table):
            location = self.path.replace("'", "\\'")
            spark.sql(f"CREATE TABLE `{self.table}` (digest STRING, keep_id BIGINT) USING parquet "
                      f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Appends the rows of ``digests`` (``digest, keep_id``, one per digest) that the index lacks."""
        new = digests.hint("merge").join(self.read(), "digest", "left_anti").select("digest", "keep_id")
        # Stored first: a table can't be appended to by a query that still reads it.
        (materialize(new, "new-digests").repartition(self.buckets, "digest").write
         .bucketBy(self.buckets, "digest").sortBy("digest").mode("append").format("parquet")
         .option("path", self.path).saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """One row per document: ``doc_id, digest, keep_id, group_size, kept``; new texts join ``index``.

    Texts are equal when identical after deleting ASCII white space; null counts as
    empty, and all empty texts are equal.  ``digest`` is the SHA-256 of what remains.
    Of equal texts in one load the one with the most code points stays, then the
    smallest ``doc_id``; a text the index already held keeps its earlier document.
    ``group_size`` counts this load.  Running a load again gives the same answer.
    """
    index = index or DigestIndex(docs.sparkSession)
    text = whole_text()
    rows = materialize(docs.select("doc_id", F.sha2(F.regexp_replace(text, r"[ \t-\r]+", ""), 256).alias("digest"),
                                   F.char_length(text).alias("_chars")), "digests")
    groups = materialize(
        rows.groupBy("digest").agg(F.max_by("doc_id", F.struct("_chars", -F.col("doc_id"))).alias("keep_id"),
                                   F.count(F.lit(1)).alias("group_size")), "digest-groups")
    index.add(groups)
    kept = index.read().hint("merge").join(groups.select("digest", "group_size"), "digest")
    return rows.join(kept, "digest").select(
        "doc_id", "digest", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"))
