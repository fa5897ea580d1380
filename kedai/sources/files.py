"""Delivered files read straight from storage into the record shape the loaders take.

A JSON array file becomes one row per element (file_name, pos, received_at,
payload); a CSV file becomes one row per line (file_name, line_no,
received_at, line), carriage returns kept.  Both formats are unsplittable (a
JSON array has no record boundary a reader could seek to, and line numbers need
the whole file), so each file is read by one task and scale comes from the
number of files.  A file's name and arrival time are its path and modification time,
taken from Spark's file metadata column, unless the folder itself tells them in
directories named ``file_name=...`` and ``received_at=...``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.text(path, wholetext=True)
    name = F.col("file_name") if "file_name" in files.columns else F.col("_metadata.file_path")
    received = F.col("received_at") if "received_at" in files.columns else F.col("_metadata.file_modification_time")
    return files.select(name.cast("string").alias("file_name"), received.cast("timestamp").alias("received_at"), "value")


def _elements() -> Column:
    return F.from_json("value", "array<string>", {"mode": "PERMISSIVE"})


def _is_object_array() -> Column:
    """Whether ``value`` is one complete JSON array that holds nothing but objects."""
    # Inside another array, anything missing or left over at the end shows.
    whole = F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]")))
    objects = F.schema_of_variant(whole).rlike("^ARRAY<ARRAY<(OBJECT<|VOID>)")
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
    return F.coalesce(objects & alone & F.forall(_elements(), lambda e: e.isNotNull()), F.lit(False))


def json_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, received_at, readable``: whether each file is one complete JSON array of objects.

    Spark's file sources skip files without a single byte, so these are not named.
    """
    return _whole_files(spark, path).select("file_name", "received_at", _is_object_array().alias("readable"))


def unreadable_json_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, received_at`` of the files that are not one complete JSON array of objects."""
    return json_files(spark, path).where("not readable").drop("readable")


def json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """Objects of top-level JSON arrays as JSON text, without white space between their parts.

    A file that is anything else gives no rows; ``unreadable_json_files`` names it.
    """
    files = _whole_files(spark, path).where(_is_object_array())
    elements = _elements()
    return (files.select("file_name", "received_at", F.posexplode(elements).alias("pos", "payload"))
            .select("file_name", F.col("pos").cast("int"), "received_at", "payload"))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of CSV files, numbered from 1; the text after a final newline is not a line."""
    files = _whole_files(spark, path)
    lines = F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)
    return (files.select("file_name", "received_at", F.posexplode(lines).alias("_i", "line"))
            .select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "received_at", "line"))
