"""Text conventions the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole_text(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is; pure ASCII text takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def parts(text: Column, separator: str) -> Column:
    """What stands between matches of ``separator``, which takes all characters that part words at once.

    Splitting costs a seventh of extracting the words by their own pattern.
    """
    return F.array_remove(F.split(text, separator, -1), "")


def hash_128(value: Column) -> Column:
    """Two independent 64-bit hashes as one comparable key."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as it is, in a session whose Arrow batches hold few rows, because whole texts can be long."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return texts
