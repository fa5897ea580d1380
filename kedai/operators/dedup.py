"""Keep one row per business key: the one from the earliest delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.session import materialize


def first_delivery_wins(rows: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the values of the row smallest in ``order``.

    Written as ``min(struct(order..., values...))`` grouped by key, which Spark
    evaluates with partial aggregation: no window sorts a whole key group, and
    identical copies of a row collapse for free.
    """
    packed = F.struct(*order, *[c for c in values if c not in order])
    return (rows.groupBy(key).agg(F.min(packed).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in values]))


# So many key hashes at most are sent to every task; they take up to 300 MB there.
SENT_KEYS = 5_000_000


def repeated_keys(records: DataFrame, key: str) -> DataFrame | None:
    """``_hash`` of every key that several records have, or None if these are too many to send to every task.

    Only hashes are shuffled.  Keys that merely share one are included, so users compare the keys themselves.
    """
    hashes = materialize(records.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
                         .where("_n > 1").select("_hash"), "repeated-keys")
    return F.broadcast(hashes) if hashes.count() <= SENT_KEYS else None


def first_accepted(records: DataFrame, verdicts: DataFrame, key: str, position: str, columns: Sequence[str],
                   repeated: DataFrame | None = None) -> DataFrame:
    """One row per ``key`` of the in-window records of accepted files, from the file that arrived first.

    Records are compared and shuffled with the number of their file in order of arrival; its
    name, the ``source_file``, is put back afterwards.  The window runs over one row per file.
    With ``repeated``, the ``repeated_keys`` of the in-window records, only those that share a key are shuffled.
    """
    arrival = F.row_number().over(Window.orderBy("received_at", "file_name"))
    files = verdicts.where("accepted").select("file_name", arrival.alias("_delivery"))
    values = [c for c in columns if c not in (key, "source_file")]
    accepted = records.where("in_window").join(files, "file_name")
    shared = accepted
    if repeated is not None:
        accepted = accepted.withColumn("_hash", F.xxhash64(key))
        shared = accepted.join(repeated, "_hash", "left_semi")
    first = first_delivery_wins(shared, key, ["_delivery", position], ["_delivery", *values])
    first = first.join(files.withColumnRenamed("file_name", "source_file"), "_delivery").select(*columns)
    if repeated is None:
        return first
    alone = accepted.join(repeated, "_hash", "left_anti").withColumn("source_file", F.col("file_name"))
    return alone.select(*columns).unionByName(first)


def repeated_in_file(records: DataFrame, key: str, position: str, first: str,
                     repeated: DataFrame | None = None) -> DataFrame:
    """``file_name, key, first``: keys at several positions of one file, with the first of these.

    With ``repeated``, the ``repeated_keys`` of the records or of more, only records that share a key
    are compared.  The few repeats are stored, so Spark knows that it need not shuffle the records to look them up.
    """
    if repeated is not None:
        records = records.withColumn("_hash", F.xxhash64(key)).join(repeated, "_hash", "left_semi")
    repeats = (records.groupBy("file_name", key)
               .agg(F.min(position).alias(first), F.max(position).alias("_last")).where(F.col(first) != F.col("_last")))
    return materialize(repeats.drop("_last"), "repeats-in-files")


def known_keys(stored: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys of ``rows`` that ``stored`` holds already.

    ``rows`` is a written batch, so Spark knows its size and sends a small one to the stored
    keys instead of shuffling them.
    """
    return stored.select(*key).join(rows.select(*key), list(key), "left_semi").distinct()


def skip_stored_keys(rows: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Rows whose key is not already in ``stored``; a rerun therefore adds nothing.

    The new rows are written first.  Spark then knows their size, and while they are few
    it looks them up beside the stored keys instead of shuffling all of these.
    """
    if stored is None:
        return rows
    rows = materialize(rows, "new-rows")
    return rows.join(known_keys(stored, rows, (key,)), key, "left_anti")
