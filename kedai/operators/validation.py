"""Record validation as column expressions, and whole-file verdicts.

Each check yields a violation struct ``(row, field_pos, field, value, error)``
or null; a record keeps its first violation, the ``least`` of its checks, which
stays in generated code.  Struct order makes the first violation of a file the
minimum over its records, which Spark computes with a partial (map-side)
aggregate, so a file holding a third of all rows is still summarised by many
tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.session import materialize

VIOLATION_FIELDS = ("row", "field_pos", "field", "value", "error")
REPORTED = ("row", "field", "value", "error")


def violation(condition: Column, row: Column, field_pos: int, field: str | Column, value: Column,
              error: str) -> Column:
    """A violation struct when ``condition`` holds, else null."""
    field_col = field if isinstance(field, Column) else F.lit(field)
    return F.when(condition, F.struct(row.cast("int").alias("row"), F.lit(field_pos).alias("field_pos"),
                                      field_col.cast("string").alias("field"), value.cast("string").alias("value"),
                                      F.lit(error).alias("error")))


def first_violation(*candidates: Column) -> Column:
    """The smallest non-null violation among ``candidates`` (row, then field position), or null."""
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def with_violations(records: DataFrame, suspect: Column, columns: Sequence[str | Column], found: Column) -> DataFrame:
    """``columns`` of all records and their ``violation``: ``found`` for ``suspect`` ones, null for the others.

    The checks make a long expression that would slow down the reading of all records, so suspect ones are stored first.
    """
    checked = materialize(records.where(suspect), "suspect-records").select(*columns, found.alias("violation"))
    none = F.lit(None).cast(checked.schema["violation"].dataType)
    return records.where(~suspect).select(*columns, none.alias("violation")).unionByName(checked)


def file_verdicts(records: DataFrame, file_col: str = "file_name", time_col: str = "received_at",
                  violation_col: str = "violation", dated: str | None = None) -> DataFrame:
    """One row per file: its latest arrival time, first violation and whether it is accepted.

    With ``dated``, the records' own date column, also the first and last date in the file.
    Violations hold text, whose minimum needs sorted rows, so only bad records take part in it.
    """
    date = F.col(dated).cast("timestamp") if dated else F.lit(None).cast("timestamp")
    files = records.groupBy(file_col).agg(F.max(time_col).alias(time_col), F.min(date).alias("first_date"),
                                          F.max(date).alias("last_date"))
    bad = (records.where(F.col(violation_col).isNotNull()).groupBy(F.col(file_col).alias("_bad"))
           .agg(F.min(violation_col).alias("first_violation")))
    return (files.join(bad, F.col(file_col).eqNullSafe(F.col("_bad")), "left")
            .select(file_col, time_col, "first_violation", "first_date", "last_date",
                    F.col("first_violation").isNull().alias("accepted")))


def ledger_rows(verdicts: DataFrame, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
    """What to record of files that a load checked: outcome, first violation, dates, and the window it looked at."""
    return verdicts.select(
        "file_name", "received_at", "accepted", *[F.col(f"first_violation.{f}").alias(f) for f in REPORTED],
        "first_date", "last_date", F.lit(start).cast("timestamp").alias("start"), F.lit(end).cast("timestamp").alias("end"))


def settled_files(ledger: DataFrame, start: _dt.datetime | None = None, end: _dt.datetime | None = None) -> DataFrame:
    """``file_name`` of recorded files in which a load of this window would check the same records again.

    A later window can reach records of a file that an earlier one left out; such a file is
    not settled.
    """
    first, last = F.col("first_date"), F.col("last_date")

    def reach(start: Column, end: Column) -> Column:
        lo, hi = F.greatest(first, start.cast("timestamp")), F.least(last, end.cast("timestamp"))
        return F.when(first.isNotNull() & (lo <= hi), F.struct(lo.alias("lo"), hi.alias("hi")))

    same = reach(F.lit(start), F.lit(end)).eqNullSafe(reach(F.col("start"), F.col("end")))
    return ledger.where(same).select("file_name").distinct()


def rejected_files(verdicts: DataFrame, file_col: str = "file_name") -> DataFrame:
    """The report of rejected files: file, 1-based row, field, value and error of the first violation."""
    return (verdicts.where(~F.col("accepted"))
            .select(F.col(file_col).alias("file_name"), *[F.col(f"first_violation.{f}").alias(f) for f in REPORTED]))


def bad_record_counts(records: DataFrame, file_col: str = "file_name", row_col: str = "record_row",
                      violation_col: str = "violation") -> DataFrame:
    """Per file with any violation: distinct bad records and the first bad record's row.

    ``row_col`` is the record's 1-based position in its file, null for a header,
    so a file whose only fault is its header has zero bad rows and no first row.
    Copies of a record share its position and count once.
    """
    bad = records.where(F.col(violation_col).isNotNull())
    return (bad.groupBy(file_col)
            .agg(F.count_distinct(row_col).alias("bad_rows"), F.min(row_col).cast("int").alias("first_row")))
