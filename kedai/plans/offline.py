"""Store sales: delivered CSV exports to the offline staging table.

Each delivered file arrives as its lines.  Line 1 is the header, and columns
bind by header name, so files with reordered headers load the same way.  A file
is accepted or rejected whole; accepted files apply in arrival order and the
first delivery of a transaction id wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kedai.contracts import MONEY, OFFLINE_SALES
from kedai.functions.time import parse_plain_date
from kedai.operators.dedup import first_accepted, repeated_in_file, repeated_keys, skip_stored_keys
from kedai.operators.validation import file_verdicts, rejected_files, first_violation, violation, with_violations
from kedai.session import materialize

# The columns of a store export, in declared order.
STORE_COLUMNS = ("store_id", "transaction_id", "customer_id", "product_id", "quantity", "price", "transaction_date")

# Default load window: transaction dates, both ends inclusive.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2024-12-31"

QUANTITY_PATTERN = r"^-?[0-9]+$"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


@dataclass
class OfflineLoad:
    records: DataFrame
    verdicts: DataFrame
    loaded: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return rejected_files(self.verdicts)


# A field wrapped in double quotes, between commas or line ends.
QUOTED_FIELD = r'(^|,)"([^,]*)"(?=,|$)'


def split_fields(line: Column) -> Column:
    """Fields of a CSV line: final carriage return removed, split on commas, quotes unwrapped."""
    text = F.regexp_replace(F.regexp_replace(line, "\r$", ""), QUOTED_FIELD, "$1$2")
    return F.split(text, ",", -1)


def parse_lines(store_lines: DataFrame, start: str | None = DEFAULT_START,
                end: str | None = DEFAULT_END) -> DataFrame:
    """Bind every data line to its file's header and read its typed values.

    Headers are one row per file.  They are stored first: Spark then knows their size
    and broadcasts them to the lines, which are not shuffled.
    """
    lines = store_lines.select("file_name", "line_no", "received_at", split_fields(F.col("line")).alias("fields"))
    headers = materialize(lines.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("fields").alias("header")),
                          "store-headers")
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    header = F.col("header")
    index = {c: F.array_position(header, F.lit(c)) for c in STORE_COLUMNS}
    values = {c: F.when(index[c] > 0, F.try_element_at(F.col("fields"), index[c].cast("int")))
              for c in STORE_COLUMNS}
    date_text = F.trim(values["transaction_date"])
    parsed = data.select(
        "file_name", "line_no", "received_at", "fields", "header",
        *[values[c].alias(f"_v_{c}") for c in STORE_COLUMNS],
        date_text.alias("_date_text"),
    )
    parsed = parsed.withColumn("transaction_date", parse_plain_date(F.col("_date_text")))
    parsed = parsed.withColumn("_dated", F.col("_date_text").isNotNull() & (F.col("_date_text") != ""))
    quantity, price = F.col("_v_quantity"), F.col("_v_price")
    parsed = parsed.withColumns({"quantity": F.when(quantity.rlike(QUANTITY_PATTERN), quantity.try_cast("int")),
                                 "price": F.when(price.rlike(PRICE_PATTERN), price.try_cast(MONEY))})
    sound = ((F.size("fields") == F.size("header")) & ~F.array_contains("fields", "") & F.col("quantity").isNotNull()
             & F.col("price").isNotNull() & F.col("transaction_date").isNotNull())
    parsed = parsed.withColumn("_sound", F.coalesce(sound, F.lit(False)))
    # Sound lines don't store what only explains a fault.
    parsed = parsed.withColumns({c: F.when(~F.col("_sound"), F.col(c)) for c in (
        "fields", "header", "_v_quantity", "_v_price", "_v_transaction_date", "_date_text")})
    in_window = F.col("transaction_date").isNotNull()
    if start:
        in_window = in_window & (F.col("transaction_date") >= F.lit(start).cast("date"))
    if end:
        in_window = in_window & (F.col("transaction_date") <= F.lit(end).cast("date"))
    return parsed.withColumn("in_window", in_window)


def _header_records(store_lines: DataFrame) -> DataFrame:
    """One record per file for its header, with the header's violation if it is not exact."""
    expected = F.array(*[F.lit(c) for c in sorted(STORE_COLUMNS)])
    headers = (store_lines.where(F.col("line_no") == 1)
               .select("file_name", "received_at", split_fields(F.col("line")).alias("header")))
    bad = F.array_sort(F.col("header")) != expected
    v = violation(bad, F.lit(None), -1, "header", F.array_join(F.col("header"), ","),
                  "header must be exactly " + ",".join(STORE_COLUMNS))
    return headers.select("file_name", F.lit(None).cast("int").alias("line_no"),
                          F.lit(None).cast("int").alias("record_row"), "received_at",
                          F.lit(False).alias("in_window"), first_violation(v).alias("violation"))


def assess_lines(parsed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Attach violations to each data line; lines outside the window are checked only for their date.

    ``repeated`` are the ``repeated_keys`` of the lines in the window.
    """
    checked_ids = parsed.where(F.col("in_window") & F.col("_v_transaction_id").isNotNull())
    repeats = repeated_in_file(checked_ids, "_v_transaction_id", "line_no", "_first_line", repeated)
    parsed = parsed.join(repeats, ["file_name", "_v_transaction_id"], "left")
    row = F.col("line_no")
    v = {c: F.col(f"_v_{c}") for c in STORE_COLUMNS}
    date_check = violation(F.col("_dated") & F.col("transaction_date").isNull(), row, 6, "transaction_date",
                           v["transaction_date"], "not a real yyyy-MM-dd date")
    checks: list[Column] = [
        violation(F.size("fields") != F.size("header"), row, -1, "line", F.array_join("fields", ","),
                  "field count differs from header"),
    ]
    for i, c in enumerate(STORE_COLUMNS):
        checks.append(violation(v[c] == "", row, i, c, v[c], "empty field"))
    checks.append(violation(F.array_contains("fields", "") &
                            ~F.array_contains(F.array(*[F.coalesce(v[c], F.lit("-")) for c in STORE_COLUMNS]), ""),
                            row, len(STORE_COLUMNS), "line", F.array_join("fields", ","), "empty field"))
    checks.append(violation((v["quantity"] != "") & ~v["quantity"].rlike(QUANTITY_PATTERN), row, 4, "quantity",
                            v["quantity"], "quantity must be a whole number"))
    checks.append(violation((v["price"] != "") & ~v["price"].rlike(PRICE_PATTERN), row, 5, "price", v["price"],
                            "price must be a number with at most two decimals"))
    for i, (name, pattern, kind) in enumerate((("quantity", QUANTITY_PATTERN, "int"), ("price", PRICE_PATTERN, MONEY)), 4):
        checks.append(violation(v[name].rlike(pattern) & v[name].try_cast(kind).isNull(), row, i, name, v[name],
                                f"{name} out of range"))
    repeated = violation(F.col("in_window") & (F.col("line_no") > F.col("_first_line")), row, 1, "transaction_id",
                         v["transaction_id"], "transaction_id repeated in file")
    faults = first_violation(date_check, *[F.when(F.col("in_window"), c) for c in checks])
    all_checks = first_violation(F.when(~F.col("_sound"), faults), repeated)
    columns = ["file_name", "line_no", row.alias("record_row"), "received_at", "in_window",
               v["transaction_id"].alias("transaction_id"), v["store_id"].alias("store_id"),
               v["customer_id"].alias("customer_id"), v["product_id"].alias("product_id"),
               "quantity", "price", "transaction_date"]
    return with_violations(parsed, ~F.col("_sound") | F.col("_first_line").isNotNull(), columns, all_checks)


def inspect_lines(store_lines: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = DEFAULT_END) -> tuple[DataFrame, DataFrame | None]:
    """Per line: bound values, window state and violations, plus one header record per file; and the repeated ids."""
    parsed = materialize(parse_lines(store_lines, start, end), "store-lines")
    repeated = repeated_keys(parsed.where("in_window"), "_v_transaction_id")
    lines = assess_lines(parsed, repeated)
    header_records = _header_records(store_lines)
    return lines.unionByName(header_records, allowMissingColumns=True), repeated


def load_offline(store_lines: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
                 stored: DataFrame | None = None) -> OfflineLoad:
    """Validate store exports and pick the transactions to load into offline staging."""
    records, repeated = inspect_lines(store_lines, start, end)
    verdicts = materialize(file_verdicts(records, dated="transaction_date"), "store-files")
    first = first_accepted(records, verdicts, "transaction_id", "line_no", OFFLINE_SALES.columns, repeated)
    return OfflineLoad(records=records, verdicts=verdicts, loaded=skip_stored_keys(first, stored, "transaction_id"))
