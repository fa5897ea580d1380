"""Online orders: delivered JSON files to the online staging table.

A delivered file is accepted or rejected whole.  Every record is parsed once
into a VARIANT; its date decides whether it is dropped (no date), checked (in
the window) or left unchecked (outside it), and an unreadable date anywhere
rejects the file.  Accepted files then apply in arrival order, so the first
delivery of an order id wins and later ones are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kedai.contracts import MONEY, ONLINE_SALES
from kedai.functions.json import has_at_most_two_decimals, is_integer_type, json_field, json_field_text, json_keys, json_type
from kedai.functions.time import parse_offset_timestamp, zone_bound
from kedai.operators.dedup import first_accepted, repeated_in_file, repeated_keys, skip_stored_keys
from kedai.session import materialize
from kedai.operators.validation import file_verdicts, rejected_files, first_violation, violation, with_violations

# The fields of an online order record, in declared order.
ORDER_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "price", "order_date")
ID_FIELDS = ("order_id", "customer_id", "product_id")
# An order as it should be sent; the price stays as written until its decimals are checked.
PLAIN_ORDER = T.StructType([T.StructField(f, T.IntegerType() if f == "quantity" else T.StringType()) for f in ORDER_FIELDS])

# Default load window, both ends inclusive.
DEFAULT_START = "2023-01-01 00:00:00 +0700"
DEFAULT_END = "2024-12-31 23:59:59 +0700"


@dataclass
class OnlineLoad:
    """The outcome of one online load: loaded rows, per-file verdicts, rejection report."""

    records: DataFrame
    verdicts: DataFrame
    loaded: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return rejected_files(self.verdicts)


def _window(ts: Column, start: str | None, end: str | None) -> Column:
    cond = ts.isNotNull()
    if start:
        cond = cond & (ts >= F.lit(zone_bound(start)))
    if end:
        cond = cond & (ts <= F.lit(zone_bound(end)))
    return cond


def read_plain(web_orders: DataFrame) -> DataFrame:
    """Every delivered record, read with a typed schema; the payload stays with those that need a closer look.

    A typed reader turns a number into text where text is expected.  Without escapes, six keys
    and four texts have two quotes each, so a count of the quotes tells whether any text was a number.
    """
    payload, price = F.col("payload"), F.col("_order.price")
    typed = web_orders.select("file_name", "pos", "received_at", "payload", F.size(json_keys(payload)).alias("_n_keys"),
                              F.from_json(payload, PLAIN_ORDER, {"allowSingleQuotes": "false"}).alias("_order"))
    quotes = F.length(payload) - F.length(F.replace(payload, F.lit('"'), F.lit("")))
    amount = price.rlike("^-?[0-9]{1,15}([.][0-9]{1,2})?$") & ~F.contains(payload, F.concat(F.lit('"'), price, F.lit('"')))
    # Nothing follows the object, and no text is a list or an object that has quotes of its own.
    alone = (F.instr(payload, "}") == F.length(payload)) & ~F.contains(F.concat(*[f"_order.{f}" for f in ID_FIELDS]), F.lit('"'))
    plain = ((F.col("_n_keys") == len(ORDER_FIELDS)) & (quotes == 2 * (len(ORDER_FIELDS) + 4))
             & ~F.contains(payload, F.lit("\\")) & alone & amount)
    typed = typed.select("file_name", "pos", "received_at", "payload", "_order.*", plain.alias("_plain"))
    typed = typed.withColumn("order_date", parse_offset_timestamp(F.col("order_date")))
    sound = F.coalesce(reduce(and_, [F.col(f).isNotNull() for f in ORDER_FIELDS], F.col("_plain")), F.lit(False))
    typed = typed.withColumn("_sound", sound)
    return typed.select("file_name", "pos", "received_at", *ID_FIELDS, "quantity",
                        F.when(F.col("_sound"), F.col("price")).cast(MONEY).alias("price"), "order_date", "_sound",
                        F.when(~F.col("_sound"), payload).alias("payload"))


def examine(records: DataFrame) -> DataFrame:
    """Records taken apart with the JSON type of each field, to find what is wrong with them."""
    payload = F.col("payload")
    v = F.col("_v")
    parsed = records.select("file_name", "pos", "received_at", "payload",
                            F.try_parse_json(payload).alias("_v"), json_keys(payload).alias("_keys"))
    types = {f: json_type(v, f) for f in ORDER_FIELDS}
    date_text = (F.when(v.isNotNull() & (types["order_date"] == "STRING"),
                        F.try_variant_get(v, "$.order_date", "string"))
                 .otherwise(json_field_text(payload, "order_date")))
    parsed = parsed.select(
        "file_name", "pos", "received_at", "_keys",
        *[types[f].alias(f"_t_{f}") for f in ORDER_FIELDS],
        date_text.alias("_date_text"),
        F.when(types["order_id"] == "STRING", F.try_variant_get(v, "$.order_id", "string")).alias("order_id"),
        F.when(types["customer_id"] == "STRING", F.try_variant_get(v, "$.customer_id", "string")).alias("customer_id"),
        F.when(types["product_id"] == "STRING", F.try_variant_get(v, "$.product_id", "string")).alias("product_id"),
        F.when(is_integer_type(types["quantity"]), F.try_variant_get(v, "$.quantity", "int")).alias("quantity"),
        F.when(has_at_most_two_decimals(json_field(v, "price"), types["price"]),
               F.try_variant_get(v, "$.price", "decimal(18,2)")).alias("price"),
        *[F.when(types[f].isNotNull() & (types[f] != "STRING"), json_field_text(payload, f)).alias(f"_raw_{f}")
          for f in ID_FIELDS],
        F.when(types["quantity"].isNotNull() & (~is_integer_type(types["quantity"])
                                                | F.try_variant_get(v, "$.quantity", "int").isNull()),
               json_field_text(payload, "quantity")).alias("_raw_quantity"),
        F.when(types["price"].isNotNull() & ~has_at_most_two_decimals(json_field(v, "price"), types["price"]),
               json_field_text(payload, "price")).alias("_raw_price"),
        F.when(F.size(F.col("_keys")) != F.size(F.array_distinct(F.col("_keys"))), payload).alias("_repeated_keys"),
    )
    parsed = parsed.withColumn("order_date", parse_offset_timestamp(F.col("_date_text")))
    parsed = parsed.withColumn("_dated", F.col("_date_text").isNotNull() & (F.col("_date_text") != ""))
    # Six keys and a value for each of the six fields: nothing is missing, unknown or repeated.
    values = [F.col(f).isNotNull() for f in ORDER_FIELDS]
    parsed = parsed.withColumn("_sound", F.coalesce(reduce(and_, values, F.size("_keys") == len(ORDER_FIELDS)), F.lit(False)))
    parsed = parsed.select(*[F.when(~F.col("_sound"), F.col(c)).alias(c) if c in _diagnostics(parsed) else c for c in parsed.columns])
    return parsed


def parse_records(web_orders: DataFrame, start: str | None = DEFAULT_START,
                  end: str | None = DEFAULT_END) -> DataFrame:
    """Parse every delivered record once: typed values, window state and, of unsound records, JSON types.

    ``web_orders`` holds ``file_name, pos, received_at, payload``.  Copies of a
    record (same file and position) are kept; every later step is insensitive
    to them, which saves a de-duplicating shuffle over the whole feed.

    Both parts are written once to the session's shared checkpoint folder: the
    file verdicts, the repeat check and the load all read them, and without the
    boundary Catalyst would inline the JSON parse into every pushed-down filter.
    """
    records = materialize(read_plain(web_orders), "web-records")
    examined = materialize(examine(records.where("not _sound")), "examined-records")
    parsed = records.where("_sound").drop("payload").unionByName(examined, allowMissingColumns=True)
    return parsed.withColumn("in_window", _window(F.col("order_date"), start, end))


def _diagnostics(parsed: DataFrame) -> list[str]:
    """The columns that only explain what is wrong with a record; sound records don't store them."""
    return [c for c in parsed.columns if c.startswith("_") and c != "_sound"]


def assess_records(parsed: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Attach each record's violations; out-of-window records are checked only for their date.

    ``repeated`` are the ``repeated_keys`` of the records in the window.
    """
    # Order ids repeated inside one file (among checked records): the first stays, repeats are faults.
    checked_ids = parsed.where(F.col("in_window") & F.col("order_id").isNotNull())
    repeats = repeated_in_file(checked_ids, "order_id", "pos", "_first_pos", repeated)
    parsed = parsed.join(repeats, ["file_name", "order_id"], "left")

    row = F.col("pos") + 1
    t = {f: F.col(f"_t_{f}") for f in ORDER_FIELDS}
    date_check = violation(F.col("_dated") & F.col("order_date").isNull(), row, 5, "order_date",
                           F.col("_date_text"), "unparseable order_date")
    checks: list[Column] = []
    expected = F.array(*[F.lit(f) for f in ORDER_FIELDS])
    for i, f in enumerate(ORDER_FIELDS):
        present = F.array_contains(F.col("_keys"), f)
        checks.append(violation(~present, row, i, f, F.lit(None), "required field is missing"))
        checks.append(violation(present & (t[f] == "VOID"), row, i, f, F.lit("null"), "null value not allowed"))
    for f in ID_FIELDS:
        i = ORDER_FIELDS.index(f)
        checks.append(violation(t[f].isNotNull() & (t[f] != "VOID") & (t[f] != "STRING"), row, i, f,
                                F.col(f"_raw_{f}"), "must be of string type"))
    t_q, t_p = t["quantity"], t["price"]
    checks.append(violation(t_q.isNotNull() & (t_q != "VOID") & ~is_integer_type(t_q), row, 3, "quantity",
                            F.col("_raw_quantity"), "must be of integer type"))
    checks.append(violation(is_integer_type(t_q) & F.col("quantity").isNull(), row, 3, "quantity",
                            F.col("_raw_quantity"), "out of integer range"))
    checks.append(violation(t_p.isNotNull() & (t_p != "VOID") & F.col("price").isNull(), row, 4, "price",
                            F.col("_raw_price"), "must be a number with at most two decimals"))
    extras = F.array_except(F.col("_keys"), expected)
    checks.append(violation(F.size(extras) > 0, row, len(ORDER_FIELDS), F.array_join(extras, ","),
                            F.lit(None), "unknown field"))
    checks.append(violation(F.col("_repeated_keys").isNotNull(), row, len(ORDER_FIELDS), "payload",
                            F.col("_repeated_keys"), "repeated field"))
    repeated = violation(F.col("in_window") & (F.col("pos") > F.col("_first_pos")), row, 0, "order_id", F.col("order_id"),
                         "order_id repeated in file")
    faults = first_violation(date_check, *[F.when(F.col("in_window"), c) for c in checks])
    all_checks = first_violation(F.when(~F.col("_sound"), faults), repeated)
    columns = ["file_name", "pos", row.alias("record_row"), "received_at", "in_window",
               *[c for c in ONLINE_SALES.columns if c != "source_file"]]
    return with_violations(parsed, ~F.col("_sound") | F.col("_first_pos").isNotNull(), columns, all_checks)


def inspect_records(web_orders: DataFrame, start: str | None = DEFAULT_START,
                    end: str | None = DEFAULT_END) -> DataFrame:
    """Per delivered record: typed values, window state and violations."""
    return assess_records(parse_records(web_orders, start, end))


def accepted_records(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """In-window records of accepted files, with the file's name and time of arrival."""
    accepted = verdicts.where("accepted").select("file_name", F.col("received_at").alias("_file_received_at"))
    return records.where("in_window").join(accepted, "file_name").withColumn("source_file", F.col("file_name"))


def load_online(web_orders: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END,
                stored: DataFrame | None = None) -> OnlineLoad:
    """Validate deliveries and pick the rows to load into online staging.

    ``stored`` is the staging table as it stands; order ids already in it are
    skipped, so loading the same files again adds nothing.
    """
    parsed = parse_records(web_orders, start, end)
    repeated = repeated_keys(parsed.where("in_window"), "order_id")
    records = assess_records(parsed, repeated)
    verdicts = materialize(file_verdicts(records, dated="order_date"), "web-files")
    first = first_accepted(parsed, verdicts, "order_id", "pos", ONLINE_SALES.columns, repeated)
    loaded = skip_stored_keys(first.withColumn("price", F.col("price").cast(MONEY)), stored, "order_id")
    return OnlineLoad(records=records, verdicts=verdicts, loaded=loaded)


# What a later delivery of an order may correct.
CORRECTABLE = ("customer_id", "product_id", "quantity", "price", "order_date")


def order_corrections(load: OnlineLoad, staged: DataFrame) -> DataFrame:
    """Staged orders whose latest accepted delivery has other values, with the new and the replaced ones.

    An order sent again unchanged, or changed and later changed back, is not corrected.
    """
    columns = [*CORRECTABLE, "source_file"]
    delivered = F.struct("_file_received_at", "file_name", "pos", *columns)
    latest = (accepted_records(load.records, load.verdicts).groupBy("order_id").agg(F.max(delivered).alias("_latest"))
              .select("order_id", *[F.col(f"_latest.{c}").alias(c) for c in columns]))
    old = staged.select("order_id", *[F.col(c).alias(f"old_{c}") for c in CORRECTABLE])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in CORRECTABLE])
    return (latest.join(old, "order_id").where(~same)
            .select("order_id", *[F.col(c).cast(MONEY) if c == "price" else c for c in columns],
                    "old_quantity", "old_price"))
