"""Customer workbooks to versioned customer history and the current customer table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.contracts import CUSTOMER_HISTORY, CUSTOMERS
from kedai.functions.time import parse_plain_datetime
from kedai.operators.history import current_versions, replay_versions, versions_as_of
from kedai.operators.validation import file_verdicts, rejected_files, first_violation, violation

# The columns of a customer workbook row, in declared order.
CUSTOMER_FIELDS = ("customer_id", "name", "email", "registration_date")
TRACKED = ("name", "email")
CARRIED = ("registration_date",)


@dataclass
class CustomerReplay:
    rows: DataFrame
    verdicts: DataFrame
    history: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return rejected_files(self.verdicts, "file_name")


def inspect_sheets(customer_sheets: DataFrame) -> DataFrame:
    """Per workbook row: parsed registration time and violations."""
    text = F.col("registration_date")
    parsed = parse_plain_datetime(text)
    row = F.col("row_no")
    checks = [violation(F.col(c).isNull(), row, i, c, F.lit(None), "required value is missing")
              for i, c in enumerate(CUSTOMER_FIELDS[:3])]
    checks.append(violation(text.isNotNull() & (text != "") & parsed.isNull(), row, 3, "registration_date", text,
                            "not a yyyy-MM-dd HH:mm:ss or yyyy-MM-dd time"))
    return customer_sheets.select(
        "file_name", F.col("loaded_at").alias("received_at"), "row_no", row.alias("record_row"),
        "customer_id", "name", "email", parsed.alias("registration_date"), first_violation(*checks).alias("violation"))


def replay_customer_history(customer_sheets: DataFrame, history: DataFrame | None = None) -> CustomerReplay:
    """Replay workbooks, one run per file in ``loaded_at`` then file order, each with now = loaded_at.

    A file with any bad row changes nothing.  ``history`` is the stored
    history to continue from; without it the replay starts empty.
    """
    rows = inspect_sheets(customer_sheets)
    verdicts = file_verdicts(rows)
    accepted = verdicts.where("accepted").select("file_name")
    deliveries = rows.join(accepted, "file_name").withColumnRenamed("received_at", "now")
    versions = replay_versions(deliveries, "customer_id", TRACKED, CARRIED, history=history)
    return CustomerReplay(rows=rows, verdicts=verdicts, history=CUSTOMER_HISTORY.coerce(versions))


def current_customers(history: DataFrame) -> DataFrame:
    """The customer dimension: one row per customer from its open version."""
    return current_versions(history, CUSTOMERS.columns)


def customers_as_of(history: DataFrame, at) -> DataFrame:
    """The customer dimension as it stood at instant ``at``."""
    return versions_as_of(history, at, CUSTOMERS.columns)
