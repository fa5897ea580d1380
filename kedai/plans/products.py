"""Product catalogue deliveries to versioned product history and the current product table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.contracts import PRODUCT_HISTORY, PRODUCTS
from kedai.functions.time import utc_wall_clock
from kedai.operators.history import current_versions, replay_versions
from kedai.operators.validation import file_verdicts, rejected_files, first_violation, violation

# The columns of a catalogue row, in declared order.
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price")
TRACKED = ("product_name", "category", "price")


@dataclass
class ProductReplay:
    rows: DataFrame
    verdicts: DataFrame
    history: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return rejected_files(self.verdicts, "file_name")


def inspect_catalogues(product_sheets: DataFrame) -> DataFrame:
    """Per catalogue row: violations for missing values."""
    row = F.col("row_no")
    checks = [violation(F.col(c).isNull(), row, i, c, F.lit(None), "required value is missing")
              for i, c in enumerate(PRODUCT_FIELDS)]
    return product_sheets.select(
        "file_name", F.col("loaded_at").alias("received_at"), "row_no", row.alias("record_row"),
        *PRODUCT_FIELDS, first_violation(*checks).alias("violation"))


def replay_product_history(product_sheets: DataFrame, history: DataFrame | None = None) -> ProductReplay:
    """Replay catalogues in ``loaded_at`` then file order; now is loaded_at as a UTC wall-clock time."""
    rows = inspect_catalogues(product_sheets)
    verdicts = file_verdicts(rows)
    accepted = verdicts.where("accepted").select("file_name")
    deliveries = (rows.join(accepted, "file_name")
                  .withColumn("now", utc_wall_clock(F.col("received_at")))
                  .withColumn("price", F.col("price").cast("decimal(18,2)")))
    versions = replay_versions(deliveries, "product_id", TRACKED, (), history=history)
    return ProductReplay(rows=rows, verdicts=verdicts, history=PRODUCT_HISTORY.coerce(versions))


def current_products(history: DataFrame) -> DataFrame:
    """The product dimension: one row per product from its open version."""
    return current_versions(history, PRODUCTS.columns)
