"""Table contracts: column types, required columns and keys of every table.

A contract is the single place where a table's shape is declared.  Loaders
coerce rows to it with ANSI casts (so an out-of-range total fails instead of
wrapping) and the quality checks read its required columns and key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = field(default=())
    partition_by: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def coerce(self, df: DataFrame) -> DataFrame:
        """Select the contract's columns by name, cast to the declared types."""
        return df.select(*[cast_to(df[f.name], f.dataType).alias(f.name) for f in self.schema.fields])


def cast_to(col: Column, data_type: T.DataType) -> Column:
    return col.cast(data_type)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, L, TS, NTZ, D = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.TimestampNTZType(), T.DateType()

ONLINE_SALES = TableContract(
    "online_sales",
    _schema(("order_id", S), ("customer_id", S), ("product_id", S), ("quantity", I), ("price", MONEY),
            ("order_date", TS), ("source_file", S)),
    key=("order_id",),
    required=("order_id", "customer_id", "product_id", "quantity", "price", "source_file"),
)

OFFLINE_SALES = TableContract(
    "offline_sales",
    _schema(("transaction_id", S), ("store_id", S), ("customer_id", S), ("product_id", S), ("quantity", I),
            ("price", MONEY), ("transaction_date", D), ("source_file", S)),
    key=("transaction_id",),
    required=("transaction_id", "store_id", "customer_id", "product_id", "quantity", "price", "source_file"),
)

CUSTOMER_HISTORY = TableContract(
    "customer_history",
    _schema(("record_id", S), ("customer_id", S), ("name", S), ("email", S), ("registration_date", TS),
            ("valid_from", TS), ("valid_to", TS)),
    key=("record_id",),
    required=("record_id", "customer_id", "name", "email"),
)

CUSTOMERS = TableContract(
    "customers",
    _schema(("customer_id", S), ("name", S), ("email", S), ("registration_date", TS)),
    key=("customer_id",),
    required=("customer_id", "name", "email"),
)

PRODUCT_HISTORY = TableContract(
    "product_history",
    _schema(("record_id", S), ("product_id", S), ("product_name", S), ("category", S), ("price", MONEY),
            ("valid_from", NTZ), ("valid_to", NTZ)),
    key=("record_id",),
    required=("record_id", "product_id", "product_name", "category", "price"),
)

PRODUCTS = TableContract(
    "products",
    _schema(("product_id", S), ("product_name", S), ("category", S), ("price", MONEY)),
    key=("product_id",),
    required=("product_id", "product_name", "category", "price"),
)

FACT_SALES = TableContract(
    "fact_sales",
    _schema(("order_id", S), ("customer_id", S), ("customer_name", S), ("product_id", S), ("product_name", S),
            ("quantity", I), ("price", MONEY), ("transaction_type", S), ("store_id", S), ("order_date", D)),
    key=("order_id",),
    required=("order_id", "customer_id", "customer_name", "product_id", "product_name", "quantity", "price",
              "transaction_type", "store_id"),
    partition_by=("order_month",),
)

MART_SALES_DAILY = TableContract(
    "mart_sales_daily",
    _schema(("order_date", D), ("product_id", S), ("product_name", S), ("customer_name", S),
            ("transaction_type", S), ("store_id", S), ("total_quantity", I), ("total_price_paid", MONEY),
            ("total_order", L)),
    key=("order_date", "product_id", "product_name", "customer_name", "transaction_type", "store_id"),
    required=("order_date", "product_id", "product_name", "customer_name", "transaction_type", "store_id",
              "total_quantity", "total_price_paid", "total_order"),
)


def money(col: Column) -> Column:
    """Money as decimal(18,2); ANSI mode makes an overflow an error."""
    return col.cast(MONEY)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")
