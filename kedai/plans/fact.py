"""The unified sales fact and the daily sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.contracts import FACT_SALES, MART_SALES_DAILY, MONEY
from kedai.functions.time import utc_date
from kedai.session import materialize

ONLINE = "ONLINE"
OFFLINE = "OFFLINE"
ONLINE_STORE = "ONLINE STORE"

MART_KEYS = ("order_date", "product_id", "product_name", "customer_name", "transaction_type", "store_id")


def conform_online(online: DataFrame, zone: str | None = None) -> DataFrame:
    """Online staging in the shared sales shape; the order date is the UTC (or ``zone``) date."""
    ts = F.col("order_date")
    date = utc_date(ts) if zone is None else F.to_date(F.from_utc_timestamp(ts, zone))
    return online.select("order_id", "customer_id", "product_id", "quantity", "price",
                         F.lit(ONLINE).alias("transaction_type"), F.lit(ONLINE_STORE).alias("store_id"),
                         date.alias("order_date"))


def conform_offline(offline: DataFrame) -> DataFrame:
    """Offline staging in the shared sales shape."""
    return offline.select(F.col("transaction_id").alias("order_id"), "customer_id", "product_id", "quantity",
                          "price", F.lit(OFFLINE).alias("transaction_type"), "store_id",
                          F.col("transaction_date").alias("order_date"))


def union_channels(online: DataFrame, offline: DataFrame, zone: str | None = None) -> DataFrame:
    """Both channels, duplicates kept."""
    return conform_online(online, zone).unionByName(conform_offline(offline))


def build_fact(online: DataFrame, offline: DataFrame, customers: DataFrame, products: DataFrame,
               zone: str | None = None) -> DataFrame:
    """One row per sale with the current customer and product names; null names when unknown.

    Join strategies are left to Spark's size checks: the product table, bounded
    by the catalogue, is broadcast when its estimated or measured size is under
    the broadcast threshold; the customer table grows with the business and is
    joined by shuffle unless it is that small, with adaptive execution splitting
    a hot customer's partition.
    """
    sales = union_channels(online, offline, zone)
    names = customers.select("customer_id", F.col("name").alias("customer_name"))
    product_names = products.select("product_id", "product_name")
    fact = (sales.join(names, "customer_id", "left")
            .join(product_names, "product_id", "left"))
    return FACT_SALES.coerce(fact)


def build_mart(fact: DataFrame) -> DataFrame:
    """Daily totals by date, product, customer name, channel and store.

    Nulls form their own groups and namesake customers share one.  The quantity
    total is narrowed to int with an ANSI cast, so a total out of range fails.  Rows are
    dealt by day and product once, which serves both steps of the distinct count.
    """
    mart = (fact.repartition("order_date", "product_id").groupBy(*MART_KEYS)
            .agg(F.sum("quantity").cast("int").alias("total_quantity"),
                 F.sum("price").cast(MONEY).alias("total_price_paid"),
                 F.count_distinct("order_id").cast("long").alias("total_order")))
    return MART_SALES_DAILY.coerce(mart)


def order_month(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Adds the month partition column of a fact table."""
    return df.withColumn("order_month", F.trunc(F.col(date_col), "month"))


def repair_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Gives sales of unknown customers the known id that theirs is a malformed form of, and its name.

    The cleaned form has no spaces at its ends, a-z for A-Z and '_' for '-'.  Other ids stay as sent.
    Only the sales without a name are joined again.  ``fact`` is read twice, so it should be stored.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ-", "abcdefghijklmnopqrstuvwxyz_"
    known = customers.select(F.col("customer_id").alias("_known"), F.col("name").alias("_name"))
    unknown = fact.where(F.col("customer_name").isNull())
    repaired = (unknown.join(known, F.translate(F.trim("customer_id"), upper, lower) == F.col("_known"), "left")
                .withColumn("customer_id", F.coalesce("_known", "customer_id"))
                .withColumn("customer_name", F.col("_name")).select(*fact.columns))
    return fact.where(F.col("customer_name").isNotNull()).unionByName(repaired)


def name_problems(fact: DataFrame) -> DataFrame:
    """``fact`` with ``problem``: the first reason why a sale can't be published, or null.

    An order id that both channels use is a problem of both sales.
    """
    shared = (fact.groupBy("order_id").agg(F.min("transaction_type").alias("_a"), F.max("transaction_type").alias("_b"))
              .where(F.col("_a") != F.col("_b")).select("order_id", F.lit(True).alias("_shared")))
    # Stored, so that Spark knows how few they are and need not shuffle the fact to look them up.
    shared = materialize(shared, "shared-ids")
    return (fact.join(shared, "order_id", "left")
            .withColumn("problem", F.when(F.col("customer_name").isNull(), "unknown customer")
                        .when(F.col("product_name").isNull(), "unknown product")
                        .when(F.col("_shared"), "repeated id"))
            .select(*fact.columns, "problem"))
