"""Business reports over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kedai.contracts import MONEY
from kedai.functions.tiers import DEFAULT_CUTS, spend_tier
from kedai.operators.ranking import in_latest_months, latest_months, top_k


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue by month, channel and store, sorted by year then month.

    ``price`` is already the line total, so revenue is a plain sum of it.
    """
    return (fact.groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"),
                         "transaction_type", "store_id")
            .agg(F.sum("price").cast(MONEY).alias("total_revenue"))
            .orderBy(F.col("year_").asc_nulls_last(), F.col("month_").asc_nulls_last()))


def top_categories(fact: DataFrame, products: DataFrame, months: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` categories with most distinct orders in the ``months`` newest months with sales.

    Ties go to the category first in ascending order, null last; a null
    category (unknown product) is a group of its own.
    """
    recent = in_latest_months(fact, months)
    categories = products.select("product_id", "category")
    counts = (recent.join(categories, "product_id", "left").groupBy("category")
              .agg(F.count_distinct("order_id").alias("total_order")))
    ranked = top_k(counts, k, "rank_total_order",
                   [F.col("total_order").desc(), F.col("category").asc_nulls_last()])
    return (ranked.select("category", "total_order", F.col("rank_total_order").cast("int"))
            .orderBy("rank_total_order"))


def new_customer_tiers(fact: DataFrame, months: int = 6, cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """Lifetime spend and tier of customers whose first order is in the ``months`` newest months with sales."""
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.min("order_date").alias("_first"), F.sum("price").cast(MONEY).alias("total_purchase")))
    recent = F.broadcast(latest_months(fact, months))
    newcomers = (per_customer.withColumn("year_", F.year("_first")).withColumn("month_", F.month("_first"))
                 .join(recent, ["year_", "month_"], "left_semi"))
    return newcomers.select("customer_id", "total_purchase",
                            spend_tier(F.col("total_purchase"), cuts).alias("purchase_category"))


def customer_spend_tiers_by_month(sales: DataFrame, cuts: tuple[float, float] = DEFAULT_CUTS) -> DataFrame:
    """Each customer's spend and tier per month with sales, beside the tier of the month just before.

    ``previous_tier`` is null without a sale in that month.  Sales without a date belong to no month.
    """
    monthly = (sales.where(F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("price").cast(MONEY).alias("spend"))
               .withColumn("tier", spend_tier(F.col("spend"), cuts)))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return monthly.withColumn("previous_tier", F.when(follows, F.lag("tier").over(by_month)))
