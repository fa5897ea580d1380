"""Sales analytics over the fact: daily and monthly aggregates, customer behaviour, rankings.

Every function takes the fact (and, where needed, a dimension or history) and
returns a DataFrame.  Aggregations are plain ``groupBy`` so Spark combines them
map-side before shuffling; windows run only over already aggregated rows
(days, months, stores, a customer's buying days) whose group sizes are bounded
by the calendar or the catalogue, never by the number of sales.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kedai.contracts import MONEY
from kedai.functions.time import JAKARTA
from kedai.operators.ranking import count_strictly_better, latest_months, top_k, with_year_month
from kedai.plans.fact import OFFLINE, ONLINE
from kedai.session import materialize


def _money_sum(col: str = "price") -> F.Column:
    return F.sum(col).cast(MONEY)


def with_category(fact: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Sales with their product's current category (null when unknown, for a left join)."""
    return fact.join(products.select("product_id", "category"), "product_id", how)


def daily_store_sales(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue per day, channel and store."""
    return (fact.groupBy("order_date", "transaction_type", "store_id")
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("long").alias("units"),
                 _money_sum().alias("revenue")))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer id as it appears in sales: count, revenue, first and last order, channels used."""
    return (fact.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("sales"), _money_sum().alias("revenue"),
                 F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
                 F.count_distinct("transaction_type").alias("channels")))


def _customer_months(fact: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with a dated sale, and each customer's first month."""
    months = (fact.where(F.col("order_date").isNotNull())
              .select("customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return months.join(first, "customer_id")


def monthly_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by first-order month, and how many buy in each later month."""
    active = _customer_months(fact)
    sizes = active.groupBy("cohort_month").agg(F.count_distinct("customer_id").alias("cohort_size"))
    per_offset = (active.withColumn("months_since",
                                    F.months_between("month", "cohort_month").cast("int"))
                  .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (per_offset.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", F.col("active").cast("long")))


def repeat_purchase_rate(fact: DataFrame) -> DataFrame:
    """Share of each month's new customers who ever buy on a second, different day."""
    per_customer = (fact.where(F.col("order_date").isNotNull()).groupBy("customer_id")
                    .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last")))
    return (per_customer.groupBy(F.trunc("_first", "month").alias("first_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"),
                 F.count_if(F.col("_first") != F.col("_last")).alias("repeaters"))
            .withColumn("repeat_rate", F.col("repeaters") / F.col("new_customers")))


def rfm_scores(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary values per customer with 1-to-5 scores.

    A score is ``5 - floor(5 b / n)`` where b counts customers strictly better
    on that measure and n counts customers; ties share a score.  The counts come
    from a distributed rank over distinct values, not from a window over all
    customers.
    """
    latest = fact.agg(F.max("order_date")).scalar()
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.datediff(latest, F.max("order_date")).alias("recency_days"),
                         F.count(F.lit(1)).alias("frequency"), _money_sum().alias("monetary")))
    # Written once: the three ranks each sample and scan it, and would otherwise rebuild the fact each time.
    per_customer = materialize(per_customer, "rfm-customers")
    n = per_customer.count()
    scored = per_customer
    for col, better, score in (("recency_days", "smaller", "r_score"), ("frequency", "larger", "f_score"),
                               ("monetary", "larger", "m_score")):
        ranks = count_strictly_better(per_customer.select(col), col, better)
        scored = scored.join(ranks.withColumnRenamed("better_count", f"_b_{score}"), col, "left")
    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), F.col("frequency").cast("long"), "monetary",
        *[(F.lit(5) - F.floor(F.lit(5) * F.col(f"_b_{s}") / n)).cast("int").alias(s)
          for s in ("r_score", "f_score", "m_score")])


def category_share_by_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and share of its month's revenue; no share in a month that totals zero."""
    monthly = (with_category(fact, products)
               .groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"), "category")
               .agg(_money_sum().alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("year_", "month_"))
    return monthly.withColumn("share", F.try_divide(F.col("revenue"), month_total).cast("double"))


def store_rank_by_month(fact: DataFrame) -> DataFrame:
    """Physical stores ranked by monthly revenue; ties share a rank."""
    monthly = (fact.where(F.col("transaction_type") == OFFLINE)
               .groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"), "store_id")
               .agg(_money_sum().alias("revenue")))
    rank = F.rank().over(Window.partitionBy("year_", "month_").orderBy(F.col("revenue").desc()))
    return monthly.withColumn("store_rank", rank.cast("int"))


def hourly_sales_profile(online: DataFrame, zone: str = JAKARTA) -> DataFrame:
    """Online orders and revenue by local weekday (1 = Monday) and hour."""
    local = F.from_utc_timestamp("order_date", zone)
    return (online.where(F.col("order_date").isNotNull())
            .groupBy(((F.dayofweek(local) + 5) % 7 + 1).alias("weekday"), F.hour(local).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("revenue")))


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of every category by revenue; unknown products are left out."""
    catalogue = products.select("product_id", "product_name", "category")
    revenue = (fact.groupBy("product_id").agg(_money_sum().alias("revenue"))
               .join(catalogue, "product_id"))
    ranked = top_k(revenue, k, "product_rank", [F.col("revenue").desc(), F.col("product_id").asc()],
                   partition=["category"])
    return ranked.select("category", F.col("product_rank").cast("int"), "product_id", "product_name", "revenue")


def _daily_revenue_filled(fact: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Revenue per day (per ``partition``), with every day from first to last sale present."""
    keys = partition or []
    daily = (fact.where(F.col("order_date").isNotNull()).groupBy(*keys, F.col("order_date").alias("day"))
             .agg(_money_sum().alias("day_revenue")))
    spans = daily.groupBy(*keys).agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = spans.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (days.join(daily, [*keys, "day"], "left")
            .withColumn("day_revenue", F.coalesce("day_revenue", F.lit(0).cast(MONEY))))


def rolling_28day_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue and trailing 28-day revenue for every calendar day from first to last sale.

    The window has no partition key; it runs over one row per calendar day.
    """
    filled = _daily_revenue_filled(fact).withColumn("_n", F.datediff("day", F.lit("1970-01-01")))
    trailing = Window.orderBy("_n").rangeBetween(-27, 0)
    return filled.select("day", F.col("day_revenue").cast(MONEY),
                         F.sum("day_revenue").over(trailing).cast(MONEY).alias("revenue_28d"))


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue per channel against the same channel's previous calendar month."""
    monthly = (fact.groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"),
                            "transaction_type")
               .agg(_money_sum().alias("revenue"))
               .withColumn("_idx", F.col("year_") * 12 + F.col("month_") - 1))
    previous = monthly.select("transaction_type", (F.col("_idx") + 1).alias("_idx"),
                              F.col("revenue").alias("prev_revenue"))
    joined = monthly.join(previous, ["transaction_type", "_idx"], "left")
    growth = F.when(F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
                    ((F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100).cast("double"))
    return joined.select("year_", "month_", "transaction_type", "revenue", "prev_revenue",
                         growth.alias("growth_pct"))


def revenue_restatements(channels: list[tuple[DataFrame, DataFrame, Column]]) -> DataFrame:
    """Revenue of each month by the month its files arrived, and what had arrived up to then.

    ``channels`` are staged sales with their ``source_file``, the files' times of arrival and
    the sales' date.  Sales are summed per file first, so only these sums are joined.
    """
    per_file = []
    for staged, files, date in channels:
        sums = (staged.groupBy(F.col("source_file").alias("file_name"), F.trunc(date, "month").alias("sale_month"))
                .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue")))
        received = F.trunc(F.to_date("received_at"), "month").alias("received_month")
        per_file.append(sums.join(files.select("file_name", received), "file_name"))
    monthly = (reduce(DataFrame.unionByName, per_file).groupBy("sale_month", "received_month")
               .agg(F.sum("sales").alias("sales"), _money_sum("revenue").alias("revenue")))
    so_far = Window.partitionBy("sale_month").orderBy("received_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("revenue_to_date", F.sum("revenue").over(so_far).cast(MONEY))


def customer_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Mean and longest gap in days between a customer's distinct buying days (two or more days)."""
    days = fact.where(F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    return (days.withColumn("_gap", gap).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("buying_days"), F.avg("_gap").cast("double").alias("mean_gap_days"),
                 F.max("_gap").cast("int").alias("max_gap_days"))
            .where(F.col("buying_days") >= 2))


def channel_switchers(fact: DataFrame) -> DataFrame:
    """Customers with sales in both channels: first date and revenue in each."""
    online, offline = F.col("transaction_type") == ONLINE, F.col("transaction_type") == OFFLINE
    per_customer = (fact.groupBy("customer_id")
                    .agg(F.count_if(online).alias("_n_on"), F.count_if(offline).alias("_n_off"),
                         F.min(F.when(online, F.col("order_date"))).alias("first_online"),
                         F.min(F.when(offline, F.col("order_date"))).alias("first_offline"),
                         F.sum(F.when(online, F.col("price"))).cast(MONEY).alias("online_revenue"),
                         F.sum(F.when(offline, F.col("price"))).cast(MONEY).alias("offline_revenue")))
    return (per_customer.where((F.col("_n_on") > 0) & (F.col("_n_off") > 0))
            .select("customer_id", "first_online", "first_offline", "online_revenue", "offline_revenue"))


def dormant_customers(fact: DataFrame, customers: DataFrame, months: int = 3) -> DataFrame:
    """Customers with no sale in the ``months`` newest months with sales."""
    recent = F.broadcast(latest_months(fact, months).withColumn("_recent", F.lit(True)))
    flagged = with_year_month(fact).join(recent, ["year_", "month_"], "left")
    per_customer = (flagged.groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order"), _money_sum().alias("revenue"),
                         F.count_if(F.col("_recent").isNotNull()).alias("_recent_sales"))
                    .where(F.col("_recent_sales") == 0))
    emails = customers.select("customer_id", "email")
    return per_customer.join(emails, "customer_id", "left").select("customer_id", "last_order", "revenue", "email")


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """First-time buyers per month and their spend in that first month."""
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("price").alias("_revenue")))
    first = Window.partitionBy("customer_id").orderBy("month")
    firsts = monthly.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
    return (firsts.groupBy(F.col("month").alias("first_month"))
            .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("_revenue").cast(MONEY).alias("first_month_revenue")))


def _next_day_start(date_col: str) -> F.Column:
    """Midnight (UTC wall clock) at the end of a date: the start of the following day."""
    return F.date_add(F.col(date_col), 1).cast("timestamp_ntz")


def _version_spans(history: DataFrame, key: str) -> DataFrame:
    """Each version with the start of the key's next version: the version is the latest starting before e
    exactly when ``valid_from < e <= next_from``."""
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return history.withColumn("_next_from", nxt)


def _as_of_condition(e: F.Column, prefix: str = "") -> F.Column:
    vf, nx = F.col(f"{prefix}valid_from"), F.col(f"{prefix}_next_from")
    return (vf < e) & (nx.isNull() | (e <= nx))


def list_price_discounts(fact: DataFrame, product_history: DataFrame) -> DataFrame:
    """Per product and month: revenue against the list price valid at each sale.

    The list price is that of the product version with the latest start before
    the end of the sale's day.  Versions become intervals between consecutive
    starts, so each sale meets exactly one version in a join on product id; the
    history is bounded by the catalogue, so Spark's size check broadcasts it.
    """
    spans = (_version_spans(product_history, "product_id")
             .select(F.col("product_id").alias("_p_id"), "valid_from", "_next_from",
                     F.col("price").alias("_list_price")))
    sales = fact.where(F.col("order_date").isNotNull()).withColumn("_e", _next_day_start("order_date"))
    priced = sales.join(spans, (F.col("product_id") == F.col("_p_id")) & _as_of_condition(F.col("_e")), "inner")
    monthly = (priced.groupBy("product_id", F.year("order_date").alias("year_"), F.month("order_date").alias("month_"))
               .agg(F.count(F.lit(1)).alias("sales"), _money_sum().alias("revenue"),
                    F.sum(F.col("quantity") * F.col("_list_price")).cast(MONEY).alias("list_revenue")))
    discount = F.when(F.col("list_revenue") != 0,
                      ((F.col("list_revenue") - F.col("revenue")) / F.col("list_revenue") * 100).cast("double"))
    return monthly.withColumn("discount_pct", discount)


def registration_to_first_order(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from registration (UTC date) to first purchase, per current customer who has bought."""
    first = fact.groupBy("customer_id").agg(F.min("order_date").alias("first_order")) \
        .where(F.col("first_order").isNotNull())
    registered = (customers.where(F.col("registration_date").isNotNull())
                  .select("customer_id", F.to_date("registration_date").alias("registered")))
    return (registered.join(first, "customer_id")
            .select("customer_id", "registered", "first_order",
                    F.datediff("first_order", "registered").cast("int").alias("days_to_first_order")))


def category_customer_reach(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Exact distinct customers and orders per month and category."""
    return (with_category(fact, products)
            .groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"), "category")
            .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_id").alias("orders")))


def approx_distinct_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month and channel (relative error ~``rsd``)."""
    return (fact.groupBy(F.year("order_date").alias("year_"), F.month("order_date").alias("month_"),
                         "transaction_type")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers")))


def approx_price_quantiles(fact: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of sale price per category; each is a price found in the group."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (with_category(fact, products).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", *[F.col("_q")[i].cast(MONEY).alias(name)
                                       for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_top_products(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales rows.

    Counts per product are exact: a grouped count is combined map-side, so it
    costs no more than a sketch and needs no error margin.
    """
    counts = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    total = fact.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("sales") >= F.lit(share) * total).select("product_id", "sales")


def store_revenue_anomalies(fact: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Store days whose revenue is more than ``threshold`` standard deviations from the prior ``lookback`` days."""
    filled = _daily_revenue_filled(fact, ["store_id"]).withColumn("_n", F.datediff("day", F.lit("1970-01-01")))
    prior = Window.partitionBy("store_id").orderBy("_n").rangeBetween(-lookback, -1)
    rev = F.col("day_revenue").cast("double")
    stats = (filled.withColumn("_count", F.count(F.lit(1)).over(prior))
             .withColumn("_mean", F.avg(rev).over(prior))
             .withColumn("_sd", F.stddev_pop(rev).over(prior)))
    z = (rev - F.col("_mean")) / F.col("_sd")
    return (stats.where((F.col("_count") == lookback) & (F.col("_sd") > 0)
                        & (F.abs(rev - F.col("_mean")) > F.lit(threshold) * F.col("_sd")))
            .select("store_id", "day", F.col("day_revenue").alias("revenue"), F.col("_mean").alias("baseline"),
                    z.alias("z")))


def unknown_dimension_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids in sales with no current version, with their sales and revenue."""
    unknown_customers = (fact.join(customers.select("customer_id"), "customer_id", "left_anti")
                         .groupBy(F.col("customer_id").alias("key_value"))
                         .agg(F.count(F.lit(1)).alias("sales"), _money_sum().alias("revenue"))
                         .select(F.lit("customer").alias("dimension"), "key_value", "sales", "revenue"))
    unknown_products = (fact.join(products.select("product_id"), "product_id", "left_anti")
                        .groupBy(F.col("product_id").alias("key_value"))
                        .agg(F.count(F.lit(1)).alias("sales"), _money_sum().alias("revenue"))
                        .select(F.lit("product").alias("dimension"), "key_value", "sales", "revenue"))
    return unknown_customers.unionByName(unknown_products)


def sales_with_historic_names(fact: DataFrame, customer_history: DataFrame,
                              product_history: DataFrame) -> DataFrame:
    """Each sale with the customer and product names valid at the end of its day.

    Both histories become intervals between consecutive version starts, so each
    sale meets at most one version per history in an equi-join with a range
    condition.  Customer history grows with the business and is shuffle-joined
    (adaptive execution splits a hot customer); product history is bounded by
    the catalogue, so Spark's size check broadcasts it.
    """
    e_ntz = _next_day_start("order_date")
    sales = fact.select("order_id", "transaction_type", "order_date", "customer_id", "product_id",
                        F.to_utc_timestamp(e_ntz.cast("timestamp"), "UTC").alias("_e"), e_ntz.alias("_e_ntz"))
    c = _version_spans(customer_history, "customer_id").select(
        F.col("customer_id").alias("_c_id"), F.col("valid_from").alias("_c_from"),
        F.col("_next_from").alias("_c_next"), F.col("name").alias("customer_name_at_sale"))
    p = _version_spans(product_history, "product_id").select(
        F.col("product_id").alias("_p_id"), F.col("valid_from").alias("_p_from"),
        F.col("_next_from").alias("_p_next"), F.col("product_name").alias("product_name_at_sale"),
        F.col("category").alias("category_at_sale"))
    c_cond = ((sales.customer_id == c._c_id) & (c._c_from < sales._e)
              & (c._c_next.isNull() | (sales._e <= c._c_next)))
    with_c = sales.join(c, c_cond, "left")
    p_cond = ((with_c.product_id == p._p_id) & (p._p_from < with_c._e_ntz)
              & (p._p_next.isNull() | (with_c._e_ntz <= p._p_next)))
    return (with_c.join(p, p_cond, "left")
            .select("order_id", "transaction_type", "order_date", "customer_name_at_sale", "product_name_at_sale",
                    "category_at_sale"))


def month_bounds(start: str, end: str) -> tuple[_dt.date, _dt.date]:
    """The first day of ``start``'s month and the last day of ``end``'s month."""
    s = _dt.date.fromisoformat(start).replace(day=1)
    e = _dt.date.fromisoformat(end)
    e = (e.replace(day=28) + _dt.timedelta(days=4)).replace(day=1) - _dt.timedelta(days=1)
    return s, e


def price_change_impact(changes: DataFrame, sales: DataFrame, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` before and from each change of its list price.

    Sales are summed per product and day first, so a best-seller costs one row a day; each
    change then looks up its own days by an equality join.  Changes without sales get zeros.
    """
    change_day = F.to_date("changed_at")
    key = ["product_id", "changed_at", "old_price", "new_price"]
    daily = (sales.groupBy("product_id", F.col("order_date").alias("day"))
             .agg(F.sum("quantity").alias("units"), F.sum("price").cast(MONEY).alias("revenue")))
    periods = changes.select(*key, F.explode(F.sequence(F.date_sub(change_day, days), F.date_add(change_day, days - 1)))
                             .alias("day"))
    after = F.col("day") >= change_day

    def total(measure: str, when: F.Column, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col(measure))), F.lit(0)).cast(kind)

    return (periods.join(daily, ["product_id", "day"], "left").groupBy(*key)
            .agg(total("units", ~after, "long").alias("units_before"), total("units", after, "long").alias("units_after"),
                 total("revenue", ~after, MONEY).alias("revenue_before"),
                 total("revenue", after, MONEY).alias("revenue_after")))
