"""The whole batch as one object: raw feeds to staging, histories, dimensions, fact and mart.

``SalesBuild`` holds the four delivery tables and exposes every derived table
as a lazily built DataFrame.  Each is computed on first use and then shared, so
a report that needs the fact and the products builds the product history once
per plan.  Nothing is written here; ``kedai.plans.refresh`` stores the tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kedai.plans import offline as offline_plan
from kedai.plans import online as online_plan
from kedai.plans.customers import CustomerReplay, current_customers, replay_customer_history
from kedai.plans.fact import build_fact, build_mart, union_channels
from kedai.plans.products import ProductReplay, current_products, replay_product_history
from kedai.session import prepare
from kedai.sources.feeds import read_feed


class SalesBuild:
    def __init__(self, web_orders: DataFrame, store_lines: DataFrame, customer_sheets: DataFrame,
                 product_sheets: DataFrame, online_window: tuple[str | None, str | None] | None = None,
                 offline_window: tuple[str | None, str | None] | None = None):
        self.web_orders = web_orders
        self.store_lines = store_lines
        self.customer_sheets = customer_sheets
        self.product_sheets = product_sheets
        self.online_window = online_window or (online_plan.DEFAULT_START, online_plan.DEFAULT_END)
        self.offline_window = offline_window or (offline_plan.DEFAULT_START, offline_plan.DEFAULT_END)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kwargs) -> SalesBuild:
        """Read the four delivery tables stored under ``root``."""
        prepare(spark)
        return cls(*(read_feed(spark, root, name)
                     for name in ("web_orders", "store_lines", "customer_sheets", "product_sheets")), **kwargs)

    @cached_property
    def online_load(self) -> online_plan.OnlineLoad:
        return online_plan.load_online(self.web_orders, *self.online_window)

    @cached_property
    def offline_load(self) -> offline_plan.OfflineLoad:
        return offline_plan.load_offline(self.store_lines, *self.offline_window)

    @property
    def online(self) -> DataFrame:
        return self.online_load.loaded

    @property
    def offline(self) -> DataFrame:
        return self.offline_load.loaded

    @cached_property
    def customer_replay(self) -> CustomerReplay:
        return replay_customer_history(self.customer_sheets)

    @cached_property
    def product_replay(self) -> ProductReplay:
        return replay_product_history(self.product_sheets)

    @property
    def customer_history(self) -> DataFrame:
        return self.customer_replay.history

    @property
    def product_history(self) -> DataFrame:
        return self.product_replay.history

    @cached_property
    def customers(self) -> DataFrame:
        return current_customers(self.customer_history)

    @cached_property
    def products(self) -> DataFrame:
        return current_products(self.product_history)

    @cached_property
    def sales(self) -> DataFrame:
        """The fact without names: what reports on ids and amounts read, so no dimension is joined for them."""
        return union_channels(self.online, self.offline)

    @cached_property
    def fact(self) -> DataFrame:
        return build_fact(self.online, self.offline, self.customers, self.products)

    @cached_property
    def mart(self) -> DataFrame:
        return build_mart(self.fact)
