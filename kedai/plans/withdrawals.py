"""Wrongly delivered sales files taken back out of staging, as if they had never arrived."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.contracts import MONEY
from kedai.plans.fact import OFFLINE, ONLINE
from kedai.plans.refresh import STAGING, Bounds, present
from kedai.session import materialize
from kedai.sources.feeds import read_feed
from kedai.sources.warehouse import Warehouse

CHANNELS = {"online_sales": ONLINE, "offline_sales": OFFLINE}
CHANGES = ("channel string, sale_id string, old_file string, new_file string, old_price decimal(18,2), "
           "new_price decimal(18,2)")


def withdraw_files(wh: Warehouse, feeds_root: str, files: DataFrame, now: _dt.datetime,
                   bounds: dict[str, Bounds]) -> DataFrame:
    """Withdraw ``files`` (table_name, file_name) from both staging tables, all in one commit.

    A sale stored from a withdrawn file is taken from the first other accepted file that
    sends its id within ``bounds``, or is gone.  Returns these sales with their old and new
    file and price.  Withdrawn files are recorded, so no later load reads them; the fact and
    the mart follow with the next refresh.
    """
    files = materialize(files.select("table_name", "file_name").distinct(), "files-to-withdraw")
    known = wh.read("withdrawn_files")
    listed = files.withColumn("withdrawn_at", F.lit(now))
    changes = [wh.spark.createDataFrame([], CHANGES)]
    with wh.together():
        wh.publish("withdrawn_files", listed if known is None else known.unionByName(listed))
        for table, (feed, loader, contract, _) in STAGING.items():
            staged, gone = wh.read(table), files.where(F.col("table_name") == table).select("file_name")
            if staged is None:
                continue
            from_gone = gone.withColumnRenamed("file_name", "source_file")
            key = contract.key[0]
            taken = materialize(staged.join(from_gone, "source_file", "left_semi").select(staged.columns), "withdrawn-sales")
            if taken.isEmpty():
                continue
            # Only files that a load has checked can stand in; others bring their sales when they are loaded.
            others = present(wh, table, wh.files(table).where("accepted")).join(gone, "file_name", "left_anti")
            deliveries = read_feed(wh.spark, feeds_root, feed).join(others, "file_name", "left_semi")
            instead = loader(deliveries, *bounds[table]).loaded.join(taken, key, "left_semi")
            instead = materialize(instead.withColumn("created_at", F.lit(now.replace(microsecond=0))), "standing-in-sales")
            wh.publish(table, staged.join(from_gone, "source_file", "left_anti").unionByName(instead), contract)
            new = instead.select(key, F.col("source_file").alias("new_file"), F.col("price").cast(MONEY).alias("new_price"))
            changes.append(taken.join(new, key, "left").select(
                F.lit(CHANNELS[table]).alias("channel"), F.col(key).alias("sale_id"), F.col("source_file").alias("old_file"),
                "new_file", F.col("price").cast(MONEY).alias("old_price"), "new_price"))
    return reduce(DataFrame.unionByName, changes)
