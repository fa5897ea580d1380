"""Continuous staging loads: delivered files arrive in a landing folder and apply in arrival order.

A Structured Streaming file source reads the landing folder in arrival order.  A file that
arrives alone is a micro-batch of its own; of a backlog, each takes files up to a bounded
size, so its cost follows the data and not the number of files.  Each micro-batch runs the same whole-file
validation as the batch loaders with an unbounded window, skips ids already
stored, and commits through the warehouse log together with the ledger rows of its
files, rejected ones with their first violation.  The streaming checkpoint records which landing files were
read; the warehouse log records which deliveries were committed, so a
micro-batch replayed after a crash finds its files already applied and writes
nothing twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.plans import offline as offline_plan
from kedai.plans import online as online_plan
from kedai.operators.validation import ledger_rows
from kedai.plans.refresh import unsettled
from kedai.sources.warehouse import Warehouse

WEB_ORDER_SCHEMA = "file_name string, pos int, received_at timestamp, payload string"
STORE_LINE_SCHEMA = "file_name string, line_no int, received_at timestamp, line string"


# Bytes of waiting landing files per micro-batch.  Inside a batch, files still apply in arrival order.
BYTES_PER_BATCH = 1 << 30
CONTRACTS = {"online_sales": online_plan.ONLINE_SALES, "offline_sales": offline_plan.OFFLINE_SALES}


def landing_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivered-record rows, oldest files first.

    A micro-batch takes ``files_per_batch`` files, by default as many as ``BYTES_PER_BATCH`` holds.
    """
    bound = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    return spark.readStream.schema(schema).options(latestFirst="false", **bound).parquet(landing)


def _apply(wh: Warehouse, table: str, loader, batch: DataFrame, follow: Callable[..., None] | None) -> None:
    batch = unsettled(wh, table, batch)
    if batch.isEmpty():
        return
    load = loader(batch, None, None, stored=wh.read(table))
    rows = load.loaded.withColumn("created_at", F.lit(_dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)))
    with wh.together() if follow else nullcontext():
        added = wh.append(table, rows, CONTRACTS[table], files=ledger_rows(load.verdicts))
        if follow and added is not None:
            follow(wh, added, load.verdicts)


def run_file_stream(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str,
                    channel: str = "online", files_per_batch: int | None = None,
                    follow: Callable[..., None] | None = None) -> DataFrame:
    """Process every file now in the landing folder, then return the staging table.

    ``channel`` is 'online' (web order JSON records) or 'offline' (store CSV lines).
    Started again with the same checkpoint, it continues where it stopped.  ``follow`` takes the
    warehouse, the newly stored rows and their files after each micro-batch; the tables it
    publishes change together with the staging table.
    """
    wh = Warehouse(spark, warehouse_root)
    if channel == "online":
        table, schema, loader = "online_sales", WEB_ORDER_SCHEMA, online_plan.load_online
    else:
        table, schema, loader = "offline_sales", STORE_LINE_SCHEMA, offline_plan.load_offline
    query = (landing_stream(spark, landing, schema, files_per_batch).writeStream
             .foreachBatch(lambda batch, _batch_id: _apply(wh, table, loader, batch, follow))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    stored = wh.read(table)
    columns = (online_plan.ONLINE_SALES if channel == "online" else offline_plan.OFFLINE_SALES).columns
    if stored is None:
        return spark.createDataFrame([], (online_plan.ONLINE_SALES if channel == "online"
                                          else offline_plan.OFFLINE_SALES).schema)
    return stored.select(*columns)
