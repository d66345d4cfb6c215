"""Keyed, stateful streaming jobs: the battery charge guard and the wallet ledger.

Something small is kept for each key between micro-batches: a battery's last accepted charge in
the checkpointed state store, a prosumer's balance in a table that every batch writes.
Both read a feed that ``streaming/ordering.py`` has put in order, with
each row once; within a micro-batch a key's rows are applied in that order.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wattline.operators.billing import LEDGER_COLUMNS, balances_after, unique_transactions, wallet_overdraft_guard
from wattline.operators.rules import SOC_FULL, SOC_LOW
from wattline.plans.shipping import ship_by_value
from wattline.sources import stores
from wattline.streaming.telemetry import AVAILABLE_NOW, batch_folder, not_set_before, read_inbox

ship_by_value("wattline")

SOC_EVENT_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("old_soc", T.DecimalType(5, 2)),
    T.StructField("new_soc", T.DecimalType(5, 2)),
    T.StructField("severity", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
])
SOC_STATE = "last_soc string"


def guard_battery(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one battery's charge changes in seq order, emitting low and full events."""
    (asset_id,) = key
    rows = pd.concat(list(batches)).sort_values("seq")
    last = Decimal(state.get[0]) if state.exists else None
    low, full = SOC_LOW, SOC_FULL
    out = []
    for r in rows.itertuples(index=False):
        new = r.new_soc
        if new is None or pd.isna(new) or not (Decimal(0) <= new <= Decimal(100)):
            continue
        old = last if last is not None else r.snap
        known = old is not None and not pd.isna(old)  # without a charge to compare with there is no event
        if known and new <= low and old > low:
            out.append((r.seq, "BATTERY_LOW", asset_id, old, new, "CRITICAL", r.ts))
        if known and new >= full and old < full:
            out.append((r.seq, "BATTERY_FULL", asset_id, old, new, "INFO", r.ts))
        last = new
    if last is not None:
        state.update((str(last),))
    if out:
        yield pd.DataFrame(out, columns=SOC_EVENT_SCHEMA.fieldNames())


def start_soc_guard(spark: SparkSession, inbox: str, storage: DataFrame, assets: DataFrame, out_dir: str,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise BATTERY_LOW and BATTERY_FULL events from an ordered feed of charge changes of
    known batteries, and set every battery to IDLE the first time that it goes low."""
    src = read_inbox(spark, inbox, "soc_change").join(
        storage.select("asset_id", F.col("current_soc").alias("snap")), "asset_id"
    )
    events = src.groupBy("asset_id").applyInPandasWithState(
        guard_battery, SOC_EVENT_SCHEMA, SOC_STATE, "append", GroupStateTimeout.NoTimeout
    )
    ev_root, st_root = f"{out_dir}/events", f"{out_dir}/battery_status"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(ev_root, batch_id))
        low = spark.read.parquet(batch_folder(ev_root, batch_id)).where(F.col("event_type") == "BATTERY_LOW")
        known = low.select("asset_id").distinct().join(assets.select("asset_id"), "asset_id")
        not_set_before(known, st_root, batch_id).withColumn("new_status", F.lit("IDLE")).write.mode("overwrite").parquet(batch_folder(st_root, batch_id))

    return (events.writeStream.queryName("soc_guard").outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


# ---- wallet ledger -------------------------------------------------------------

def start_wallet_ledger(spark: SparkSession, inbox: str, accounts: DataFrame, assets: DataFrame, out_dir: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Post the transactions of an ordered feed to wallets with the overdraft
    floor; write each batch's posting results and its posted ledger rows
    (COMMITTED, with gross amount).

    Each batch is posted as in a batch run, from the balances that the batch before wrote, so
    neither many wallets nor a busy one slow it down. An account that is new since then starts from its own balance.
    """
    res_root, led_root, bal_root = f"{out_dir}/postings", f"{out_dir}/ledger", f"{out_dir}/balances"

    def sink(batch: DataFrame, batch_id: int) -> None:
        opening = accounts.select("prosumer_id", "wallet_balance")
        before = stores.read_if_exists(spark, batch_folder(bal_root, batch_id - 1), opening.schema)
        if before is not None:
            opening = opening.join(before.withColumnRenamed("wallet_balance", "_left"), "prosumer_id", "left").select(
                "prosumer_id", F.coalesce("_left", "wallet_balance").alias("wallet_balance"))
        results = wallet_overdraft_guard(batch, opening, assets).join(
            unique_transactions(batch).select("txn_id", *LEDGER_COLUMNS), "txn_id")
        done = stores.write_table(results, batch_folder(res_root, batch_id))
        done.where(F.col("accepted")).select(
            "txn_id", "prosumer_id", "asset_id", "txn_type", "energy_kwh", "unit_price", "gross_amount",
            "tariff_period", "txn_ts", F.lit("COMMITTED").alias("txn_status"), "reference_id",
        ).write.mode("overwrite").parquet(batch_folder(led_root, batch_id))
        stores.write_table(balances_after(opening, done), batch_folder(bal_root, batch_id))

    return (read_inbox(spark, inbox, "energy_transaction").writeStream.queryName("wallet_ledger").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start())


def final_wallets(spark: SparkSession, out_dir: str, accounts: DataFrame) -> DataFrame:
    """Each account's balance after every posting so far."""
    p = spark.read.parquet(f"{out_dir}/postings").where(F.col("balance_after").isNotNull())
    last = p.groupBy("prosumer_id").agg(F.max_by("balance_after", F.struct("batch_id", "txn_id")).alias("_b"))
    return accounts.select("prosumer_id", "wallet_balance").join(last, "prosumer_id", "left").select(
        "prosumer_id", F.coalesce(F.col("_b"), F.col("wallet_balance")).alias("wallet_balance")
    )
