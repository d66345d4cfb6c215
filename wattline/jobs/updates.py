"""Applying operators' partial updates to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.jobs.common import PERIOD_END, open_tables, ts
from wattline.operators.updates import merge_asset_updates, merge_node_updates
from wattline.session import new_run_dir
from wattline.sources import stores
from wattline.sources.tables import table_path


def operator_updates(spark: SparkSession, tables_dir: str, asset_updates: DataFrame, node_updates: DataFrame,
                     as_of: str = PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Merge partial updates into assets, batteries and nodes and write the new tables to ``<out>/tables``.

    Updates have a ``seq`` and the columns they may change (``operators/updates.py`` lists them). The numbers of the
    updates that set each column are written to ``<out>/versions``. Returns one row per asset and node.
    """
    t = open_tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "operator_updates")
    assets, storage = merge_asset_updates(t.energy_asset, t.storage_asset, asset_updates, ts(as_of))
    merged = {"energy_asset": assets, "storage_asset": storage, "grid_node": merge_node_updates(t.grid_node, node_updates)}
    for name, table in merged.items():
        written = stores.write_table(table, f"{out}/versions/{name}")
        written.select(*t[name].columns).write.mode("overwrite").parquet(table_path(f"{out}/tables", name))
    new = open_tables(spark, f"{out}/tables")
    assets = new.energy_asset.join(new.storage_asset.select("asset_id", "current_soc", "cycle_count"), "asset_id", "left").select(
        F.lit("ASSET").alias("entity"), F.col("asset_id").alias("entity_id"), F.col("asset_status").alias("status"),
        "current_soc", "cycle_count", F.lit(None).cast("decimal(10,3)").alias("current_load_mw"), "updated_at")
    nodes = new.grid_node.select(
        F.lit("NODE").alias("entity"), F.col("node_id").alias("entity_id"), F.col("node_status").alias("status"), "current_load_mw")
    return assets.unionByName(nodes, allowMissingColumns=True)
