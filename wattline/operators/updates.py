"""Merging partial updates into a stored table, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_of(column: str) -> str:
    """Name of the column that holds the number of the update that set ``column`` last."""
    return f"{column}_seq"


def merge_updates(table: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``table`` with each of ``columns`` set by the update with the greatest ``seq`` that carries it.

    An update has ``key``, ``seq`` and any of ``columns``; a column that it does not carry is NULL. The result also
    has ``version_of`` every column. If it is merged with later batches, an update that arrives after a newer one
    changes nothing, so the order and the batches in which updates arrive make no difference. Updates of
    unknown keys are ignored.
    """
    newest = updates.groupBy(F.col(key).alias("_key")).agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("seq", F.col(c).alias("value")))).alias(f"_{c}") for c in columns])
    joined = table.join(newest, F.col(key) == F.col("_key"), "left")
    merged: dict[str, Column] = {}
    for c in columns:
        seq, known = F.col(f"_{c}.seq"), F.col(version_of(c)) if version_of(c) in table.columns else F.lit(None).cast("long")
        newer = seq.isNotNull() & (known.isNull() | (seq > known))
        merged[c] = F.when(newer, F.col(f"_{c}.value")).otherwise(F.col(c)).cast(table.schema[c].dataType)
        merged[version_of(c)] = F.when(newer, seq).otherwise(known)
    return joined.select(
        *[merged.pop(c).alias(c) if c in merged else F.col(c) for c in table.columns], *[m.alias(c) for c, m in merged.items()])


def accepted_charge(soc: Column) -> Column:
    """A charge between 0 and 100 percent; others are no update."""
    return F.when(soc.between(0, 100), soc)


def accepted_load(load: Column) -> Column:
    """A load of 0 or more; others are no update."""
    return F.when(load >= 0, load)


def merge_asset_updates(assets: DataFrame, storage: DataFrame, updates: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Assets and batteries after partial updates of ``asset_status``, ``current_soc`` and ``cycle_count``.

    ``updated_at`` becomes ``as_of`` where the status ends up different.
    """
    updates = updates.withColumn("current_soc", accepted_charge(F.col("current_soc")))
    before = assets.withColumn("_status", F.col("asset_status"))
    merged = merge_updates(before, updates, "asset_id", ["asset_status"])
    changed = ~F.col("asset_status").eqNullSafe(F.col("_status"))
    merged = merged.withColumn("updated_at", F.when(changed, as_of).otherwise(F.col("updated_at"))).drop("_status")
    return merged, merge_updates(storage, updates, "asset_id", ["current_soc", "cycle_count"])


def merge_node_updates(nodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Nodes after partial updates of ``node_status`` and ``current_load_mw``."""
    carried = [c for c in ("node_status", "current_load_mw") if c in updates.columns]
    return merge_updates(nodes, updates.withColumn("current_load_mw", accepted_load(F.col("current_load_mw"))), "node_id", carried)
