"""Alert and control rules: reading-triggered events, battery dispatch for load
balancing, and state-of-charge threshold events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.operators.telemetry import valid_readings
from wattline.plans.sequence import range_bucket, with_neighbours

# Reading rule thresholds: under-voltage below 210 V on a loaded node, over-voltage
# above 245 V, frequency outside 49.5..50.5 Hz (the bounds raise nothing).
UNDER_VOLTAGE = Decimal("210")
OVER_VOLTAGE = Decimal("245")
FREQ_LOW, FREQ_HIGH = Decimal("49.5"), Decimal("50.5")
# Load balancing: batteries above 20 % charge, at most 3 per node.
DISPATCH_MIN_SOC = Decimal("20")
DISPATCH_PER_NODE = 3
# Battery guard thresholds, in percent.
SOC_LOW, SOC_FULL = Decimal("10"), Decimal("95")


def event_frame(
    df: DataFrame,
    source_id: Column,
    event_type: str,
    severity: Column | str,
    event_ts: Column,
    description: Column,
    triggered_by: str,
    node_id: Column | None = None,
    asset_id: Column | None = None,
) -> DataFrame:
    """Project rows into the event shape (``source_id`` in place of an event id)."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return df.select(
        source_id.cast("long").alias("source_id"),
        F.lit(event_type).alias("event_type"),
        (node_id if node_id is not None else F.lit(None)).cast("long").alias("node_id"),
        (asset_id if asset_id is not None else F.lit(None)).cast("long").alias("asset_id"),
        sev.alias("severity"),
        event_ts.cast("timestamp").alias("event_ts"),
        F.lit(None).cast("timestamp").alias("resolved_ts"),
        description.alias("description"),
        F.lit(triggered_by).alias("triggered_by"),
    )


def readings_with_node(telemetry: DataFrame, assets: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Valid readings with their asset's node (NULL for unknown assets) and, when
    ``nodes`` is given, that node's current load.

    Assets are joined to their nodes first (a join of two dimensions), so the
    readings are matched once, on asset_id, and shuffled at most once.
    """
    r = valid_readings(telemetry).select("reading_id", "asset_id", "ts", "voltage", "frequency_hz")
    a = assets.select("asset_id", F.col("grid_node_id").alias("node_id"))
    if nodes is not None:
        a = a.join(nodes.select("node_id", "current_load_mw"), "node_id", "left")
    return r.join(a, "asset_id", "left")


def _undervoltage(rn: DataFrame, nodes: DataFrame) -> DataFrame:
    low = rn.where(F.col("voltage") < UNDER_VOLTAGE)
    loaded = nodes.where(F.col("current_load_mw") > 0).select("node_id", "current_load_mw")
    return low.join(loaded, "node_id")


def undervoltage_events(telemetry: DataFrame, assets: DataFrame, nodes: DataFrame) -> DataFrame:
    """LOAD_BALANCE / WARNING per reading below 210 V on a node carrying load."""
    j = _undervoltage(readings_with_node(telemetry, assets), nodes)
    desc = F.concat(
        F.lit("Low voltage "), F.col("voltage").cast("string"), F.lit(" V on node "),
        F.col("node_id").cast("string"), F.lit(" carrying "), F.col("current_load_mw").cast("string"),
        F.lit(" MW; dispatching batteries"),
    )
    return event_frame(j, F.col("reading_id"), "LOAD_BALANCE", "WARNING", F.col("ts"), desc,
                       "TRIGGER", F.col("node_id"), F.col("asset_id"))


def _overvoltage_from(rn: DataFrame) -> DataFrame:
    j = rn.where(F.col("voltage") > OVER_VOLTAGE)
    desc = F.concat(F.lit("Over-voltage "), F.col("voltage").cast("string"), F.lit(" V at asset "),
                    F.col("asset_id").cast("string"))
    return event_frame(j, F.col("reading_id"), "VOLTAGE_SAG", "CRITICAL", F.col("ts"), desc,
                       "TRIGGER", F.col("node_id"), F.col("asset_id"))


def _frequency_from(rn: DataFrame) -> DataFrame:
    j = rn.where((F.col("frequency_hz") < FREQ_LOW) | (F.col("frequency_hz") > FREQ_HIGH))
    desc = F.concat(F.lit("Frequency deviation "), F.col("frequency_hz").cast("string"), F.lit(" Hz"))
    return event_frame(j, F.col("reading_id"), "FREQ_DEVIATION", "WARNING", F.col("ts"), desc,
                       "TRIGGER", F.col("node_id"), F.col("asset_id"))


def overvoltage_events(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """VOLTAGE_SAG / CRITICAL per reading above 245 V (the log's name for it)."""
    return _overvoltage_from(readings_with_node(telemetry, assets))


def frequency_events(telemetry: DataFrame, assets: DataFrame) -> DataFrame:
    """FREQ_DEVIATION / WARNING per reading outside 49.5..50.5 Hz."""
    return _frequency_from(readings_with_node(telemetry, assets))


def out_of_range() -> Column:
    """Voltage or frequency beyond a rule's threshold: the only readings that can raise an event."""
    v, f = F.col("voltage"), F.col("frequency_hz")
    return (v < UNDER_VOLTAGE) | (v > OVER_VOLTAGE) | (f < FREQ_LOW) | (f > FREQ_HIGH)


def telemetry_rule_events(telemetry: DataFrame, assets: DataFrame, nodes: DataFrame,
                          candidates: Column | None = None) -> DataFrame:
    """All reading-triggered events from one scan of the readings.

    Only readings beyond a threshold leave the scan and are joined to their node; the
    three rules are evaluated per row and the matching ones exploded, so one reading
    may raise two events (voltage and frequency). ``candidates`` replaces that first
    filter; it must keep every reading that ``out_of_range`` keeps.
    """
    rn = readings_with_node(telemetry.where(out_of_range() if candidates is None else candidates), assets, nodes)
    v, f, load = F.col("voltage"), F.col("frequency_hz"), F.col("current_load_mw")
    vs, fs = v.cast("string"), f.cast("string")
    nid = F.col("node_id").cast("string")
    lb = F.when(
        (v < UNDER_VOLTAGE) & (load > 0),
        F.struct(F.lit("LOAD_BALANCE").alias("t"), F.lit("WARNING").alias("s"),
                 F.concat(F.lit("Low voltage "), vs, F.lit(" V on node "), nid, F.lit(" carrying "),
                          load.cast("string"), F.lit(" MW; dispatching batteries")).alias("d")),
    )
    ov = F.when(
        v > OVER_VOLTAGE,
        F.struct(F.lit("VOLTAGE_SAG").alias("t"), F.lit("CRITICAL").alias("s"),
                 F.concat(F.lit("Over-voltage "), vs, F.lit(" V at asset "),
                          F.col("asset_id").cast("string")).alias("d")),
    )
    fq = F.when(
        (f < FREQ_LOW) | (f > FREQ_HIGH),
        F.struct(F.lit("FREQ_DEVIATION").alias("t"), F.lit("WARNING").alias("s"),
                 F.concat(F.lit("Frequency deviation "), fs, F.lit(" Hz")).alias("d")),
    )
    hits = rn.select("reading_id", "node_id", "asset_id", "ts",
                     F.explode(F.array_compact(F.array(lb, ov, fq))).alias("e"))
    return hits.select(
        F.col("reading_id").alias("source_id"),
        F.col("e.t").alias("event_type"),
        F.col("node_id").cast("long").alias("node_id"),
        F.col("asset_id").cast("long").alias("asset_id"),
        F.col("e.s").alias("severity"),
        F.col("ts").alias("event_ts"),
        F.lit(None).cast("timestamp").alias("resolved_ts"),
        F.col("e.d").alias("description"),
        F.lit("TRIGGER").alias("triggered_by"),
    )


def dispatch_candidates(assets: DataFrame, storage: DataFrame) -> DataFrame:
    """Batteries able to discharge for load balancing."""
    st = F.col("asset_status")
    a = assets.where(st.isNotNull() & ~st.isin("FAULT", "MAINTENANCE")).select(
        "asset_id", F.col("grid_node_id").alias("node_id"), F.col("asset_status").alias("old_status")
    )
    s = storage.where(F.col("current_soc") > DISPATCH_MIN_SOC).select("asset_id")
    return a.join(s, "asset_id", "left_semi")


def lowest_ids_per_node(candidates: DataFrame, affected_nodes: DataFrame, per_node: int) -> DataFrame:
    """The ``per_node`` lowest asset ids of each affected node (a per-group top-k,
    limited before the shuffle)."""
    c = candidates.join(affected_nodes, "node_id", "left_semi")
    w = Window.partitionBy("node_id").orderBy("asset_id")
    return c.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= per_node).drop("_rk")


def load_balance_dispatch(
    telemetry: DataFrame, assets: DataFrame, nodes: DataFrame, storage: DataFrame,
    per_node: int = DISPATCH_PER_NODE,
) -> DataFrame:
    """For every node with a load-balance event, its three lowest-id eligible
    batteries become DISCHARGING (already discharging ones keep their slot)."""
    affected = undervoltage_events(telemetry, assets, nodes).select("node_id").distinct()
    chosen = lowest_ids_per_node(dispatch_candidates(assets, storage), affected, per_node)
    return chosen.select("node_id", "asset_id", "old_status", F.lit("DISCHARGING").alias("new_status"))


# ---- state-of-charge guard -------------------------------------------------

def soc_transitions(soc_changes: DataFrame, storage: DataFrame, bucket_seq: int = 100_000) -> DataFrame:
    """Accepted charge changes of known batteries with the charge they replace.

    Changes apply per battery in ``seq`` order; values outside 0..100 are rejected.
    ``old_soc`` is the previous accepted value, or the snapshot's charge for the
    first. The per-battery ordering is partitioned by (asset, seq range), so a
    battery with a long feed is spread over many tasks.
    """
    ok = soc_changes.where(F.col("new_soc").between(0, 100)).join(
        storage.select("asset_id", F.col("current_soc").alias("_snap")), "asset_id"
    )
    t = with_neighbours(ok, ["asset_id"], ["seq"], range_bucket(F.col("seq"), bucket_seq),
                        ["new_soc"], before=1)
    return t.select(
        "seq", "asset_id", "ts", "new_soc",
        F.coalesce(F.get(F.col("prior_rows"), 0)["new_soc"], F.col("_snap")).alias("old_soc"),
    )


def _soc_events(tr: DataFrame, event_type: str, severity: str, cond: Column, word: str) -> DataFrame:
    e = tr.where(cond)
    return e.select(
        F.col("seq").alias("source_id"),
        F.lit(event_type).alias("event_type"),
        "asset_id",
        F.lit(None).cast("long").alias("node_id"),
        F.lit(severity).alias("severity"),
        F.col("old_soc").cast("decimal(5,2)").alias("old_soc"),
        "new_soc",
        F.col("ts").alias("event_ts"),
    ).withColumn(
        "description",
        F.concat(F.lit(f"Battery {word}: state of charge "), F.col("new_soc").cast("string"), F.lit("%")),
    )


def battery_low_events(soc_changes: DataFrame, storage: DataFrame) -> DataFrame:
    """BATTERY_LOW / CRITICAL when the charge falls to 10 % or below."""
    tr = soc_transitions(soc_changes, storage)
    cond = (F.col("new_soc") <= SOC_LOW) & (F.col("old_soc") > SOC_LOW)
    return _soc_events(tr, "BATTERY_LOW", "CRITICAL", cond, "low")


def battery_full_events(soc_changes: DataFrame, storage: DataFrame) -> DataFrame:
    """BATTERY_FULL / INFO when the charge rises to 95 % or above."""
    tr = soc_transitions(soc_changes, storage)
    cond = (F.col("new_soc") >= SOC_FULL) & (F.col("old_soc") < SOC_FULL)
    return _soc_events(tr, "BATTERY_FULL", "INFO", cond, "full")


def battery_force_idle(low_events: DataFrame, assets: DataFrame) -> DataFrame:
    """Every battery with a low-charge event becomes IDLE, whatever its status."""
    n = low_events.groupBy("asset_id").agg(F.count(F.lit(1)).alias("low_events"))
    a = assets.select("asset_id", F.col("asset_status").alias("old_status"))
    return a.join(n, "asset_id").select("asset_id", "old_status", F.lit("IDLE").alias("new_status"), "low_events")


def soc_final_state(soc_changes: DataFrame, storage: DataFrame, assets: DataFrame) -> DataFrame:
    """Each battery's charge, event counts and status after the whole feed."""
    tr = soc_transitions(soc_changes, storage)
    low = (F.col("new_soc") <= SOC_LOW) & (F.col("old_soc") > SOC_LOW)
    full = (F.col("new_soc") >= SOC_FULL) & (F.col("old_soc") < SOC_FULL)
    acc = tr.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(low).alias("low_events"),
        F.count_if(full).alias("full_events"),
        F.max_by("new_soc", "seq").alias("_last"),
    )
    rej = (
        soc_changes.where(~F.col("new_soc").between(0, 100))
        .groupBy("asset_id").agg(F.count(F.lit(1)).alias("rejected"))
    )
    s = storage.select("asset_id", "current_soc")
    out = s.join(acc, "asset_id", "left").join(rej, "asset_id", "left").join(
        assets.select("asset_id", "asset_status", F.lit(True).alias("_known")), "asset_id", "left"
    )
    low_n = F.coalesce(F.col("low_events"), F.lit(0))
    return out.select(
        "asset_id",
        F.coalesce(F.col("_last"), F.col("current_soc")).alias("final_soc"),
        F.coalesce(F.col("accepted"), F.lit(0)).cast("long").alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        low_n.cast("long").alias("low_events"),
        F.coalesce(F.col("full_events"), F.lit(0)).cast("long").alias("full_events"),
        F.when((low_n > 0) & F.col("_known").isNotNull(), F.lit("IDLE")).otherwise(F.col("asset_status")).alias("final_status"),
    )
