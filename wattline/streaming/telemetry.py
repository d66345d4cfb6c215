"""Streaming jobs over arriving sensor readings.

All sinks are written per micro-batch into ``batch_id=<n>`` folders that a rerun
of the same batch overwrites, or appended with a key check, so a restart from the
checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.readings import is_valid_reading, month_key
from wattline.functions.tariff import enum_position
from wattline.operators import rules
from wattline.operators import telemetry as tel
from wattline.plans.numbering import number_rows
from wattline.plans.sequence import time_bucket
from wattline.sources import stores
from wattline.sources.schemas import EVENT_COLUMNS, EVENT_TYPES, SCHEMAS


# Every ``start_`` function takes ``trigger``, the options of Spark's ``trigger``: for example
# {"processingTime": "1 minute"} to keep running. By default a query works off what has arrived and stops.
AVAILABLE_NOW = {"availableNow": True}


def read_inbox(spark: SparkSession, inbox: str, table: str = "telemetry") -> DataFrame:
    """A file stream of one table's rows; a micro-batch takes all files that have arrived."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(inbox)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def not_set_before(assets: DataFrame, status_root: str, batch_id: int) -> DataFrame:
    """``assets`` without those whose status a batch before ``batch_id`` has changed already."""
    changes = T.StructType([T.StructField("asset_id", T.LongType()), T.StructField("batch_id", T.LongType())])
    earlier = stores.read_if_exists(assets.sparkSession, status_root, changes)
    return assets if earlier is None else assets.join(earlier.where(F.col("batch_id") < batch_id), "asset_id", "left_anti")


def _start(df: DataFrame, sink, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.queryName(name).foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# ---- ingest ----------------------------------------------------------------

def start_ingest(spark: SparkSession, inbox: str, store_dir: str, quarantine_dir: str,
                 checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Validate arriving readings; append valid ones to the month-partitioned store
    and quarantine the rest with reasons. Lateness never drops a reading: its month
    comes from its own timestamp.

    Both outputs use Spark's file sink, whose commit log makes every micro-batch
    land exactly once across failures and restarts.
    """
    src = read_inbox(spark, inbox)
    valid = src.where(is_valid_reading()).withColumn("ym", month_key(F.col("ts")))
    bad = tel.refused_readings(src)
    store_q = (valid.writeStream.queryName("telemetry_store").format("parquet").partitionBy("ym")
               .option("checkpointLocation", f"{checkpoint}/store").trigger(**(trigger or AVAILABLE_NOW)).start(store_dir))
    quarantine_q = (bad.writeStream.queryName("telemetry_quarantine").format("parquet")
                    .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**(trigger or AVAILABLE_NOW))
                    .start(quarantine_dir))
    return [store_q, quarantine_q]


# ---- reading rules and dispatch ----------------------------------------------

def start_rule_alerts(spark: SparkSession, inbox: str, assets: DataFrame, nodes: DataFrame, storage: DataFrame,
                      first_event_id: int, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise reading-rule events from arriving readings (joined to the asset and
    node snapshots), give them event ids above everything logged before, and
    set up to three batteries per node with a load-balance event DISCHARGING.

    Each batch records the largest id it reached in a one-row table, which the next
    batch reads, so finding the next free id never rescans the event log. A battery
    is listed once, by the batch that set it.
    """
    events_root, status_root = f"{out_dir}/events", f"{out_dir}/battery_status"
    ids_root = f"{out_dir}/last_event_id"
    candidates = rules.dispatch_candidates(assets, storage)

    def sink(batch: DataFrame, batch_id: int) -> None:
        ev = rules.telemetry_rule_events(batch, assets, nodes)
        prev = stores.read_if_exists(spark, batch_folder(ids_root, batch_id - 1), None)
        top = first_event_id if prev is None else int(prev.first()["event_id"])
        numbered = number_rows(ev, [F.col("event_ts"), F.col("source_id"), enum_position(F.col("event_type"), EVENT_TYPES)],
                               top, "event_id")
        logged = stores.write_table(numbered, batch_folder(events_root, batch_id))
        reached = top + logged.count()
        spark.range(1).select(F.lit(reached).cast("long").alias("event_id")).write.mode("overwrite").parquet(
            batch_folder(ids_root, batch_id))
        hit = logged.where(F.col("event_type") == "LOAD_BALANCE").select("node_id").distinct()
        chosen = rules.lowest_ids_per_node(candidates, hit, rules.DISPATCH_PER_NODE)
        changed = not_set_before(chosen, status_root, batch_id)
        changed.select("node_id", "asset_id", "old_status", F.lit("DISCHARGING").alias("new_status")).write.mode(
            "overwrite").parquet(batch_folder(status_root, batch_id))

    return _start(read_inbox(spark, inbox), sink, checkpoint, "telemetry_rule_alerts", trigger)


def logged_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/events").select(*EVENT_COLUMNS, "event_id")


# ---- alerts that later readings can revise ------------------------------------

# Rows each kind of alert is computed over (beyond being a valid reading); the
# context before a batch's readings is taken from these rows only.
_USED_ROWS = {"efficiency": "active_power_kw", "thermal": "temperature_c"}


def _recompute(kind: str, readings: DataFrame, assets: DataFrame, generation: DataFrame) -> DataFrame:
    if kind == "efficiency":
        e = tel.efficiency_decay(readings, assets, generation)
        return e.select("reading_id", "asset_id", "ts", "efficiency_pct",
                        (F.col("efficiency_flag") == "ANOMALY").alias("alert"), F.lit(None).cast("string").alias("flag"))
    t = tel.thermal_anomalies(readings)
    return t.select("reading_id", "asset_id", "ts", F.lit(None).cast("decimal(12,2)").alias("efficiency_pct"),
                    F.col("thermal_flag").isin("THERMAL_SPIKE", "OVER_TEMP").alias("alert"),
                    F.col("thermal_flag").alias("flag"))


def _between(store: DataFrame, start, stop) -> DataFrame:
    """Stored readings with start <= ts < stop (either bound may be None), reading
    only the month partitions the range overlaps."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ym") >= start.year * 100 + start.month) & (F.col("ts") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("ym") <= stop.year * 100 + stop.month) & (F.col("ts") < F.lit(stop))
    return store.where(cond)


def start_revisable_alerts(spark: SparkSession, kind: str, inbox: str, assets: DataFrame, generation: DataFrame,
                           out_dir: str, checkpoint: str, context_rows: int = 9,
                           lookbacks: tuple[str, ...] = ("1 day", "31 days"), trigger: dict | None = None) -> StreamingQuery:
    """Flag readings as they arrive, including late ones.

    A late reading changes the verdicts of the readings after it, so each batch
    recomputes, for every asset it touches, all readings from the asset's earliest
    new timestamp on (with the ``context_rows`` readings before it as context), and
    logs the verdicts under its batch id. The current alert set is the latest
    verdict of every reading (see ``current_alerts``): earlier alerts are revised,
    never repeated.

    History is read in widening steps before the batch's earliest reading (each
    look-back in turn, then everything older), and each step only for the assets
    still short of context rows, so a batch normally reads a day of stored months.
    """
    store, verdicts = f"{out_dir}/readings", f"{out_dir}/verdicts"
    used = _USED_ROWS[kind]
    newest_first = Window.partitionBy("asset_id").orderBy(F.col("ts").desc(), F.col("reading_id").desc())

    def in_slices(df: DataFrame) -> DataFrame:
        """Spread over tasks by asset and hour, so that none sorts all that it has scanned."""
        return df.repartition("asset_id", time_bucket(F.col("ts"), tel.DEFAULT_BUCKET_SECONDS))

    def last_rows(df: DataFrame) -> DataFrame:
        return df.withColumn("_k", F.row_number().over(newest_first)).where(
            F.col("_k") <= context_rows).drop("_k")

    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(is_valid_reading()).withColumn("ym", month_key(F.col("ts")))
        # Each batch writes its readings under its own folder: a rerun of the batch
        # replaces them, so nothing stored has to be read to stay idempotent.
        in_slices(valid).sortWithinPartitions("ym", "asset_id", "ts").write.mode("overwrite").partitionBy("ym").parquet(
            batch_folder(store, batch_id))
        first = valid.groupBy("asset_id").agg(F.min("ts").alias("_t0"))
        t0 = valid.agg(F.min("ts").alias("t0")).first()["t0"]
        if t0 is None:
            return
        stored = spark.read.parquet(store).where(
            F.col(used).isNotNull() & (F.col("batch_id") <= batch_id)).select(*stores.STORE_SCHEMA.fieldNames())
        steps = [spark.range(1).select((F.lit(t0) - F.expr(f"INTERVAL {lb}")).alias("b")).first()["b"]
                 for lb in lookbacks] + [None]
        todo = _between(stored, t0, None).drop("ym").join(first, "asset_id").where(F.col("ts") >= F.col("_t0"))
        ctx = None
        stop, wanting = None, first
        for lower in steps:
            rows = _between(stored, lower, stop if stop is not None else None).drop("ym").join(wanting, "asset_id")
            found = last_rows(in_slices(rows.where(F.col("ts") < F.col("_t0"))))
            ctx = found if ctx is None else last_rows(ctx.unionByName(found))
            counts = ctx.groupBy("asset_id").agg(F.count(F.lit(1)).alias("_n"))
            wanting = first.join(counts, "asset_id", "left").where(
                F.coalesce(F.col("_n"), F.lit(0)) < context_rows).select("asset_id", "_t0")
            if lower is None or wanting.limit(1).count() == 0:
                break
            stop = lower
        rows = todo.unionByName(ctx).drop("_t0")
        v = _recompute(kind, rows, assets, generation).join(first, "asset_id").where(F.col("ts") >= F.col("_t0"))
        v.drop("_t0").write.mode("overwrite").parquet(batch_folder(verdicts, batch_id))

    return _start(read_inbox(spark, inbox), sink, checkpoint, f"{kind}_alerts", trigger)


def current_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest verdict per reading, kept where it is an alert."""
    # Hardly any reading has two verdicts, so combining them where they are scanned would only sort whole file splits.
    v = spark.read.parquet(f"{out_dir}/verdicts").repartition("reading_id")
    latest = v.groupBy("reading_id").agg(F.max_by(F.struct("asset_id", "ts", "efficiency_pct", "alert", "flag"),
                                                  "batch_id").alias("v"))
    return latest.select("reading_id", "v.*").where(F.col("alert"))


# ---- windowed counts ----------------------------------------------------------

# Control record that advances event time: no real asset, nominal voltage and frequency.
HEARTBEAT_ID = -1
NOMINAL_VOLTAGE, NOMINAL_FREQUENCY = "230.000", "50.000"
WINDOW_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                              T.StructField("events", T.LongType())])
EARLY_SCHEMA = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("event_ts", T.TimestampType())])


def watermark_heartbeat(spark: SparkSession, at: str = "9999-01-01 00:00:00") -> DataFrame:
    """A control record that says that all readings up to ``at`` have arrived, so an idle or
    finished source still closes and emits its windows. It is a reading of no asset (id -1)
    at nominal voltage and frequency: it passes the validity filters, which Spark applies
    in the scan, before the watermark, yet raises no rule."""
    values = {
        "reading_id": F.lit(HEARTBEAT_ID), "asset_id": F.lit(HEARTBEAT_ID), "ts": F.to_timestamp(F.lit(at)),
        "voltage": F.lit(NOMINAL_VOLTAGE), "frequency_hz": F.lit(NOMINAL_FREQUENCY),
    }
    return spark.range(1, numPartitions=1).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["telemetry"].fields]
    )


def _per_window(events: DataFrame, window: str) -> DataFrame:
    counts = events.groupBy("node_id", F.window("event_ts", window)).agg(F.count(F.lit(1)).alias("events"))
    return counts.select("node_id", F.col("window.start").alias("window_start"), "events")


def start_node_alert_windows(spark: SparkSession, inbox: str, assets: DataFrame, nodes: DataFrame, out_dir: str,
                             checkpoint: str, window: str = "5 minutes", lateness: str = "1 hour",
                             horizon: str = "2026-02-10 00:00:00", trigger: dict | None = None) -> list[StreamingQuery]:
    """Five-minute counts of reading-rule events per node. The watermark follows
    the largest reading time seen; a window is appended once, when the watermark
    passes its end, and readings older than the lateness allowance are dropped.

    ``horizon`` is the first time that no right clock can show yet. Readings from its window on
    never move the watermark, so a wrong clock closes no window early; their events
    are logged, and ``node_alert_windows`` counts them exactly. The split depends on
    the reading alone, so no window is in both parts.
    """
    edge = spark.range(1).select(
        F.unix_micros(F.window(F.to_timestamp(F.lit(horizon)), window)["start"]).alias("at")).first()["at"]
    ahead = F.col("ts") >= F.timestamp_micros(F.lit(edge))
    readings = read_inbox(spark, inbox)
    current = readings.where(~ahead | (F.col("reading_id") == HEARTBEAT_ID)).withWatermark("ts", lateness)
    # Naming the time column keeps this filter above the watermark, which quiet readings must move too.
    notable = rules.out_of_range() | F.col("ts").isNull()
    closed = _per_window(rules.telemetry_rule_events(current, assets, nodes, notable), window)
    early = rules.telemetry_rule_events(readings.where(ahead), assets, nodes).select("node_id", "event_ts")

    def sink_into(root: str):
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(batch_folder(root, batch_id))

    return [_start(closed, sink_into(f"{out_dir}/windows"), f"{checkpoint}/windows", "node_alert_windows", trigger),
            _start(early, sink_into(f"{out_dir}/ahead"), f"{checkpoint}/ahead", "events_ahead_of_time", trigger)]


def node_alert_windows(spark: SparkSession, out_dir: str, window: str = "5 minutes") -> DataFrame:
    """The windows closed so far, and those of readings clocked ahead of time."""
    closed = stores.read_if_exists(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
    early = stores.read_if_exists(spark, f"{out_dir}/ahead", EARLY_SCHEMA)
    found = ([] if closed is None else [closed.select(*WINDOW_SCHEMA.fieldNames())]) + ([] if early is None else [_per_window(early, window)])
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], WINDOW_SCHEMA))
