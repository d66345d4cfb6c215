"""Open-ended jobs on small tables built here: held-out accuracy of the fault
model on a planted signal, forecast error on a known daily pattern, and the
row-by-row replay seeing earlier effects."""

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wattline.jobs.models import fault_risk_model
from wattline.operators import models, trigger_replay
from wattline.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 26, tzinfo=dt.timezone.utc)


def _assets(spark, rows):
    full = [(a, t, "maker", None, dt.date(2020, 1, 1), 0.0, 0.0, node, status, None, None) for a, t, node, status in rows]
    return spark.createDataFrame(full, SCHEMAS["energy_asset"])


def _readings(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["telemetry"])


def _held_out_auc(scored):
    held = scored.where((F.col("split") == "holdout") & F.col("found_fault").isNotNull()).withColumn(
        "label", F.col("found_fault").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="fault_risk", labelCol="label").evaluate(held)


def test_fault_model_finds_planted_signal(spark):
    # Made-up fleet for the test: faulty assets run hot and sag in voltage.
    rnd = random.Random(3)
    n = 240
    fault = {a: rnd.random() < 0.3 for a in range(1, n + 1)}
    assets = _assets(spark, [(a, "SOLAR", 1, "ACTIVE") for a in [*fault, n + 1]])  # the last one has no readings
    gen = spark.createDataFrame([(a, Decimal("100.000"), Decimal("20.00"), 1, None) for a in fault],
                                SCHEMAS["generation_asset"])
    sto = spark.createDataFrame([], SCHEMAS["storage_asset"])
    inspections = spark.createDataFrame([(a, T0, None if a == 5 else f) for a, f in fault.items()],
                                        SCHEMAS["asset_inspection"])
    rows, rid = [], 0
    for a, hot in fault.items():
        for k in range(30):
            rid += 1
            temp = rnd.gauss(70 if hot else 45, 6)
            volt = rnd.gauss(205 if hot else 230, 5)
            rows.append((rid, a, T0 + dt.timedelta(minutes=k), Decimal(f"{min(max(volt, 191), 249):.3f}"),
                         Decimal("50.000"), Decimal(f"{temp:.2f}"), Decimal(f"{rnd.uniform(10, 90):.3f}"),
                         None, None))
    rows.append((rid + 1, 1, None, None, None, None, None, None, None))  # an invalid reading
    scored = models.fault_risk(models.asset_features(_readings(spark, rows), assets, gen, sto), inspections).persist()
    assert scored.count() == n + 1
    assert scored.where(F.col("fault_risk").between(0, 1)).count() == n + 1
    assert _held_out_auc(scored) > 0.9


def test_fault_model_on_inspected_assets(spark, root):
    scored = fault_risk_model(spark, f"{root}/sf0.1").persist()
    assert scored.where(F.col("fault_risk").between(0, 1)).count() == scored.count()
    assert _held_out_auc(scored) > 0.85


def test_forecast_tracks_daily_pattern(spark):
    # Made-up generator history for the test: output follows the hour of day.
    rnd = random.Random(5)
    assets = _assets(spark, [(1, "SOLAR", 1, "ACTIVE"), (2, "WIND", 1, "ACTIVE")])
    gen = spark.createDataFrame([(1, Decimal("200.000"), Decimal("20.00"), 1, None),
                                 (2, Decimal("1000.000"), Decimal("20.00"), 1, None)], SCHEMAS["generation_asset"])

    def solar(h):
        return max(0.0, math.sin(math.pi * (h - 6) / 12)) * 200

    rows, rid = [], 0
    for day in range(14):
        for h in range(24):
            for a, f in [(1, solar), (2, lambda h: 400.0)]:
                rid += 1
                p = max(0.0, f(h) * rnd.uniform(0.9, 1.1))
                rows.append((rid, a, T0 + dt.timedelta(days=day, hours=h, minutes=10), Decimal("230.000"),
                             Decimal("50.000"), Decimal("30.00"), Decimal(f"{p:.3f}"), None, None))
    tel = _readings(spark, rows)
    day = T0 + dt.timedelta(days=14)
    fc = models.hourly_output_forecast(tel, gen, assets, F.to_date(F.lit(day.strftime("%Y-%m-%d"))))
    got = {(r["asset_id"], r["forecast_hour"].hour): r["forecast_kw"] for r in fc.collect()}
    assert len(got) == 48
    err = sum(abs(got[(1, h)] - solar(h)) for h in range(24)) / 24
    flat = sum(abs(sum(solar(k) for k in range(24)) / 24 - solar(h)) for h in range(24)) / 24
    assert err < 0.1 * flat
    assert all(abs(got[(2, h)] - 400) < 40 for h in range(24)), [got[(2, h)] for h in range(24)]


def test_replay_sees_earlier_charge_changes(spark):
    # Made-up node for the test: battery 1 is drained just before the low-voltage
    # reading, so the dispatch passes it over; a batch snapshot would pick it.
    nodes = spark.createDataFrame([(1, "n", None, 0.0, 0.0, None, Decimal("10.000"), Decimal("5.000"), "NORMAL")],
                                  SCHEMAS["grid_node"])
    assets = _assets(spark, [(1, "BATTERY", 1, "ACTIVE"), (2, "BATTERY", 1, "ACTIVE"), (3, "BATTERY", 1, "FAULT"),
                             (4, "BATTERY", 1, "IDLE"), (5, "BATTERY", 1, "ACTIVE"), (6, "SOLAR", 1, "ACTIVE")])
    sto = spark.createDataFrame([(a, Decimal("100.000"), Decimal("80.00"), 0, "LFP", None, None) for a in range(1, 6)],
                                SCHEMAS["storage_asset"])
    soc = spark.createDataFrame([(1, 1, T0 + dt.timedelta(seconds=1), Decimal("5.00")),
                                 (2, 2, T0 + dt.timedelta(seconds=9), Decimal("4.00"))], SCHEMAS["soc_change"])
    tel = _readings(spark, [
        (10, 6, T0 + dt.timedelta(seconds=5), Decimal("200.000"), Decimal("50.000"), None, None, None, None),
        (11, 6, T0 + dt.timedelta(seconds=20), Decimal("200.000"), Decimal("50.000"), None, None, None, None),
    ])
    out = trigger_replay.trigger_replay(tel, soc, assets, sto, nodes)
    lb = {r["source_id"]: list(r["dispatched_assets"]) for r in out.where("event_type = 'LOAD_BALANCE'").collect()}
    assert lb == {10: [2, 4, 5], 11: [4, 5]}
    low = sorted(r["source_id"] for r in out.where("event_type = 'BATTERY_LOW'").collect())
    assert low == [1, 2]
