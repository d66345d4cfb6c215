"""Wallets added up block by block against a fold in order, on made-up postings."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wattline.operators import billing
from wattline.operators.billing import fold_wallet

ACCOUNTS = "prosumer_id long, wallet_balance decimal(12,4)"
POSTINGS = "txn_id long, prosumer_id long, asset_id long, txn_type string, energy_kwh decimal(10,4), unit_price decimal(8,6)"


def _tables(spark, balances, rows):
    accounts = spark.createDataFrame([(pid, Decimal(b).scaleb(-4)) for pid, b in balances.items()], ACCOUNTS)
    txns = spark.createDataFrame(
        [(i, pid, asset, kind, Decimal(kwh).scaleb(-4), None if price is None else Decimal(price).scaleb(-6))
         for i, pid, asset, kind, kwh, price in rows], POSTINGS).select(
        "*", F.lit("PEAK").alias("tariff_period"), F.current_timestamp().alias("txn_ts"), F.lit(None).cast("string").alias("reference_id"))
    return txns, accounts, spark.createDataFrame([(10,)], "asset_id long")


@pytest.mark.parametrize("seed", range(4))
def test_equal_to_a_fold_in_order(spark, seed):
    """Wallets far above the floor, around zero, at the floor and below it; many products end on half a unit."""
    rng = random.Random(seed)
    balances = {1: 900_000_000, 2: 0, 3: -99_000_000, 4: -99_989_990, 5: -120_000_000, 6: 3, 7: -50_000_000}
    size = {1: 90_000_000, 2: 4, 3: 3_000_000, 4: 5_000, 5: 40_000_000, 6: 30_000_000, 7: 9}
    rows = []
    for i in range(900):
        pid = rng.choice([1, 2, 3, 3, 4, 5, 6, 7, 8, None])
        kwh = rng.choice([rng.randint(-2, size.get(pid, 5)), rng.randint(1, 9)])
        kind = rng.choice(["ENERGY_IN", "ENERGY_OUT", "ENERGY_OUT", "FEE", "ADJUSTMENT"])
        rows.append((i, pid, rng.choice([10] * 12 + [99]), kind, kwh, rng.choice([500_000, 1_500_000, 1_000_000, 333_333, None])))
    left = dict(balances)
    want = {}
    for i, pid, asset, kind, kwh, price in rows:
        ok = kwh > 0 and price is not None and asset == 10
        [(_, _, accepted, amount, balance)] = fold_wallet([(i, pid, kind, kwh, price, ok)], left)
        want[i] = (pid, accepted, amount, balance)
    got = billing.wallet_overdraft_guard(*_tables(spark, balances, rows), block_width=25).collect()
    units = {r["txn_id"]: (r["prosumer_id"], r["accepted"], *(None if v is None else int(v.scaleb(4))
                                                              for v in (r["gross_amount"], r["balance_after"]))) for r in got}
    assert len(got) == len(rows) and units == want


def test_only_blocks_near_the_floor_are_folded(spark):
    """One wallet sinks to the floor in its third block and is paid up in its fourth."""
    prices = {0: ("ENERGY_IN", 5_000), 1: ("ENERGY_OUT", 10_000), 2: ("ENERGY_OUT", 90_000_000), 3: ("ENERGY_IN", 99_000_000), 4: ("ENERGY_OUT", 20_000)}
    rows = [(i, 1, 10, *prices[i // 10], 1_000_000) for i in range(50)]
    blocks = billing.wallet_blocks(billing.wallet_postings(*_tables(spark, {1: 1_000_000}, rows), block_width=10))
    assert [(r["step"], r["after_fold"]) for r in blocks.orderBy("_block").collect()] == [
        ("up", False), ("up", False), (None, False), ("up", True), ("up", True)]
