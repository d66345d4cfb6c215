"""Ledger posting, wallets, settlement, time-of-use billing and invoices.

``ENERGY_IN`` is a sale by the prosumer and credits the wallet; ``ENERGY_OUT`` is a
purchase and debits it; ``ADJUSTMENT`` and ``FEE`` leave the wallet alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.functions.money import dec, gross, round_to
from wattline.functions.tariff import enum_position, local_time, tou_period, tou_price
from wattline.plans.sequence import range_bucket, running_aggregate, time_bucket
from wattline.plans.shipping import ship_by_value
from wattline.session import shared_root
from wattline.sources.schemas import TARIFF_PERIODS, TXN_STATUSES, TXN_TYPES

ship_by_value("wattline")

# Lowest balance a wallet may reach.
OVERDRAFT_FLOOR = -9999


def unique_transactions(txns: DataFrame) -> DataFrame:
    """One row per txn_id; repeated deliveries of a posting are identical."""
    return txns.dropDuplicates(["txn_id"])


def post_transactions(txns: DataFrame) -> DataFrame:
    """Every posting stamped COMMITTED with its gross amount."""
    t = unique_transactions(txns)
    return t.select("txn_id", F.lit("COMMITTED").alias("txn_status"),
                    gross(F.col("energy_kwh"), F.col("unit_price")).alias("gross_amount"))


def posting_rejections(txns: DataFrame, accounts: DataFrame, assets: DataFrame) -> DataFrame:
    """Unique postings with the reasons they cannot be posted (empty when fine)."""
    t = unique_transactions(txns)
    t = t.join(accounts.select("prosumer_id", F.lit(True).alias("_pk")), "prosumer_id", "left")
    t = t.join(assets.select("asset_id", F.lit(True).alias("_ak")), "asset_id", "left")
    reasons = F.array_compact(F.array(
        F.when(~(F.col("energy_kwh") > 0) | F.col("energy_kwh").isNull(), F.lit("ENERGY_KWH_NOT_POSITIVE")),
        F.when(F.col("_pk").isNull(), F.lit("UNKNOWN_PROSUMER")),
        F.when(F.col("_ak").isNull(), F.lit("UNKNOWN_ASSET")),
    ))
    return t.withColumn("reasons", reasons).drop("_pk", "_ak")


def ledger_rows(posted: DataFrame) -> DataFrame:
    """Accepted postings in ledger layout: COMMITTED with gross_amount."""
    return posted.select(
        "txn_id", "prosumer_id", "asset_id", "txn_type", "energy_kwh", "unit_price",
        gross(F.col("energy_kwh"), F.col("unit_price")).alias("gross_amount"),
        "tariff_period", "txn_ts", F.lit("COMMITTED").alias("txn_status"), "reference_id",
    )


def wallet_balances(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Opening balance plus sales minus purchases, with no overdraft limit.

    Postings are summed per prosumer first (partial aggregation), then joined to
    the accounts, so a very active prosumer is no slower than any other.
    """
    t = unique_transactions(txns).where(F.col("energy_kwh") > 0)
    g = gross(F.col("energy_kwh"), F.col("unit_price"))
    sums = t.groupBy("prosumer_id").agg(
        F.sum(F.when(F.col("txn_type") == "ENERGY_IN", g)).alias("_cr"),
        F.sum(F.when(F.col("txn_type") == "ENERGY_OUT", g)).alias("_db"),
    )
    a = accounts.select("prosumer_id", F.col("wallet_balance").alias("opening_balance"))
    zero = dec(0, 22, 4)
    j = a.join(sums, "prosumer_id", "left")
    cr = F.coalesce(F.col("_cr"), zero).cast("decimal(22,4)")
    db = F.coalesce(F.col("_db"), zero).cast("decimal(22,4)")
    return j.select(
        "prosumer_id", "opening_balance", cr.alias("credits"), db.alias("debits"),
        (F.col("opening_balance") + cr - db).cast("decimal(22,4)").alias("closing_balance"),
    )


# ---- ordered wallet posting with the overdraft floor ----------------------

GUARD_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("prosumer_id", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("gross_amount", T.DecimalType(12, 4)),
    T.StructField("balance_after", T.DecimalType(12, 4)),
])


def _round_units(v: int, scale_down: int) -> int:
    """Round an integer amount to a coarser unit, half away from zero."""
    q, r = divmod(abs(v), scale_down)
    if 2 * r >= scale_down:
        q += 1
    return q if v >= 0 else -q


def fold_wallet(rows: Iterable[tuple], balances: dict[int, int | None]) -> Iterator[tuple]:
    """Post rows (txn_id, prosumer_id, type, kwh_units, price_units, ok) in order.

    Balances are integers of 1e-4; a product of kWh (1e-4) and price (1e-6) is in
    1e-10 units. ``balances`` maps prosumer to balance (None for unknown prosumers)
    and is updated in place.
    """
    floor = OVERDRAFT_FLOOR * 10_000
    for txn_id, pid, ttype, kwh, price, ok in rows:
        bal = balances.get(pid)
        product = kwh * price if kwh is not None and price is not None else None
        g = _round_units(product, 1_000_000) if product is not None else None
        if not ok or bal is None:
            yield txn_id, pid, False, g, bal
            continue
        if ttype in ("ENERGY_IN", "ENERGY_OUT"):
            sign = 1 if ttype == "ENERGY_IN" else -1
            new = _round_units(bal * 1_000_000 + sign * product, 1_000_000)
            if new < floor:
                yield txn_id, pid, False, g, bal
                continue
            balances[pid] = new
            yield txn_id, pid, True, g, new
        else:
            yield txn_id, pid, True, g, bal


LEDGER_COLUMNS = ["asset_id", "txn_type", "energy_kwh", "unit_price", "tariff_period", "txn_ts", "reference_id"]


def guard_input(txns: DataFrame, accounts: DataFrame, assets: DataFrame, dedupe: bool = True) -> DataFrame:
    """Postings with the opening balance and a pre-check flag, ready to fold.

    Amounts become integers: kWh in 1e-4 and prices in 1e-6 units, balances in
    1e-4 units, so the fold is exact.
    """
    t = unique_transactions(txns) if dedupe else txns
    t = t.join(accounts.select("prosumer_id", "wallet_balance"), "prosumer_id", "left")
    t = t.join(assets.select("asset_id", F.lit(True).alias("_ak")), "asset_id", "left")
    ok = (F.col("energy_kwh") > 0) & F.col("unit_price").isNotNull() & F.col("_ak").isNotNull() & F.col("wallet_balance").isNotNull()
    return t.select(
        "txn_id", "prosumer_id",
        (F.col("energy_kwh") * 10_000).cast("long").alias("kwh_u"),
        (F.col("unit_price") * 1_000_000).cast("long").alias("price_u"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        (F.col("wallet_balance") * 10_000).cast("long").alias("open_u"),
        *LEDGER_COLUMNS,
    )


# Postings whose ids share a range of this width form a block of their wallet.
BLOCK_WIDTH = 1_000_000

FOLDED_SCHEMA = "prosumer_id long, _block long, txn_id long, accepted boolean, gross_u long, balance_u long"


def _whole(amount: str) -> Column:
    """Whole balance units (1e-4) in an amount (SQL text) of 1e-10 units, rounded down."""
    return F.expr(f"({amount} - pmod({amount}, 1000000L)) div 1000000L")


def wallet_postings(txns: DataFrame, accounts: DataFrame, assets: DataFrame, block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Unique postings with their wallet, block and what each adds to the balance.

    A product that ends on half a unit is rounded away from zero, so its step depends on the sign of the new balance:
    ``up`` above zero, ``down`` below. Elsewhere the two are equal. ``up_so_far`` and ``down_so_far`` add them within the block.
    """
    p = guard_input(txns, accounts, assets).select(
        F.struct("prosumer_id").alias("_wallet"),  # as a struct, unknown (NULL) wallets are equal too
        F.coalesce(range_bucket(F.col("txn_id"), block_width), F.lit(-(2**63))).alias("_block"),
        "txn_id", "txn_type", "kwh_u", "price_u", "ok", "open_u")
    product = F.col("kwh_u") * F.col("price_u")
    amount = F.when(F.col("txn_type") == "ENERGY_IN", product).when(F.col("txn_type") == "ENERGY_OUT", -product)
    p = p.withColumn("_amount", F.coalesce(F.when(F.col("ok"), amount), F.lit(0).cast("long")))
    p = p.withColumns({"up": _whole("(_amount + 500000L)"), "down": -_whole("(500000L - _amount)")}).drop("_amount")
    in_block = Window.partitionBy("_wallet", "_block").orderBy("txn_id").rowsBetween(Window.unboundedPreceding, 0)
    return p.withColumns({"up_so_far": F.sum("up").over(in_block), "down_so_far": F.sum("down").over(in_block)})


def wallet_blocks(postings: DataFrame) -> DataFrame:
    """One row per wallet and block: how its postings can be added up without posting them one by one.

    Refusals only ever raise a balance, and never leave it below the floor. So the sum of all postings, lifted wherever it
    would have sunk below the floor, is a lower bound of the true balance. A block that stays at or above the floor from that
    bound has no refusal, and its steps are known if the sign of the balance is (``step``: ``up`` or ``down``). For any other block
    ``step`` is NULL. ``moved_u`` is what the wallet gained before the block, exact unless ``after_fold`` says that a NULL ``step`` came earlier.
    """
    floor, zero = F.lit(OVERDRAFT_FLOOR * 10_000), F.lit(0).cast("long")
    b = postings.groupBy("_wallet", "_block").agg(
        F.first("open_u").alias("open_u"), F.sum("up").alias("_up"), F.sum("down").alias("_down"),
        F.least(F.min("down_so_far"), zero).alias("_dip"), F.greatest(F.max("up_so_far"), zero).alias("_peak"))
    earlier = Window.partitionBy("_wallet").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    def before(total: Column) -> Column:
        return F.coalesce(total.over(earlier), zero)

    b = b.withColumns({"_low": F.col("open_u") + before(F.sum("_down")), "_high": F.col("open_u") + before(F.sum("_up"))})
    b = b.withColumn("_lifted", F.greatest(before(F.max(floor - F.col("_low") - F.col("_dip"))), zero))
    lowest = F.col("_low") + F.col("_lifted") + F.col("_dip")
    accepted = (F.col("open_u") >= floor) & (lowest >= floor)
    step = (F.when(F.col("open_u").isNull() | (accepted & ((lowest >= 0) | (F.col("_up") == F.col("_down")))), F.lit("up"))
            .when(accepted & (F.col("_lifted") == 0) & (F.col("_high") + F.col("_peak") < 0), F.lit("down")))
    b = b.withColumn("step", step)
    b = b.withColumn("shift_u", F.when(F.col("step") == "up", F.col("_up")).when(F.col("step") == "down", F.col("_down")).otherwise(zero))
    return b.select("_wallet", "_block", "step", "shift_u", F.col("open_u").alias("_open"), before(F.sum("shift_u")).alias("moved_u"),
                    F.coalesce(F.max(F.col("step").isNull()).over(earlier), F.lit(False)).alias("after_fold"))


def _fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through each wallet's postings and whole blocks in order, one Arrow batch at a time.

    Returns every posting's outcome and, for a whole block (``txn_type`` BLOCK), the balance before it.
    """
    current, balances = None, {}
    for batch in batches:
        out = []
        for pid, block, txn_id, txn_type, kwh, price, ok, start, shift in zip(*(c.to_pylist() for c in batch.columns)):
            if pid != current:
                current, balances = pid, {pid: start}
            if txn_type == "BLOCK":
                out.append((pid, block, None, None, None, balances[pid]))
                balances[pid] += shift
            else:
                _, _, accepted, amount, balance = next(fold_wallet([(txn_id, pid, txn_type, kwh, price, ok)], balances))
                out.append((pid, block, txn_id, accepted, amount, balance))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        columns = list(zip(*out)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["prosumer_id", "_block", "txn_id", "accepted", "gross_u", "balance_u"])


def _money(units: Column) -> Column:
    return (units.cast("decimal(16,0)") * dec("0.0001", 5, 4)).cast("decimal(12,4)")


def wallet_overdraft_guard(txns: DataFrame, accounts: DataFrame, assets: DataFrame,
                           block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Post unique transactions per wallet in txn_id order, rejecting any sale or
    purchase that would take the balance below the floor.

    A rejection changes every later balance, so postings near the floor must be taken one by one. Each wallet is therefore
    cut into blocks of ids. Blocks that cannot reach the floor are added up in parallel, however busy
    the wallet; only the others, with one row for each whole block between them, go through a fold in order. It
    streams through partitions sorted by Spark, so its memory stays bounded.
    """
    shared_root(txns.sparkSession)
    postings = wallet_postings(txns, accounts, assets, block_width)
    blocks = wallet_blocks(postings).checkpoint()  # one row per wallet and block, read three times
    p = postings.join(blocks.drop("_open"), ["_wallet", "_block"])
    start = (F.col("open_u") + F.col("moved_u")).alias("start_u")
    single = p.where(F.col("step").isNull()).select(
        "_wallet.prosumer_id", "_block", "txn_id", "txn_type", "kwh_u", "price_u", "ok", start, "shift_u")
    nothing = F.lit(None).cast("long")
    whole = blocks.where(F.col("step").isNotNull() & F.col("after_fold")).select(
        "_wallet.prosumer_id", "_block", nothing.alias("txn_id"), F.lit("BLOCK").alias("txn_type"), nothing.alias("kwh_u"),
        nothing.alias("price_u"), F.lit(True).alias("ok"), (F.col("_open") + F.col("moved_u")).alias("start_u"), "shift_u")
    folded = single.unionByName(whole).repartition("prosumer_id").sortWithinPartitions(
        "prosumer_id", "_block", "txn_id").mapInArrow(_fold_blocks, FOLDED_SCHEMA)
    one_by_one = folded.where(F.col("accepted").isNotNull()).select(
        "txn_id", "prosumer_id", "accepted", _money(F.col("gross_u")).alias("gross_amount"), _money(F.col("balance_u")).alias("balance_after"))
    starts = folded.where(F.col("accepted").isNull()).select(F.struct("prosumer_id").alias("_wallet"), "_block", "balance_u")
    before = F.when(F.col("after_fold"), F.col("balance_u")).otherwise(start)
    amount = F.expr("round(kwh_u * price_u, -6) div 1000000L")
    so_far = F.when(F.col("step") == "up", F.col("up_so_far")).otherwise(F.col("down_so_far"))
    summed = p.where(F.col("step").isNotNull()).join(starts, ["_wallet", "_block"], "left").select(
        "txn_id", "_wallet.prosumer_id", F.col("ok").alias("accepted"), _money(amount).alias("gross_amount"), _money(before + so_far).alias("balance_after"))
    return summed.unionByName(one_by_one)


def balances_after(opening: DataFrame, posted: DataFrame) -> DataFrame:
    """Every wallet of ``opening`` with its balance after the last of the ``posted`` rows."""
    closing = posted.groupBy("prosumer_id").agg(F.max_by("balance_after", "txn_id").alias("closing"))
    return opening.join(closing.hint("merge"), "prosumer_id", "left").select(
        "prosumer_id", F.coalesce("closing", "wallet_balance").alias("wallet_balance"))


def settled_status(as_of: Column) -> Column:
    """A posting's status after the nightly settlement: that day's PENDING rows become COMMITTED."""
    due = (F.col("txn_status") == "PENDING") & (F.to_date("txn_ts") == F.to_date(as_of))
    return F.when(due, F.lit("COMMITTED")).otherwise(F.col("txn_status"))


def settle_pending(txns: DataFrame, as_of: Column) -> DataFrame:
    """Every posting's status before and after the nightly settlement."""
    t = unique_transactions(txns)
    return t.select("txn_id", F.col("txn_status").alias("old_status"), settled_status(as_of).alias("new_status"))


def settled_rows(txns: DataFrame, as_of: Column) -> DataFrame:
    """The postings the nightly settlement commits, with their new status."""
    t = unique_transactions(txns)
    due = (F.col("txn_status") == "PENDING") & (F.to_date("txn_ts") == F.to_date(as_of))
    return t.where(due).select("txn_id", "prosumer_id", "txn_ts", F.lit("COMMITTED").alias("txn_status"))


def tou_billing(txns: DataFrame, accounts: DataFrame, bucket_seconds: int = 3600, tz: str = "UTC") -> DataFrame:
    """Time-of-use lines: period and price from the hour in ``tz``, cost, and each
    prosumer's running total for the day there (every type adds).

    The running total is computed per (prosumer, hour slice) and completed with
    the totals of the day's earlier slices, so one busy prosumer is split across
    tasks.
    """
    t = unique_transactions(txns.where(F.col("txn_status") == "COMMITTED"))
    t = t.join(accounts.select("prosumer_id", "full_name"), "prosumer_id")
    hour = F.hour(local_time("txn_ts", tz))
    t = t.select(
        "txn_id", "prosumer_id", "full_name", "asset_id", "txn_type", "energy_kwh",
        hour.alias("txn_hour"), tou_period(hour).alias("tou_period"), tou_price(hour).alias("tou_price"),
        "txn_ts", "txn_status", F.to_date(local_time("txn_ts", tz)).alias("_day"),
    ).withColumn("_cost", F.col("energy_kwh") * F.col("tou_price"))
    t = running_aggregate(t, ["prosumer_id", "_day"], ["txn_ts", "txn_id"],
                          time_bucket(F.col("txn_ts"), bucket_seconds), "_cost", "sum", "_run")
    return t.select(
        "txn_id", "prosumer_id", "full_name", "asset_id", "txn_type", "energy_kwh",
        F.col("txn_hour").cast("int"), "tou_period", "tou_price",
        round_to(F.col("_cost"), 4, 16).alias("tou_cost"),
        round_to(F.col("_run"), 4, 22).alias("running_daily_total"),
        "txn_ts", "txn_status",
    )


def only_prosumers(txns: DataFrame, prosumer_ids) -> DataFrame:
    """Rows of the given prosumers: a short list of ids becomes an IN filter pushed
    into the scan; a DataFrame of ids (any size) becomes a semi join."""
    if isinstance(prosumer_ids, DataFrame):
        return txns.join(prosumer_ids.select("prosumer_id").distinct(), "prosumer_id", "left_semi").select(
            *txns.columns)
    return txns.where(F.col("prosumer_id").isin([int(i) for i in prosumer_ids]))


def net_meter_invoice(txns: DataFrame, accounts: DataFrame, from_date: Column, to_date: Column,
                      prosumer_ids=None) -> DataFrame:
    """Invoice lines per prosumer, type and stored tariff period over an inclusive
    date range; credits and debits are listed, not netted.

    The date range is applied as a half-open timestamp range so the scan can skip
    row groups by their statistics. ``prosumer_ids`` (ids or a DataFrame of them)
    restricts the run; None invoices everyone.
    """
    t = txns.where(
        (F.col("txn_ts") >= F.to_timestamp(from_date))
        & (F.col("txn_ts") < F.to_timestamp(F.date_add(to_date, 1)))
        & (F.col("txn_status") == "COMMITTED")
    )
    if prosumer_ids is not None:
        t = only_prosumers(t, prosumer_ids)
    t = unique_transactions(t)
    g = t.groupBy("prosumer_id", "txn_type", "tariff_period").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("energy_kwh").alias("_kwh"),
        F.sum("unit_price").alias("_price"),
        F.count("unit_price").alias("_priced"),
        F.sum(F.col("energy_kwh") * F.col("unit_price")).alias("_sub"),
    )
    a = accounts.select("prosumer_id", "full_name", "tariff_class")
    j = g.join(a, "prosumer_id")
    side = (F.when(F.col("txn_type") == "ENERGY_IN", F.lit("CREDIT"))
            .when(F.col("txn_type") == "ENERGY_OUT", F.lit("DEBIT")).otherwise(F.lit("ADJUSTMENT")))
    return j.select(
        "prosumer_id", "full_name", "tariff_class", "txn_type", "tariff_period", "txn_count",
        round_to(F.col("_kwh"), 3, 20).alias("total_kwh"),
        round_to(F.try_divide(F.col("_price").cast("decimal(28,6)"), F.col("_priced").cast("decimal(10,0)")), 6, 14).alias("avg_unit_price"),
        round_to(F.col("_sub"), 4, 24).alias("subtotal"),
        side.alias("ledger_side"),
    ).orderBy(
        "prosumer_id", enum_position(F.col("txn_type"), TXN_TYPES),
        enum_position(F.col("tariff_period"), TARIFF_PERIODS), "txn_type", "tariff_period",
    )


def monthly_statement(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per prosumer and month: energy sold and bought, their values and the net."""
    t = unique_transactions(txns.where((F.col("txn_status") == "COMMITTED") & (F.col("energy_kwh") > 0)))
    t = t.join(accounts.select("prosumer_id"), "prosumer_id", "left_semi")
    g = gross(F.col("energy_kwh"), F.col("unit_price"))
    is_in, is_out = F.col("txn_type") == "ENERGY_IN", F.col("txn_type") == "ENERGY_OUT"
    s = t.groupBy("prosumer_id", (F.year("txn_ts") * 100 + F.month("txn_ts")).cast("int").alias("month")).agg(
        F.sum(F.when(is_in, F.col("energy_kwh"))).alias("_ks"),
        F.sum(F.when(is_out, F.col("energy_kwh"))).alias("_kb"),
        F.sum(F.when(is_in, g)).alias("_cr"),
        F.sum(F.when(is_out, g)).alias("_db"),
        F.count_if(F.col("txn_type").isin("ADJUSTMENT", "FEE")).alias("other_rows"),
    )
    z4 = dec(0, 20, 4)
    cr = F.coalesce(F.col("_cr"), z4).cast("decimal(22,4)")
    db = F.coalesce(F.col("_db"), z4).cast("decimal(22,4)")
    return s.select(
        "prosumer_id", "month",
        F.coalesce(F.col("_ks"), z4).cast("decimal(20,4)").alias("kwh_sold"),
        F.coalesce(F.col("_kb"), z4).cast("decimal(20,4)").alias("kwh_bought"),
        cr.alias("credits"), db.alias("debits"), (cr - db).cast("decimal(22,4)").alias("net"),
        F.col("other_rows").cast("long"),
    )


def tariff_period_mismatch(txns: DataFrame) -> DataFrame:
    """Committed postings whose stored tariff period differs from their hour's."""
    t = unique_transactions(txns.where(F.col("txn_status") == "COMMITTED"))
    derived = tou_period(F.hour("txn_ts"))
    return t.withColumn("derived_period", derived).where(
        ~F.col("tariff_period").eqNullSafe(F.col("derived_period"))
    ).select("txn_id", F.col("tariff_period").alias("stored_period"), "derived_period", "unit_price", "txn_ts")


def transaction_dedup(txns: DataFrame) -> DataFrame:
    """One row per txn_id with the number of deliveries."""
    cols = [c for c in txns.columns if c != "txn_id"]
    return txns.groupBy("txn_id").agg(
        *[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def prosumer_ledger(txns: DataFrame, prosumer_ids) -> DataFrame:
    """Only the given prosumers' rows, unchanged (a filter for self-service views)."""
    return only_prosumers(txns, prosumer_ids)


__all__ = [
    "OVERDRAFT_FLOOR", "TXN_STATUSES", "balances_after", "fold_wallet", "guard_input", "ledger_rows", "monthly_statement",
    "net_meter_invoice", "post_transactions", "posting_rejections", "prosumer_ledger", "settle_pending",
    "settled_rows", "tariff_period_mismatch", "tou_billing", "transaction_dedup", "unique_transactions",
    "wallet_balances", "wallet_blocks", "wallet_overdraft_guard", "wallet_postings",
]
