"""The ledger's billing days, run one after another in local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.money import gross, round_to
from wattline.functions.tariff import local_day_start, local_time, tou_price
from wattline.jobs.common import date, open_tables
from wattline.operators import billing
from wattline.session import new_run_dir
from wattline.sources import stores


def _post_day(txns: DataFrame, accounts: DataFrame, assets: DataFrame) -> DataFrame:
    """One day's postings with the outcome of each: accepted or the reasons against it, and the balance after it.

    All tables are joined by a shuffle: a broadcast passes the driver, and each day would send the accounts and assets there again.
    """
    accounts, assets = accounts.hint("merge"), assets.hint("merge")
    checked = billing.posting_rejections(txns, accounts, assets)
    posted = billing.wallet_overdraft_guard(txns, accounts, assets).select("txn_id", "accepted", "balance_after")
    reasons = F.when(F.col("accepted"), F.array().cast("array<string>")).when(
        F.size("reasons") > 0, F.col("reasons")).when(F.col("unit_price").isNull(), F.array(F.lit("UNIT_PRICE_NULL"))).otherwise(
        F.array(F.lit("OVERDRAFT")))
    return checked.join(posted.hint("merge"), "txn_id").withColumns({
        "reasons": reasons, "gross_amount": gross(F.col("energy_kwh"), F.col("unit_price")),
        "txn_status": F.when(F.col("accepted"), "COMMITTED").otherwise(F.col("txn_status"))})


def daily_billing_run(spark: SparkSession, tables_dir: str, tz: str = "Europe/Berlin", until: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Post the ledger day by day, each day starting from the wallets that the day before left.

    A day is a date in ``tz``; where clocks change it has 23 or 25 hours. Its postings, accepted or rejected with
    reasons, go to ``<out>/postings``, and the balances after it to ``<out>/wallets``. Days up to ``until`` (default: all)
    are run. A day whose balances are written is never run again, so a later run with the same ``out_dir`` goes on from there.
    Returns one row per day and account with postings.
    """
    t = open_tables(spark, tables_dir)
    out = out_dir or new_run_dir(spark, "daily_billing_run")
    days = [r["day"] for r in t.energy_transaction.select(F.to_date(local_time("txn_ts", tz)).alias("day")).where(
        "day is not null").distinct().orderBy("day").collect()]
    days = [day for day in days if until is None or str(day) <= until]
    if not days:
        return spark.createDataFrame([], "day date, prosumer_id long")
    first = wallets = t.prosumer_account.select("prosumer_id", "wallet_balance")
    for day in days:
        balances = f"{out}/wallets/day={day}"
        opening = wallets
        wallets = stores.read_if_exists(spark, balances, opening.schema)
        if wallets is None:
            start, end = (local_day_start(date(str(day)) + F.lit(n), tz) for n in (0, 1))
            own = t.energy_transaction.where((F.col("txn_ts") >= start) & (F.col("txn_ts") < end))
            posted = stores.write_table(_post_day(own, opening, t.energy_asset), f"{out}/postings/day={day}")
            wallets = stores.write_table(billing.balances_after(opening, posted), balances)
    posted, closing = (spark.read.parquet(f"{out}/{name}").withColumn("day", F.col("day").cast("date")).where(F.col("day").isin(days))
                       for name in ("postings", "wallets"))
    opening = first.withColumn("day", F.lit(days[0]))
    if len(days) > 1:  # each later day opens with the balances of the one before
        following = F.create_map(*[F.lit(d) for pair in zip(days, days[1:]) for d in pair])
        opening = opening.unionByName(closing.where(F.col("day") < days[-1]).withColumn("day", following[F.col("day")]))
    return _day_summaries(posted, opening, closing, tz)


def _day_summaries(posted: DataFrame, opening: DataFrame, closing: DataFrame, tz: str) -> DataFrame:
    """One row per day and account with postings, from the postings and balances of all days."""
    key = ["day", "prosumer_id"]
    cost = F.col("energy_kwh") * tou_price(F.hour(local_time("txn_ts", tz)))
    sums = posted.groupBy(*key).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"),
        *[F.coalesce(F.sum(F.when(F.col("accepted"), value)), F.lit(0)).alias(name) for name, value in (("kwh", F.col("energy_kwh")), ("cost", cost))])
    return sums.join(opening.withColumnRenamed("wallet_balance", "opening_balance"), key).join(
        closing.withColumnRenamed("wallet_balance", "closing_balance"), key).select(
        *key, "opening_balance", "closing_balance", "accepted", "rejected", F.col("kwh").cast("decimal(20,4)").alias("kwh"),
        round_to(F.col("cost"), 4, 22).alias("tou_cost"))
