"""Account statements of wallets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.functions.dates import month_start

MONEY = "decimal(38,2)"


def wallet_monthly_statement(ledger: DataFrame) -> DataFrame:
    """Each wallet's balances and movements per calendar month, quiet months included.

    A wallet starts at 0.00; ``CR`` rows add to its balance, ``DR`` rows take
    from it and other flags leave it alone. Its months run from its first row
    to the last month of the whole ledger. ``lowest_balance`` is the least of
    the opening balance and the balance after each row.

    The order of rows matters only for the lowest balance. Each hour of a
    wallet gives its sum and its lowest running sum, and a month combines its
    hours, so a wallet that holds much of the ledger is spread over many tasks.
    """
    amount, flag = F.col("amount_transferred"), F.col("dr_cr")
    moves = ledger.select(
        "retailer_wallet_id", "transfer_date", "ledger_txn_id",
        F.date_trunc("hour", "transfer_date").cast("timestamp_ntz").alias("hour"),
        F.when(flag == "CR", amount).otherwise(0).alias("credit"),
        F.when(flag == "DR", amount).otherwise(0).alias("debit"),
    )
    within_hour = Window.partitionBy("retailer_wallet_id", "hour").orderBy("transfer_date", "ledger_txn_id")
    change = F.col("credit") - F.col("debit")
    hours = (
        moves.withColumn("running", F.sum(change).over(within_hour.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("retailer_wallet_id", "hour")
        .agg(
            F.sum("credit").alias("credits"), F.sum("debit").alias("debits"),
            F.count(F.lit(1)).alias("movements"), F.min("running").alias("lowest"),
        )
        .withColumn("month", month_start(F.to_date("hour")))
    )
    net = F.col("credits") - F.col("debits")
    up_to_hour = Window.partitionBy("retailer_wallet_id", "month").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, 0
    )
    months = (
        hours.withColumn("lowest", F.sum(net).over(up_to_hour) - net + F.col("lowest"))
        .groupBy("retailer_wallet_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("credits", "debits", "movements")], F.min("lowest").alias("lowest"))
    )
    last_month = ledger.agg(month_start(F.to_date(F.max("transfer_date")))).first()[0]
    in_order = Window.partitionBy("retailer_wallet_id").orderBy("month")
    following = F.coalesce(F.lead("month").over(in_order), F.add_months(F.lit(last_month).cast("date"), 1))
    filled = (
        months.withColumn("closing", F.sum(net).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.add_months(following, -1))
        .withColumn("shown", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    )
    moved = F.col("shown") == F.col("month")
    opening = F.when(moved, F.col("closing") - net).otherwise(F.col("closing"))
    return filled.select(
        "retailer_wallet_id",
        F.col("shown").alias("month"),
        opening.cast(MONEY).alias("opening_balance"),
        *[F.when(moved, F.col(c)).otherwise(0).cast(MONEY).alias(c) for c in ("credits", "debits")],
        F.when(moved, F.col("movements")).otherwise(0).cast("bigint").alias("movements"),
        F.when(moved, F.least(opening, opening + F.col("lowest"))).otherwise(opening)
        .cast(MONEY).alias("lowest_balance"),
        F.col("closing").cast(MONEY).alias("closing_balance"),
    )
