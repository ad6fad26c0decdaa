"""One row per notified transfer with what each system says about it, whatever the dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.operators.joins import left_join_spread
from tallyline.operators.notices import latest_notice_order
from tallyline.operators.settlements import distinct_settlements

MONEY = "decimal(38,2)"


def _total(amount: Column) -> Column:
    """Sum of an amount, 0.00 where nothing has one."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def transfer_lifecycle(
    notices: DataFrame, ledger: DataFrame, statement: DataFrame, settlements: DataFrame,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Trace each transfer through gateway, wallet ledger, bank statement and settlement feed.

    ``missing`` names the systems that never booked the transfer, in the order
    its money passes them. Reversals and returned lines lower the amounts but
    don't make a system missing. Transfers that share a transfer number each
    show all that the bank booked under it.

    Every source is reduced to one row per key before the joins, so no join
    multiplies rows; transfers without a number are spread over all tasks.
    """
    sent = notices.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min(latest_notice_order(cfg)).alias("last"),
        F.min("transfer_timestamp").alias("sent_at"),
        F.min("transfer_unique_no").alias("transfer_no"),
    )
    label, topup = F.col("comments"), F.col("comments") == cfg.recharge
    booked = (
        ledger.where(label.isin(cfg.recharge, cfg.recharge_reversal))
        .where(F.col("unique_identification_no").isNotNull())
        .groupBy(F.col("unique_identification_no").alias("request_id"))
        .agg(
            _total(F.when(topup, F.col("amount_transferred")).otherwise(-F.col("amount_transferred")))
            .alias("ledger_amount"),
            F.min(F.when(topup, F.col("transfer_date"))).alias("wallet_credited_at"),
            F.max(topup).alias("in_ledger"),
        )
    )
    credit, debit = F.col("drcr_flag") == cfg.credit_flag, F.col("drcr_flag") == cfg.debit_flag
    on_statement = (
        statement.where((F.col("txns_id") == cfg.product_code) & F.col("rrn_num").isNotNull())
        .groupBy(F.col("rrn_num").alias("statement_rrn"))
        .agg(
            _total(F.when(credit, F.col("amount")).when(debit, -F.col("amount"))).alias("statement_amount"),
            F.min(F.when(credit, F.col("transaction_date"))).alias("on_statement_at"),
            F.max(F.coalesce(credit, F.lit(False))).alias("on_statement"),
        )
    )
    settled = (
        distinct_settlements(settlements.where(F.col("rrn_num").isNotNull()))
        .groupBy(F.col("rrn_num").alias("settled_rrn"))
        .agg(_total(F.col("amount")).alias("settled_amount"), F.min("value_date").alias("settled_on"))
    )
    traced = sent.join(booked, "request_id", "left")
    traced = left_join_spread(traced, on_statement, ["transfer_no"], ["statement_rrn"])
    traced = left_join_spread(traced, settled, ["transfer_no"], ["settled_rrn"])

    def absent(found: Column, system: str) -> Column:
        return F.when(~F.coalesce(found, F.lit(False)), F.lit(system))

    zero = F.lit(0).cast(MONEY)
    return traced.select(
        "request_id", "transfer_no", F.col("last.status").alias("status"),
        "sent_at", "wallet_credited_at", "on_statement_at", "settled_on",
        F.col("last.transfer_amt").alias("gateway_amount"),
        *[F.coalesce(c, zero).alias(c) for c in ("ledger_amount", "statement_amount", "settled_amount")],
        F.array_compact(F.array(
            absent(F.col("in_ledger"), "ledger"),
            absent(F.col("on_statement"), "statement"),
            absent(F.col("settled_rrn").isNotNull(), "settlement"),
        )).alias("missing"),
    )
