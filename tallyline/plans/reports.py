"""Daily summary reports: bank debit/credit summary, rail extremes, control totals.

Scan sharing: each report reads each source once and computes all of its
figures with conditional aggregates in that one pass (the original
statements referenced the same tables up to twelve times).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import days_of
from tallyline.plans.recon import MONEY, in_days, on_dates

SUMMARY_COLUMNS = ("business_date", "narrative", "debit_amount", "credit_amount")


def debit_credit_summary(log: DataFrame, day: dt.date, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The day's debit totals beside its credit total, as the bank summary.

    Debits are summed per exact transaction timestamp and narration code,
    credits per calendar date and code, and the two sides are paired on the
    date alone, so every debit group meets every credit group of the day.
    Flags compare exactly.

    The credit side holds at most one row per narration code of the log,
    and the log carries one product's code, so it is broadcast; the full
    outer pairing is a broadcast left join plus the credit rows of a day
    without debits (a one-key full join would put the whole day into one
    task).
    """
    rows = log.where(in_days("transaction_date", day, day))
    debit = (
        rows.where(F.col("drcr_flag") == cfg.debit_flag)
        .groupBy("transaction_date", "txns_id")
        .agg(F.sum("amount").alias("debit_amount"))
        .select(F.to_date("transaction_date").alias("debit_date"), "debit_amount")
    )
    credit = (
        rows.where(F.col("drcr_flag") == cfg.credit_flag)
        .groupBy(
            F.to_date("transaction_date").alias("business_date"),
            F.col("txns_id").alias("narrative"),
        )
        .agg(F.sum("amount").alias("credit_amount"))
    )
    paired = debit.join(
        F.broadcast(credit), debit["debit_date"] == credit["business_date"], "left"
    ).select(*SUMMARY_COLUMNS)
    debit_days = debit.select(F.col("debit_date").alias("business_date")).distinct()
    credit_only = credit.join(debit_days, "business_date", "left_anti").select(
        "business_date", "narrative", F.lit(None).cast(MONEY).alias("debit_amount"),
        "credit_amount",
    )
    return paired.unionByName(credit_only).select(
        "business_date",
        "narrative",
        F.col("debit_amount").cast(MONEY).alias("debit_amount"),
        F.col("credit_amount").cast(MONEY).alias("credit_amount"),
    )


EXTREMES_COLUMNS = (
    "max_transfer_no", "min_transfer_no", "max_amount", "min_amount", "rail", "report",
    "aggregator", "status",
)


def _extremes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the largest and smallest amount, the smallest transfer number
    holding each (NULL smallest) and how many rows hold that number there.

    Rows are first counted per (keys, amount, number); then one ordered
    ``min`` per key finds the max side (amount negated) and one the min side,
    so the notices are scanned once and no row is joined back.
    """
    counted = (
        rows.where(F.col("amt").isNotNull())
        .groupBy(*keys, "amt", "tn")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = counted.groupBy(*keys).agg(
        F.min(F.struct((-F.col("amt")).alias("k"), F.col("tn").isNotNull().alias("has"),
                       "tn", "n", "amt")).alias("mx"),
        F.min(F.struct(F.col("amt").alias("k"), F.col("tn").isNotNull().alias("has"),
                       "tn", "n", "amt")).alias("mn"),
    )
    return top.select(
        *keys,
        F.col("mx.tn").alias("max_transfer_no"),
        F.col("mn.tn").alias("min_transfer_no"),
        F.col("mx.amt").alias("max_amount"),
        F.col("mn.amt").alias("min_amount"),
        (F.col("mx.n") * F.col("mn.n")).alias("copies"),
    )


def rail_extremes(
    notices: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Largest and smallest credited transfer per rail over a date range.

    The transfer number of each extreme is the smallest among the rows
    holding it (NULL smallest). If the winning max number sits on k rows
    and the winning min number on j rows, the rail gets k x j identical
    rows, as pairing every tied row and ranking the pairs would give.
    Rails with no non-NULL amount, and the NULL rail, give no rows. No tie
    product is ever built except the k x j output itself.
    """
    last = last or first
    rows = (
        notices.where(in_days("transfer_timestamp", first, last))
        .where(F.col("status") == cfg.credited)
        .where(F.col("transfer_type").isNotNull())
        .select(
            F.col("transfer_type").alias("rail"),
            F.col("transfer_unique_no").alias("tn"),
            F.col("transfer_amt").alias("amt"),
        )
    )
    return _extremes(rows, ["rail"]).select(
        "max_transfer_no",
        "min_transfer_no",
        "max_amount",
        "min_amount",
        "rail",
        F.lit(cfg.report_label).alias("report"),
        F.lit(cfg.aggregator_label).alias("aggregator"),
        F.lit(cfg.credited).alias("status"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def rail_extremes_mtd(notices: DataFrame, day: dt.date, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Rail extremes from the first day of ``day``'s month through ``day``."""
    start = day.replace(day=1)
    return rail_extremes(notices, start, day, cfg).select(
        *EXTREMES_COLUMNS, F.lit(start).alias("period_start"), F.lit(day).alias("period_end")
    )


CONTROL_COLUMNS = (
    "business_date", "txn_count", "bank_credit_amount", "recharge_count", "loan_count",
    "recharge_reversal_amount", "loan_reversal_amount", "ledger_net_amount", "imps_amount",
    "neft_amount", "rtgs_amount", "upi_amount", "gateway_net_amount", "bank_vs_ledger_diff",
    "bank_vs_gateway_diff",
)


def _rail_name(rail: str) -> str:
    return f"{rail.lower()}_amount"


def _contributions(ledger: DataFrame, bank: DataFrame, gateway: DataFrame) -> DataFrame:
    """The three sources' rows as one stream of (date, source, label, rail, flag, amount).

    Each input is already filtered to its dates and carries ``business_date``;
    ``ledger`` has ``comments`` and ``amount_transferred``, ``bank`` has
    ``drcr_flag`` and ``amount``, ``gateway`` has ``transfer_type`` and
    ``transfer_amt``.
    """
    none = F.lit(None).cast("string")
    return (
        ledger.select(
            "business_date", F.lit("ledger").alias("source"), F.col("comments").alias("label"),
            none.alias("rail"), none.alias("flag"), F.col("amount_transferred").alias("amt"),
        )
        .unionByName(bank.select(
            "business_date", F.lit("bank").alias("source"), none.alias("label"),
            none.alias("rail"), F.col("drcr_flag").alias("flag"), F.col("amount").alias("amt"),
        ))
        .unionByName(gateway.select(
            "business_date", F.lit("gateway").alias("source"), none.alias("label"),
            F.col("transfer_type").alias("rail"), none.alias("flag"),
            F.col("transfer_amt").alias("amt"),
        ))
    )


def _figures(cfg: ReconConfig) -> list[Column]:
    """Every control figure as a conditional aggregate over the contributions."""
    src, label, amt = F.col("source"), F.col("label"), F.col("amt")
    led = src == "ledger"
    gate = src == "gateway"
    figures = [
        F.count_if(led & label.isin(*cfg.volume_labels)).alias("txn_count"),
        F.sum(F.when((src == "bank") & (F.col("flag") == cfg.credit_flag), amt))
        .alias("bank_credit_amount"),
        F.count_if(led & (label == cfg.recharge)).alias("recharge_count"),
        F.count_if(led & (label == cfg.loan)).alias("loan_count"),
        F.sum(F.when(led & (label == cfg.recharge_reversal), amt)).alias("recharge_reversal_amount"),
        F.sum(F.when(led & (label == cfg.loan_reversal), amt)).alias("loan_reversal_amount"),
        F.sum(F.when(led & label.isin(*cfg.recon_ledger_labels), amt)).alias("ledger_net_amount"),
    ]
    for r in cfg.rails:
        figures.append(F.sum(F.when(gate & (F.col("rail") == r), amt)).alias(_rail_name(r)))
        figures.append(F.count_if(gate & (F.col("rail") == r)).alias(f"{r.lower()}_notices"))
    figures.append(F.sum(F.when(gate, amt)).alias("gateway_net_amount"))
    return figures


def _present(cfg: ReconConfig) -> Column:
    """A day reports only with a RECHARGE or LOAN row and credits on every rail."""
    present = F.col("txn_count") > 0
    for r in cfg.rails:
        present = present & (F.col(f"{r.lower()}_notices") > 0)
    return present


def _finish(df: DataFrame, cfg: ReconConfig, fill_zero: bool) -> DataFrame:
    def money(name: str) -> Column:
        c = F.col(name).cast(MONEY)
        return F.coalesce(c, F.lit(0).cast(MONEY)) if fill_zero else c

    def count(name: str) -> Column:
        c = F.col(name).cast("bigint")
        return F.coalesce(c, F.lit(0).cast("bigint")) if fill_zero else c

    bank = money("bank_credit_amount")
    net = money("ledger_net_amount")
    gnet = money("gateway_net_amount")
    return df.select(
        F.col("business_date").cast("date").alias("business_date"),
        count("txn_count").alias("txn_count"),
        bank.alias("bank_credit_amount"),
        count("recharge_count").alias("recharge_count"),
        count("loan_count").alias("loan_count"),
        money("recharge_reversal_amount").alias("recharge_reversal_amount"),
        money("loan_reversal_amount").alias("loan_reversal_amount"),
        net.alias("ledger_net_amount"),
        *[money(_rail_name(r)).alias(_rail_name(r)) for r in cfg.rails],
        gnet.alias("gateway_net_amount"),
        (bank - net).cast(MONEY).alias("bank_vs_ledger_diff"),
        (bank - gnet).cast(MONEY).alias("bank_vs_gateway_diff"),
    )


def control_totals(
    ledger: DataFrame,
    log: DataFrame,
    notices: DataFrame,
    day: dt.date,
    bank_date: dt.date | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """One row of the day's control totals from ledger, statement and gateway.

    The day's rows of the three sources (the statement on ``bank_date``)
    form one union, and a single global aggregate of conditional figures
    reduces it to one row: each source is read once and no join is needed.
    The row is dropped when the day has no RECHARGE or LOAN row, or no
    credited notice on one of the configured rails.
    """
    bank_date = bank_date or day
    rows = _contributions(
        ledger.where(in_days("transfer_date", day, day))
        .where(F.col("comments").isin(*cfg.configured_labels))
        .withColumn("business_date", F.lit(day)),
        log.where(F.col("drcr_flag") == cfg.credit_flag)
        .where(in_days("transaction_date", bank_date, bank_date))
        .withColumn("business_date", F.lit(day)),
        notices.where(in_days("transfer_timestamp", day, day))
        .where(F.col("status") == cfg.credited)
        .withColumn("business_date", F.lit(day)),
    )
    row = rows.agg(*_figures(cfg)).withColumn("business_date", F.lit(day))
    return _finish(row.where(_present(cfg)), cfg, fill_zero=False)


def control_totals_complete(
    spark: SparkSession,
    ledger: DataFrame,
    log: DataFrame,
    notices: DataFrame,
    first: dt.date,
    last: dt.date,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Control totals for every date of a range, zeros where a source was quiet.

    ``log`` is the statement log of the range keyed by ``report_date``
    (``statement_log_by_day``); the bank credit of D counts the credit
    lines of D's log dated D. The three sources form one union grouped by
    date once; the date spine is generated by Spark from the range.
    """
    spine = spark.range(1).select(F.explode(days_of(first, last)).alias("business_date"))
    return _finish(
        spine.join(_daily_figures(ledger, log, notices, first, last, cfg), "business_date", "left"),
        cfg,
        fill_zero=True,
    )


def _daily_figures(
    ledger: DataFrame, log: DataFrame, notices: DataFrame, first: dt.date, last: dt.date,
    cfg: ReconConfig,
) -> DataFrame:
    rows = _contributions(
        ledger.where(in_days("transfer_date", first, last))
        .where(F.col("comments").isin(*cfg.configured_labels))
        .withColumn("business_date", F.to_date("transfer_date")),
        log.where(on_dates("report_date", first, last))
        .where(F.col("drcr_flag") == cfg.credit_flag)
        .where(F.to_date("transaction_date") == F.col("report_date"))
        .withColumn("business_date", F.col("report_date")),
        notices.where(in_days("transfer_timestamp", first, last))
        .where(F.col("status") == cfg.credited)
        .withColumn("business_date", F.to_date("transfer_timestamp")),
    )
    return rows.groupBy("business_date").agg(*_figures(cfg))


def debit_credit_daily(
    log: DataFrame, first: dt.date, last: dt.date, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Debit and credit totals per date and narration code over a date range.

    ``log`` is the statement log of the range keyed by ``report_date``; a
    date's rows are its log's lines dated that day. Flags other than the
    configured debit and credit flags count in neither total but still
    create their group.
    """
    flag = F.col("drcr_flag")
    zero = F.lit(0).cast(MONEY)
    return (
        log.where(on_dates("report_date", first, last))
        .where(F.to_date("transaction_date") == F.col("report_date"))
        .groupBy(F.col("report_date").alias("business_date"), F.col("txns_id").alias("narrative"))
        .agg(
            F.coalesce(F.sum(F.when(flag == cfg.debit_flag, F.col("amount"))).cast(MONEY), zero)
            .alias("debit_amount"),
            F.coalesce(F.sum(F.when(flag == cfg.credit_flag, F.col("amount"))).cast(MONEY), zero)
            .alias("credit_amount"),
        )
    )


# ---------------------------------------------------------------- per-day forms over a range
#
# The daily pipeline runs a whole range of business dates as one job per
# output; these forms carry the date in every key and give, for each date
# D, exactly the rows the single-day report gives for D.


def debit_credit_summary_by_day(log: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """``debit_credit_summary`` for every ``report_date`` of a dated statement log.

    ``log`` carries ``report_date`` (the business date whose files the line
    came from). The credit side has one row per (date, narration code); the
    log holds one product's code, so it is at most one row per date and is
    broadcast.
    """
    rows = log.where(F.to_date("transaction_date") == F.col("report_date"))
    debit = (
        rows.where(F.col("drcr_flag") == cfg.debit_flag)
        .groupBy("report_date", "transaction_date", "txns_id")
        .agg(F.sum("amount").alias("debit_amount"))
        .select("report_date", "debit_amount")
    )
    credit = (
        rows.where(F.col("drcr_flag") == cfg.credit_flag)
        .groupBy(
            "report_date",
            F.to_date("transaction_date").alias("business_date"),
            F.col("txns_id").alias("narrative"),
        )
        .agg(F.sum("amount").alias("credit_amount"))
    )
    paired = debit.join(F.broadcast(credit), "report_date", "left")
    credit_only = credit.join(debit.select("report_date").distinct(), "report_date", "left_anti")
    return paired.unionByName(
        credit_only.withColumn("debit_amount", F.lit(None).cast(MONEY))
    ).select(
        "report_date",
        "business_date",
        "narrative",
        F.col("debit_amount").cast(MONEY).alias("debit_amount"),
        F.col("credit_amount").cast(MONEY).alias("credit_amount"),
    )


def rail_extremes_by_day(
    notices: DataFrame, first: dt.date, last: dt.date, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """``rail_extremes`` of every date of a range, keyed by ``report_date``."""
    rows = (
        notices.where(in_days("transfer_timestamp", first, last))
        .where(F.col("status") == cfg.credited)
        .where(F.col("transfer_type").isNotNull())
        .select(
            F.to_date("transfer_timestamp").alias("report_date"),
            F.col("transfer_type").alias("rail"),
            F.col("transfer_unique_no").alias("tn"),
            F.col("transfer_amt").alias("amt"),
        )
    )
    return _extremes(rows, ["report_date", "rail"]).select(
        "report_date",
        "max_transfer_no",
        "min_transfer_no",
        "max_amount",
        "min_amount",
        "rail",
        F.lit(cfg.report_label).alias("report"),
        F.lit(cfg.aggregator_label).alias("aggregator"),
        F.lit(cfg.credited).alias("status"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")


def control_totals_by_day(
    spark: SparkSession,
    ledger: DataFrame,
    log: DataFrame,
    notices: DataFrame,
    first: dt.date,
    last: dt.date,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """``control_totals`` (bank date = business date) of every date of a range.

    ``log`` carries ``report_date``. A date gets its row only when it has a
    RECHARGE or LOAN row and a credited notice on every configured rail.
    """
    figures = _daily_figures(ledger, log, notices, first, last, cfg)
    return _finish(figures.where(_present(cfg)), cfg, fill_zero=False).withColumn(
        "report_date", F.col("business_date")
    )
