"""Reconciliation breaks: transfers one system has and another lacks or disagrees on.

All of these compare whole tables (every date) at transfer grain. Each side
is first reduced to one row per key with partial aggregation, then sides
meet in equi-joins on transfer keys (request id, RRN), which are near
unique, so no join key is hot. Rows whose key is NULL match nothing and
are routed around the shuffles where they are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, DEFAULT_LAST_DATE, ReconConfig
from tallyline.functions.dates import lit_timestamp, seconds_between
from tallyline.functions.text import near_label
from tallyline.operators.joins import anti_join_spread, left_join_spread, lookup_join
from tallyline.operators.matching import match_in_order
from tallyline.operators.settlements import distinct_settlements

MONEY = "decimal(38,2)"


def _zero():
    return F.lit(0).cast(MONEY)


def _recharges(ledger: DataFrame, cfg: ReconConfig) -> DataFrame:
    return ledger.where(F.col("comments") == cfg.recharge)


def gateway_without_ledger(
    credited: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Credited transfers with no ledger top-up row carrying their request id.

    ``near_miss`` flags transfers whose reference appears on a ledger row
    whose label is the top-up label only after trimming and upper-casing.
    """
    target = cfg.recharge.upper()
    refs = (
        ledger.where(F.col("unique_identification_no").isNotNull())
        .where(F.upper(F.trim("comments")) == target)
        .groupBy(F.col("unique_identification_no").alias("request_id"))
        .agg(F.max(F.col("comments") == cfg.recharge).alias("exact"))
    )
    return (
        credited.join(refs, "request_id", "left")
        .where(~F.coalesce(F.col("exact"), F.lit(False)))
        .select(
            "request_id", "client_id", "rail", "amount", "transfer_timestamp", "business_date",
            F.col("exact").isNotNull().alias("near_miss"),
        )
    )


def ledger_without_gateway(
    ledger: DataFrame, notices: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Ledger top-ups whose reference is NULL or no credited transfer's request.

    ``has_notice`` tells whether any notice, of any status, carries it.
    """
    requests = notices.groupBy("request_id").agg(
        F.max(F.col("status") == cfg.credited).alias("credited")
    )
    tops = _recharges(ledger, cfg).select(
        "ledger_txn_id",
        F.col("unique_identification_no").alias("reference"),
        "retailer_wallet_id",
        "amount_transferred",
        "transfer_date",
    )
    keyed = left_join_spread(tops, requests, ["reference"], ["request_id"])
    return keyed.where(~F.coalesce(F.col("credited"), F.lit(False))).select(
        *tops.columns, F.col("request_id").isNotNull().alias("has_notice")
    )


def lost_reference_matches(
    without_ledger: DataFrame, ledger: DataFrame, current_holders: DataFrame,
    before: str = "1 hour", after: str = "24 hours", cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Which transfer without a top-up each top-up without a reference may belong to.

    A transfer and a top-up can belong together when the wallet's current owner is the
    transfer's client, the amounts are equal and the top-up came within ``before`` ahead of the
    transfer to ``after`` it. The closest in time are paired first (ties: smallest request id,
    then ledger id), and each transfer and each top-up is paired once at most. ``candidates``
    counts the top-ups that a transfer could have been paired with.
    """
    owners = current_holders.select(
        F.col("ret_wallet_id").alias("retailer_wallet_id"), F.col("retailer_id").alias("client_id")
    )
    early, late = F.expr(f"INTERVAL {before}"), F.expr(f"INTERVAL {after}")
    topup_at = F.col("transfer_date")
    tops = lookup_join(
        _recharges(ledger, cfg).where(F.col("unique_identification_no").isNull())
        .select("ledger_txn_id", "retailer_wallet_id", "amount_transferred", "transfer_date"),
        owners, ["retailer_wallet_id"], "inner",
    ).select(
        "ledger_txn_id", "retailer_wallet_id", "client_id", F.col("amount_transferred").alias("amount"),
        "transfer_date",
        # The days on which a transfer of this top-up can have been made.
        F.explode(F.sequence(F.to_date(topup_at - late), F.to_date(topup_at + early))).alias("business_date"),
    )
    made_at = F.col("transfer_timestamp")
    possible = (
        without_ledger.select("request_id", "client_id", "amount", "business_date", "transfer_timestamp")
        .join(tops, ["client_id", "amount", "business_date"])
        .where(topup_at.between(made_at - early, made_at + late))
        .withColumn("gap", F.abs(F.timestamp_diff("MICROSECOND", made_at, topup_at)))
        .checkpoint()
    )
    pairs = match_in_order(possible, "request_id", "ledger_txn_id", ["gap"])
    counts = possible.groupBy("request_id").agg(F.count("*").alias("candidates"))
    return possible.join(pairs, ["request_id", "ledger_txn_id"]).join(counts, "request_id").select(
        "request_id", "ledger_txn_id", "client_id", "retailer_wallet_id", "amount",
        "transfer_timestamp", "transfer_date", "candidates",
    )


def credit_without_bank(credited: DataFrame, settlements: DataFrame) -> DataFrame:
    """Credited transfers whose transfer number never appears in the settlement feed."""
    rrns = settlements.select(F.col("rrn_num").alias("transfer_no"))
    cols = ["request_id", "transfer_no", "rail", "amount", "business_date"]
    return anti_join_spread(credited.select(*cols), rrns, ["transfer_no"])


def bank_without_gateway(settlements: DataFrame, notices: DataFrame) -> DataFrame:
    """Distinct settlements whose RRN is NULL or on no notice of any status."""
    numbers = notices.select(F.col("transfer_unique_no").alias("rrn_num"))
    cols = ["rrn_num", "aggent_id", "amount", "value_date", "loads"]
    return anti_join_spread(distinct_settlements(settlements).select(*cols), numbers, ["rrn_num"])


def _ledger_by_reference(ledger: DataFrame, cfg: ReconConfig) -> DataFrame:
    label = F.col("comments")
    amount = F.col("amount_transferred")
    return (
        ledger.where(F.col("unique_identification_no").isNotNull())
        .where(label.isin(cfg.recharge, cfg.recharge_reversal))
        .groupBy(F.col("unique_identification_no").alias("request_id"))
        .agg(
            F.count_if(label == cfg.recharge).alias("recharge_rows"),
            F.sum(F.when(label == cfg.recharge, amount)).alias("recharged"),
            F.sum(F.when(label == cfg.recharge_reversal, amount)).alias("reversed"),
            F.count_if(label == cfg.recharge_reversal).alias("reversal_rows"),
        )
    )


def amount_mismatch_breaks(
    credited: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Credited transfers whose net wallet credit differs from the notified amount.

    A transfer without an amount counts as 0.00, as in the three-way reconciliation.
    """
    by_ref = _ledger_by_reference(ledger, cfg).where(F.col("recharge_rows") > 0)
    ledger_amount = (
        F.coalesce(F.col("recharged"), _zero()) - F.coalesce(F.col("reversed"), _zero())
    ).cast(MONEY)
    return (
        credited.join(by_ref, "request_id")
        .withColumn("ledger_amount", ledger_amount)
        .withColumn("amount", F.coalesce("amount", F.lit(0).cast("decimal(18,2)")))
        .where(F.col("ledger_amount") != F.col("amount"))
        .select(
            "request_id",
            F.col("amount").alias("gateway_amount"),
            "ledger_amount",
            (F.col("ledger_amount") - F.col("amount")).cast(MONEY).alias("difference"),
            F.col("recharge_rows").cast("bigint").alias("recharge_rows"),
        )
    )


def cross_day_matches(
    credited: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT,
    max_gap_seconds: int = 3 * 86400,
) -> DataFrame:
    """Top-ups whose transfer and wallet credit fall on different calendar days."""
    tops = _recharges(ledger, cfg).select(
        F.col("unique_identification_no").alias("request_id"), "ledger_txn_id", "transfer_date"
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("transfer_timestamp"), F.col("transfer_date"))
    return (
        credited.join(tops, "request_id")
        .where(F.to_date("transfer_date") != F.col("business_date"))
        .where(F.abs(gap) <= F.lit(max_gap_seconds * 1_000_000))
        .select(
            "request_id",
            "ledger_txn_id",
            F.col("business_date").alias("gateway_date"),
            F.to_date("transfer_date").alias("ledger_date"),
            seconds_between("transfer_timestamp", "transfer_date").alias("lag_seconds"),
        )
    )


def break_aging(
    credited: DataFrame, ledger: DataFrame, as_of: dt.date = DEFAULT_LAST_DATE,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Credited transfers up to ``as_of`` still without a top-up by its end."""
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    credited_refs = (
        _recharges(ledger, cfg)
        .where(F.col("transfer_date") < lit_timestamp(cutoff))
        .where(F.col("unique_identification_no").isNotNull())
        .select(F.col("unique_identification_no").alias("request_id"))
        .distinct()
    )
    age = F.datediff(F.lit(as_of), F.col("business_date"))
    bucket = (
        F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+")
    )
    return (
        credited.where(F.col("business_date") <= F.lit(as_of))
        .join(credited_refs, "request_id", "left_anti")
        .select(
            "request_id", "client_id", "amount", "business_date",
            age.cast("int").alias("age_days"), bucket.alias("bucket"),
        )
    )


def returned_without_reversal(
    notices: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Returned transfers whose wallet top-up was never reversed."""
    returned = (
        notices.where(F.col("status") == "RETURNED")
        .groupBy("request_id")
        .agg(F.min("received_at").alias("returned_at"))
    )
    label = F.col("comments")
    by_ref = (
        ledger.where(F.col("unique_identification_no").isNotNull())
        .where(label.isin(cfg.recharge, cfg.recharge_reversal))
        .groupBy(F.col("unique_identification_no").alias("request_id"))
        .agg(
            F.count_if(label == cfg.recharge).alias("recharges"),
            F.count_if(label == cfg.recharge_reversal).alias("reversals"),
            F.sum(F.when(label == cfg.recharge, F.col("amount_transferred"))).alias("amt"),
            F.min(
                F.when(
                    label == cfg.recharge,
                    F.struct("transfer_date", "ledger_txn_id", "retailer_wallet_id"),
                )
            ).alias("first"),
        )
        .where((F.col("recharges") > 0) & (F.col("reversals") == 0))
    )
    return returned.join(by_ref, "request_id").select(
        "request_id",
        "returned_at",
        F.col("amt").cast(MONEY).alias("recharge_amount"),
        F.col("first.retailer_wallet_id").alias("retailer_wallet_id"),
    )


def client_mismatch(
    credited: DataFrame, ledger: DataFrame, current_holders: DataFrame,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Top-ups credited to a wallet whose current owner is not the gateway's client."""
    tops = _recharges(ledger, cfg).select(
        F.col("unique_identification_no").alias("request_id"), "ledger_txn_id",
        "retailer_wallet_id",
    )
    owners = current_holders.select(
        F.col("ret_wallet_id").alias("retailer_wallet_id"),
        F.col("retailer_id").alias("holder_retailer_id"),
    )
    pairs = credited.select("request_id", F.col("client_id").alias("gateway_client_id")).join(
        tops, "request_id"
    )
    return (
        lookup_join(pairs, owners, ["retailer_wallet_id"])
        .where(
            F.col("holder_retailer_id").isNull()
            | F.col("gateway_client_id").isNull()
            | (F.col("holder_retailer_id") != F.col("gateway_client_id"))
        )
        .select(
            "request_id", "ledger_txn_id", "gateway_client_id", "retailer_wallet_id",
            "holder_retailer_id",
        )
    )


def double_credit_detection(ledger: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """References credited to a wallet more than once, net of reversals."""
    label = F.col("comments")
    amount = F.col("amount_transferred")
    is_credit = label == cfg.recharge
    agg = (
        ledger.where(F.col("unique_identification_no").isNotNull())
        .where(label.isin(cfg.recharge, cfg.recharge_reversal))
        .groupBy(F.col("unique_identification_no").alias("reference"))
        .agg(
            F.count_if(is_credit).alias("credits"),
            F.count_if(label == cfg.recharge_reversal).alias("reversals"),
            F.coalesce(F.sum(F.when(is_credit, amount)).cast(MONEY), _zero()).alias("credited_amount"),
            F.coalesce(F.sum(F.when(~is_credit, amount)).cast(MONEY), _zero()).alias("reversed_amount"),
            F.max(F.when(is_credit, amount)).alias("largest"),
            F.count_distinct(F.when(is_credit, F.col("retailer_wallet_id"))).alias("wallets"),
            F.min(F.when(is_credit, F.col("transfer_date"))).alias("first_credit_at"),
            F.max(F.when(is_credit, F.col("transfer_date"))).alias("last_credit_at"),
        )
        .where(F.col("credits") >= 2)
    )
    return agg.select(
        "reference",
        F.col("credits").cast("bigint").alias("credits"),
        F.col("reversals").cast("bigint").alias("reversals"),
        "credited_amount",
        "reversed_amount",
        (F.col("credited_amount") - F.col("reversed_amount") - F.col("largest"))
        .cast(MONEY)
        .alias("excess_amount"),
        F.col("wallets").cast("bigint").alias("wallets"),
        "first_credit_at",
        "last_credit_at",
    )


def loan_reversal_pairs(ledger: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Each loan reference with its manual reversals, and reversals without a loan."""
    label = F.col("comments")
    amount = F.col("amount_transferred")
    is_loan = label == cfg.loan
    agg = (
        ledger.where(F.col("unique_identification_no").isNotNull())
        .where(label.isin(cfg.loan, cfg.loan_reversal))
        .groupBy(F.col("unique_identification_no").alias("reference"))
        .agg(
            F.count_if(is_loan).alias("loans"),
            F.count_if(~is_loan).alias("reversals"),
            F.coalesce(F.sum(F.when(is_loan, amount)).cast(MONEY), _zero()).alias("loan_amount"),
            F.coalesce(F.sum(F.when(~is_loan, amount)).cast(MONEY), _zero()).alias("reversal_amount"),
            F.min(F.when(is_loan, F.col("transfer_date"))).alias("first_loan_at"),
        )
    )
    outstanding = (F.col("loan_amount") - F.col("reversal_amount")).cast(MONEY)
    status = (
        F.when(F.col("loans") == 0, "orphan_reversal")
        .when(outstanding == 0, "reversed")
        .when(outstanding < 0, "over_reversed")
        .otherwise("open")
    )
    return agg.select(
        "reference",
        F.col("loans").cast("bigint").alias("loans"),
        F.col("reversals").cast("bigint").alias("reversals"),
        "loan_amount",
        "reversal_amount",
        outstanding.alias("outstanding"),
        "first_loan_at",
        status.alias("status"),
    )


def orphan_ledger_wallets(
    ledger: DataFrame, holders: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Ledger wallets with no holder row, so their top-ups miss the reconciliation."""
    per_wallet = ledger.groupBy("retailer_wallet_id").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(
            F.sum(F.when(F.col("comments") == cfg.recharge, F.col("amount_transferred"))).cast(MONEY),
            _zero(),
        ).alias("recharge_amount"),
        F.min("transfer_date").alias("first_seen"),
        F.max("transfer_date").alias("last_seen"),
    )
    known = holders.select(F.col("ret_wallet_id").alias("retailer_wallet_id")).distinct()
    trimmed = (
        known.select(F.trim("retailer_wallet_id").alias("trimmed_id"))
        .distinct()
        .withColumn("trimmed_match", F.lit(True))
    )
    orphans = per_wallet.join(known, "retailer_wallet_id", "left_anti")
    return (
        orphans.join(trimmed, F.trim(orphans["retailer_wallet_id"]) == trimmed["trimmed_id"], "left")
        .select(
            "retailer_wallet_id",
            F.col("movements").cast("bigint").alias("movements"),
            "recharge_amount",
            "first_seen",
            "last_seen",
            F.coalesce(F.col("trimmed_match"), F.lit(False)).alias("trimmed_match"),
        )
    )


def label_daily_totals(ledger: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Ledger totals per date, exact label and direction, flagging label variants."""
    return (
        ledger.groupBy(F.to_date("transfer_date").alias("business_date"), "comments", "dr_cr")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.sum("amount_transferred").cast(MONEY).alias("amount"),
            F.count_distinct("retailer_wallet_id").alias("wallets"),
        )
        .select(
            "business_date", "comments", "dr_cr", "movements", "amount",
            F.col("wallets").cast("bigint").alias("wallets"),
            F.coalesce(F.col("comments").isin(*cfg.configured_labels), F.lit(False))
            .alias("configured"),
            near_label("comments", cfg.configured_labels).alias("near_label"),
        )
    )


def statement_credit_without_notice(backfill: DataFrame, notices: DataFrame,
                                    cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Product credit lines on the bank statement whose RRN no gateway notice carries.

    The bank received the money for this product, but the gateway never
    notified the transfer (in any status), so no wallet could have been
    credited for it. One row per such statement line.
    """
    credits = (
        backfill.where(F.col("txns_id") == cfg.product_code)
        .where(F.col("drcr_flag") == cfg.credit_flag)
        .select("file_date", "line_no", "rrn_num", "transaction_date", "amount", "aggent_id")
    )
    numbers = notices.select(F.col("transfer_unique_no").alias("rrn_num"))
    return anti_join_spread(credits, numbers, ["rrn_num"])
