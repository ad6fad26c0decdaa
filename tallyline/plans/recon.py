"""Three-way reconciliation of ledger, gateway and bank, per transfer.

All builders take a date range and carry ``business_date`` in every
grouping and join key, so a single day and a quarter-long backfill are the
same Spark job: a row of one source never meets a row of another source
dated differently. Date filters are plain range predicates on the stored
timestamp or date columns, so they reach the Parquet scans.

Plan shape (per range): three partial+final aggregations, one inner join
to the holder table (which AQE broadcasts when small and splits for the
hub wallet's skew otherwise) and two full outer joins on transfer keys.
Rows whose join key is NULL never match, so they bypass the shuffles
(``full_outer_routed``) instead of piling into one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import lit_timestamp
from tallyline.operators.joins import full_outer_routed

MONEY = "decimal(38,2)"

RECON_COLUMNS = (
    "request_id", "ledger_id", "bank_rrn", "transfer_no", "rail", "client_id", "status",
    "gateway_amount", "ledger_amount", "bank_amount", "ledger_diff", "bank_diff",
)


def in_days(ts: str, first: dt.date, last: dt.date) -> Column:
    """``ts`` (a timestamp column) falls on a calendar day from first to last."""
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
    return (F.col(ts) >= lit_timestamp(lo)) & (F.col(ts) < lit_timestamp(hi))


def on_dates(col: str, first: dt.date, last: dt.date) -> Column:
    """``col`` (a DATE column) lies from first to last."""
    return F.col(col).between(F.lit(first), F.lit(last))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def arrived_by(arrived: str, day: str, run_after: dt.timedelta) -> Column:
    """The row was there when the date in ``day`` was reconciled, ``run_after`` from its start."""
    run_at = F.col(day).cast("timestamp_ntz") + F.lit(run_after)
    return F.col(arrived) <= run_at


def ledger_side(ledger: DataFrame, holders: DataFrame, first: dt.date, last: dt.date,
                cfg: ReconConfig = DEFAULT, run_after: dt.timedelta | None = None) -> DataFrame:
    """Top-up ledger amounts per (date, reference, retailer).

    Each ledger row meets every holder row of its wallet, so a wallet with
    two holder rows counts its amount twice. The ledger is first reduced
    per (date, reference, wallet) so the join sees one row per top-up.
    """
    per_wallet = (
        ledger.where(in_days("transfer_date", first, last))
        .where(F.col("comments").isin(*cfg.recon_ledger_labels))
        .groupBy(
            F.to_date("transfer_date").alias("l_date"),
            F.col("unique_identification_no").alias("ledger_id"),
            F.col("retailer_wallet_id"),
        )
        .agg(F.sum("amount_transferred").alias("l_amount"))
    )
    h = holders.select("ret_wallet_id", F.col("retailer_id").alias("client_id"), "updated_at")
    same_wallet = F.col("retailer_wallet_id") == F.col("ret_wallet_id")
    known = F.lit(True) if run_after is None else arrived_by("updated_at", "l_date", run_after)
    return (
        per_wallet.join(h, same_wallet & known)
        .groupBy("l_date", "ledger_id", "client_id")
        .agg(F.sum("l_amount").alias("ledger_amount"))
    )


def gateway_side(notices: DataFrame, first: dt.date, last: dt.date,
                 cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Credited notice amounts per (date, request, transfer no, rail, client, status)."""
    return (
        notices.where(in_days("transfer_timestamp", first, last))
        .where(F.col("status") == cfg.credited)
        .groupBy(
            F.to_date("transfer_timestamp").alias("g_date"),
            "request_id",
            F.col("transfer_unique_no").alias("transfer_no"),
            F.col("transfer_type").alias("rail"),
            F.col("client_id").alias("g_client_id"),
            "status",
        )
        .agg(F.coalesce(F.sum("transfer_amt"), F.lit(0)).alias("gateway_amount"))
    )


def bank_side(settlements: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Settled amounts per (value date, RRN, agent); reloaded rows add."""
    return (
        settlements.where(on_dates("value_date", first, last))
        .groupBy(
            F.col("value_date").alias("b_date"),
            F.col("rrn_num").alias("bank_rrn"),
            F.col("aggent_id"),
        )
        .agg(F.sum("amount").alias("bank_amount"))
    )


def three_way_recon(
    ledger: DataFrame,
    holders: DataFrame,
    notices: DataFrame,
    settlements: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    cfg: ReconConfig = DEFAULT,
    run_after: dt.timedelta | None = None,
) -> DataFrame:
    """Ledger, gateway and bank amounts per transfer for each date of a range.

    With ``run_after``, each date is reconciled as it was so long after its start: without
    notices, settlements and holder rows that arrived later.

    ``(L FULL JOIN G ON reference = request) FULL JOIN B ON rrn = G's
    transfer no``, each on the same business date. Amounts of a missing
    side read as 0; ``ledger_diff = ledger - gateway`` and ``bank_diff =
    bank - gateway``. Output: ``business_date`` then RECON_COLUMNS.
    """
    last = last or first
    if run_after is not None:
        day = F.to_date("transfer_timestamp")
        notices = notices.withColumn("_day", day).where(arrived_by("received_at", "_day", run_after))
        settlements = settlements.where(arrived_by("loaded_at", "value_date", run_after))
    lg = full_outer_routed(
        ledger_side(ledger, holders, first, last, cfg, run_after),
        gateway_side(notices, first, last, cfg),
        ["l_date", "ledger_id"],
        ["g_date", "request_id"],
    )
    lgb = full_outer_routed(
        lg, bank_side(settlements, first, last), ["g_date", "transfer_no"], ["b_date", "bank_rrn"]
    )
    g = F.coalesce(F.col("gateway_amount"), F.lit(0))
    l_amt = F.coalesce(F.col("ledger_amount"), F.lit(0))
    b = F.coalesce(F.col("bank_amount"), F.lit(0))
    return lgb.select(
        F.coalesce("g_date", "l_date", "b_date").alias("business_date"),
        "request_id",
        "ledger_id",
        "bank_rrn",
        "transfer_no",
        "rail",
        "client_id",
        "status",
        _money(g).alias("gateway_amount"),
        _money(l_amt).alias("ledger_amount"),
        _money(b).alias("bank_amount"),
        _money(l_amt - g).alias("ledger_diff"),
        _money(b - g).alias("bank_diff"),
    )


def recon_restatement(as_run: DataFrame, now: DataFrame) -> DataFrame:
    """What late data changed: rows that two reconciliations hold a different number of times.

    Complete rows are compared, NULL equal to NULL. A row more frequent in ``as_run`` is
    'withdrawn', one more frequent in ``now`` 'added', each ``copies`` times, so the rows as run
    less those withdrawn plus those added are the rows of now.
    """
    columns = ["business_date", *RECON_COLUMNS]
    signed = as_run.select(*columns, F.lit(-1).alias("sign")).unionByName(
        now.select(*columns, F.lit(1).alias("sign"))
    )
    return signed.groupBy(*columns).agg(F.sum("sign").alias("more")).where("more <> 0").select(
        *columns,
        F.when(F.col("more") > 0, "added").otherwise("withdrawn").alias("change"),
        F.abs("more").alias("copies"),
    )


RECON_BY_KEY_COLUMNS = (
    "ledger_id", "request_id", "transfer_no", "bank_rrn", "ledger_amount", "gateway_amount",
    "bank_amount", "status",
)


def recon_by_key(
    ledger: DataFrame,
    notices: DataFrame,
    settlements: DataFrame,
    first: dt.date,
    last: dt.date | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Reconcile at transfer grain, each source reduced to its own key first.

    L: top-up ledger rows per reference (no holder join). G: credited
    notices per request, with the smallest transfer number. B: settlement
    rows per RRN. L meets G on reference = request, B meets G on RRN =
    transfer number. ``status`` names which sides are present and, with
    all three, whether the amounts agree.
    """
    last = last or first
    lside = (
        ledger.where(in_days("transfer_date", first, last))
        .where(F.col("comments").isin(*cfg.recon_ledger_labels))
        .where(F.col("unique_identification_no").isNotNull())
        .groupBy(
            F.to_date("transfer_date").alias("l_date"),
            F.col("unique_identification_no").alias("ledger_id"),
        )
        .agg(F.sum("amount_transferred").alias("ledger_amount"))
    )
    gside = (
        notices.where(in_days("transfer_timestamp", first, last))
        .where(F.col("status") == cfg.credited)
        .where(F.col("request_id").isNotNull())
        .groupBy(F.to_date("transfer_timestamp").alias("g_date"), "request_id")
        .agg(
            F.coalesce(F.sum("transfer_amt"), F.lit(0)).alias("gateway_amount"),
            F.min("transfer_unique_no").alias("transfer_no"),
        )
    )
    bside = (
        settlements.where(on_dates("value_date", first, last))
        .where(F.col("rrn_num").isNotNull())
        .groupBy(F.col("value_date").alias("b_date"), F.col("rrn_num").alias("bank_rrn"))
        .agg(F.sum("amount").alias("bank_amount"))
    )
    lg = full_outer_routed(lside, gside, ["l_date", "ledger_id"], ["g_date", "request_id"])
    lgb = full_outer_routed(lg, bside, ["g_date", "transfer_no"], ["b_date", "bank_rrn"])
    has_l = F.col("ledger_id").isNotNull()
    has_g = F.col("request_id").isNotNull()
    has_b = F.col("bank_rrn").isNotNull()
    l_amt = _money(F.coalesce(F.col("ledger_amount"), F.lit(0)))
    g_amt = _money(F.coalesce(F.col("gateway_amount"), F.lit(0)))
    b_amt = _money(F.coalesce(F.col("bank_amount"), F.lit(0)))
    status = (
        F.when(has_l & has_g & has_b & (l_amt == g_amt) & (g_amt == b_amt), "matched")
        .when(has_l & has_g & has_b, "amount_mismatch")
        .when(has_l & has_g, "no_bank")
        .when(has_g & has_b, "no_ledger")
        .when(has_g, "gateway_only")
        .when(has_l, "ledger_only")
        .otherwise("bank_only")
    )
    return lgb.select(
        F.coalesce("g_date", "l_date", "b_date").alias("business_date"),
        "ledger_id",
        "request_id",
        "transfer_no",
        "bank_rrn",
        l_amt.alias("ledger_amount"),
        g_amt.alias("gateway_amount"),
        b_amt.alias("bank_amount"),
        status.alias("status"),
    )


def break_daily_rollup(by_key: DataFrame) -> DataFrame:
    """Count and value of reconciliation outcomes per date and status."""
    return by_key.groupBy("business_date", "status").agg(
        F.count(F.lit(1)).alias("key_count"),
        _money(F.sum("ledger_amount")).alias("ledger_amount"),
        _money(F.sum("gateway_amount")).alias("gateway_amount"),
        _money(F.sum("bank_amount")).alias("bank_amount"),
    )
