"""Live matching of gateway credits with wallet top-ups.

Both inputs arrive as streams, and either side of a match may come first.
Credits and top-ups wait in tables split by day. New rows of one side are
compared with the other side's rows of the days that the time gap allows, so
a batch reads the few days around its own, however long the job has run. A
partner that comes weeks late still finds its match, in its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import seconds_between
from tallyline.operators.notices import credit_parts, credited_requests, merge_credit_parts
from tallyline.sources.keyed import merge_keyed, read_keyed
from tallyline.sources.sinks import read_all_versions, write_version
from tallyline.sources.tables import DDL, LEDGER, NOTICES
from tallyline.streaming.common import drain

HOUR = dt.timedelta(hours=1)
TRANSFER_DAY = F.to_date("first.transfer_timestamp")
TOPUP_DAY = F.to_date("transfer_date")


def _credits(notices: DataFrame, cfg: ReconConfig) -> DataFrame:
    """What CREDITED notices say about their requests, apart for each day they name."""
    day = F.to_date("transfer_timestamp")
    return credit_parts(notices.where(F.col("status") == cfg.credited), cfg, day.alias("day")).drop("day")


def _merged_by_day(credits: DataFrame) -> DataFrame:
    return merge_credit_parts(credits, TRANSFER_DAY.alias("day")).drop("day")


def _topups(ledger: DataFrame, cfg: ReconConfig) -> DataFrame:
    return ledger.where(
        (F.col("comments") == cfg.recharge) & F.col("unique_identification_no").isNotNull()
    ).select(
        F.col("unique_identification_no").alias("request_id"),
        "ledger_txn_id", "amount_transferred", "transfer_date",
    )


def _within(credited: DataFrame, topups: DataFrame, before: dt.timedelta, after: dt.timedelta) -> DataFrame:
    """Pairs whose top-up lies from ``before`` ahead of the transfer to ``after`` it, inclusive."""
    moment = F.col("transfer_timestamp")
    return credited.join(topups, "request_id").where(
        F.col("transfer_date").between(moment - F.lit(before), moment + F.lit(after))
    )


def _days_around(rows: DataFrame, day, before: dt.timedelta, after: dt.timedelta) -> set[dt.date]:
    """Days with a moment from ``before`` ahead of the rows' days to ``after`` their end."""
    found = set()
    for (start,) in rows.select(day).distinct().collect():
        first = dt.datetime.combine(start, dt.time()) - before
        last = dt.datetime.combine(start, dt.time()) + 24 * HOUR + after
        found |= {first.date() + dt.timedelta(n) for n in range((last.date() - first.date()).days + 1)}
    return found


def take_in_partners(
    spark: SparkSession, tables_dir: str, work: str, before: dt.timedelta, after: dt.timedelta,
    cfg: ReconConfig = DEFAULT,
) -> None:
    """Read both streams' new files and store top-ups that have a credit within the time gap.

    A request whose notices name several days has a row for each; which one
    counts is decided when results are read.
    """

    def keep_matched(credits: DataFrame, topups: DataFrame) -> None:
        near = _within(credited_requests(credits), topups, before, after).select(topups.columns)
        merge_keyed(near, f"{work}/matched", TOPUP_DAY, DataFrame.distinct)

    def take_notices(notices: DataFrame, _: int) -> None:
        new = _credits(notices, cfg).persist()
        merged = merge_keyed(new, f"{work}/credits", TRANSFER_DAY, _merged_by_day)
        days = _days_around(new, TRANSFER_DAY, before, after)
        topups = read_keyed(notices.sparkSession, f"{work}/topups", days)
        if topups is not None:
            keep_matched(merged.join(new.select("request_id"), "request_id", "left_semi"), topups)
        new.unpersist()

    def take_ledger(ledger: DataFrame, _: int) -> None:
        new = _topups(ledger, cfg).persist()
        merge_keyed(new, f"{work}/topups", TOPUP_DAY, DataFrame.distinct)
        days = _days_around(new, TOPUP_DAY, after, before)
        credits = read_keyed(ledger.sparkSession, f"{work}/credits", days)
        if credits is not None:
            keep_matched(credits, new)
        new.unpersist()

    drain(spark, tables_dir, NOTICES, work, take_notices)
    drain(spark, tables_dir, LEDGER, work, take_ledger)


def _credited_and_matched(
    spark: SparkSession, work: str, cfg: ReconConfig
) -> tuple[DataFrame, DataFrame]:
    """All credited transfers so far, and the top-ups stored as matched."""
    credits = read_keyed(spark, f"{work}/credits")
    if credits is None:
        credits = _credits(spark.createDataFrame([], DDL[NOTICES]), cfg)
    matched = read_keyed(spark, f"{work}/matched")
    if matched is None:
        matched = _topups(spark.createDataFrame([], DDL[LEDGER]), cfg)
    return credited_requests(merge_credit_parts(credits)), matched


def matched_pairs(
    spark: SparkSession, tables_dir: str, work: str, cfg: ReconConfig = DEFAULT,
    before: dt.timedelta = HOUR, after: dt.timedelta = 24 * HOUR,
) -> DataFrame:
    """Pairs of a credited transfer and a top-up of its request within the time gap."""
    take_in_partners(spark, tables_dir, work, before, after, cfg)
    return _within(*_credited_and_matched(spark, work, cfg), before, after).select(
        "request_id",
        "ledger_txn_id",
        F.col("amount").alias("gateway_amount"),
        F.col("amount_transferred").alias("ledger_amount"),
        seconds_between("transfer_timestamp", "transfer_date").alias("lag_seconds"),
    )


def latest_time(spark: SparkSession, work: str) -> dt.datetime | None:
    """The latest moment that either stream has told of so far."""
    times = [
        rows.agg(F.max(column)).first()[0]
        for table, column in (("credits", "latest.received_at"), ("topups", "transfer_date"))
        if (rows := read_keyed(spark, f"{work}/{table}")) is not None
    ]
    return max((t for t in times if t is not None), default=None)


def unmatched_alerts(
    spark: SparkSession, tables_dir: str, work: str, cfg: ReconConfig = DEFAULT,
    within: dt.timedelta = HOUR / 2,
) -> DataFrame:
    """Raise alerts for credited transfers with no top-up within ``within``; return those that stand.

    A transfer is judged once the streams have passed its deadline. Its alert
    is then written to ``<work>/alerts`` once, in the version of the run that
    raised it, and never again. A top-up made later does not withdraw an
    alert; one made in time but delivered late takes it off the returned
    table, though not out of the alerts written.
    """
    none = dt.timedelta(0)
    take_in_partners(spark, tables_dir, work, none, within, cfg)
    credited, matched = _credited_and_matched(spark, work, cfg)
    in_time = _within(credited, matched, none, within).select("request_id")
    standing = credited.join(in_time, "request_id", "left_anti").select(
        "request_id", "client_id", "rail", "amount", "transfer_timestamp",
        (F.col("transfer_timestamp") + F.lit(within)).alias("alert_at"),
    ).where(F.col("alert_at") <= F.lit(latest_time(spark, work)).cast("timestamp_ntz"))
    raised = read_all_versions(spark, f"{work}/alerts")
    new = standing if raised is None else standing.join(raised, "request_id", "left_anti")
    write_version(new, f"{work}/alerts")
    return standing
