"""Reductions of the gateway notice log.

A transfer's notices share its ``request_id``; every reduction here is one
``groupBy(request_id)`` whose partial aggregates combine on the map side,
so each request id crosses the network once, as a single pre-reduced row
per map task. Picks such as "the earliest notice" are ``min`` / ``max``
over structs whose field order encodes the tie rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import epoch_micros

CREDITED_COLUMNS = (
    "request_id", "transfer_no", "client_id", "rail", "amount", "transfer_timestamp",
    "business_date", "notices", "final_status",
)


def status_rank(status: Column, cfg: ReconConfig = DEFAULT) -> Column:
    """Larger for a status that wins a tie on time (first in the precedence)."""
    n = len(cfg.status_precedence)
    rank = F.lit(0)
    for i, name in enumerate(cfg.status_precedence):
        rank = F.when(status == name, F.lit(n - i)).otherwise(rank)
    return rank


def nulls_last(c: Column) -> list[Column]:
    """Struct fields that order ``c`` ascending with NULL after every value."""
    return [c.isNull(), c]


def credit_parts(notices: DataFrame, cfg: ReconConfig = DEFAULT, *also_by: Column) -> DataFrame:
    """What a set of notices says about each request, in a form that merges.

    ``merge_credit_parts`` combines the parts of any number of sets, so live
    jobs can reduce each arrival on its own. ``also_by`` keeps a request's
    parts apart by further columns.
    """
    credited = F.col("status") == cfg.credited
    first_notice = F.struct(
        F.col("transfer_timestamp"),
        *nulls_last(F.col("client_id")),
        *nulls_last(F.col("transfer_type")),
    )
    latest = F.struct(
        F.col("received_at"),
        status_rank(F.col("status"), cfg).alias("rank"),
        F.col("status"),
    )
    return notices.groupBy("request_id", *also_by).agg(
        F.count_if(credited).alias("notices"),
        F.max(F.when(credited, F.col("transfer_amt"))).alias("amount"),
        F.min(F.when(credited, first_notice)).alias("first"),
        F.min(F.when(credited, F.col("transfer_unique_no"))).alias("transfer_no"),
        F.max(latest).alias("latest"),
    )


def merge_credit_parts(parts: DataFrame, *also_by: Column) -> DataFrame:
    """One part per request (and ``also_by``) from the parts of several sets of notices."""
    return parts.groupBy("request_id", *also_by).agg(
        F.sum("notices").alias("notices"),
        F.max("amount").alias("amount"),
        F.min("first").alias("first"),
        F.min("transfer_no").alias("transfer_no"),
        F.max("latest").alias("latest"),
    )


def credited_requests(parts: DataFrame) -> DataFrame:
    """The credited transfers among requests given as one part each."""
    return parts.where(F.col("notices") > 0).select(
        "request_id",
        "transfer_no",
        F.col("first.client_id").alias("client_id"),
        F.col("first.transfer_type").alias("rail"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        F.col("first.transfer_timestamp").alias("transfer_timestamp"),
        F.to_date(F.col("first.transfer_timestamp")).alias("business_date"),
        F.col("notices").cast("bigint").alias("notices"),
        F.col("latest.status").alias("final_status"),
    )


def credited_transfers(notices: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """One clean row per credited gateway transfer.

    A credited transfer is a request with at least one CREDITED notice. Its
    amount is the largest CREDITED amount, its time the earliest CREDITED
    transfer time, and its client and rail those of that earliest notice
    (ties: smallest client, then rail, NULL last). ``transfer_no`` is the
    smallest non-NULL transfer number of its CREDITED notices, ``notices``
    their count, and ``final_status`` the status of its latest-received
    notice of any status, ties broken by the configured precedence.
    """
    return credited_requests(credit_parts(notices, cfg))


def latest_notice_order(cfg: ReconConfig = DEFAULT) -> Column:
    """Struct whose ``min`` is a request's latest notice, carrying its columns.

    Order: latest ``received_at``, then the status precedence (unknown
    statuses after the configured ones), then the latest transfer time,
    then the smallest transfer number with NULL last; notices still tied
    prefer non-NULL client, rail and amount. Descending keys are negated,
    so one ``min`` decides, whatever order or batching the notices come in.
    """
    def nn(name: str) -> list[Column]:
        return [F.col(name).isNull().alias(f"{name}_null"), F.col(name).alias(name)]

    return F.struct(
        (-epoch_micros("received_at")).alias("latest_received_first"),
        (-status_rank(F.col("status"), cfg)).alias("status_order"),
        F.col("status").alias("status"),
        (-epoch_micros("transfer_timestamp")).alias("latest_transfer_first"),
        *nn("transfer_unique_no"),
        *nn("client_id"),
        *nn("transfer_type"),
        *nn("transfer_amt"),
        F.col("transfer_timestamp").alias("transfer_timestamp"),
        F.col("received_at").alias("received_at"),
    )
