"""First-in, first-out allocation of each agent's settlements to its transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.intervals import interval_overlaps
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import blocked_running_sum
from tallyline.operators.settlements import distinct_settlements
from tallyline.plans.holders import holder_current_mapping, retailer_agents

MONEY = "decimal(38,2)"


def fifo_settlement_allocation(
    credited: DataFrame, holders: DataFrame, settlements: DataFrame, bucket_width: int = 100_000
) -> DataFrame:
    """Which settlement money covers which transfer, first in, first out, per agent.

    A transfer's agent is its client's agent in the current holder mapping.
    Per agent, transfers in (time, request) order and distinct settlements
    in (value date, RRN NULL last, amount) order each tile a running total;
    transfer i covers (T_i - a_i, T_i] and settlement j (S_j - s_j, S_j].
    Every overlapping pair is one row, ``allocated`` its overlap. Running
    totals are computed in blocks within a day and pairs found by bucketed
    equi-joins, so the hub agent is spread over many tasks.
    """
    agents = retailer_agents(holder_current_mapping(holders))
    transfers = (
        lookup_join(
            credited, agents.withColumnRenamed("retailer_id", "client_id"), ["client_id"], "inner"
        )
        .select(
            "aggent_id", "request_id", "transfer_timestamp",
            F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY).alias("t_amount"),
        )
    )
    t_run = blocked_running_sum(
        transfers, ["aggent_id"], F.date_trunc("hour", "transfer_timestamp"),
        ["transfer_timestamp", "request_id"], "t_amount", "t_end", "_t_pos",
    ).select(
        "aggent_id", "request_id",
        (F.col("t_end") - F.col("t_amount")).alias("t_start"), "t_end",
    )
    dist = distinct_settlements(settlements).select(
        "aggent_id", "rrn_num", "value_date", F.col("amount").cast(MONEY).alias("s_amount")
    )
    # Blocks follow the order below: a day's settlements by the first digits of their RRN.
    no_rrn, first_digits = F.col("rrn_num").isNull(), F.coalesce(F.substring("rrn_num", 1, 5), F.lit(""))
    s_run = blocked_running_sum(
        dist, ["aggent_id"], F.struct("value_date", no_rrn.alias("no_rrn"), first_digits.alias("digits")),
        ["value_date", F.col("rrn_num").asc_nulls_last(), "s_amount"], "s_amount", "s_end", "_s_pos",
    ).select(
        "aggent_id", "rrn_num", "value_date",
        (F.col("s_end") - F.col("s_amount")).alias("s_start"), "s_end",
    )
    pairs = interval_overlaps(
        t_run, s_run, "aggent_id", ("t_start", "t_end"), ("s_start", "s_end"), bucket_width
    )
    return pairs.select(
        "aggent_id", "request_id", "rrn_num", "value_date",
        F.col("overlap").cast(MONEY).alias("allocated"),
    )
