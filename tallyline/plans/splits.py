"""Settlement amounts explained by a pair of an agent's transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join
from tallyline.operators.settlements import distinct_settlements
from tallyline.plans.holders import holder_current_mapping, retailer_agents

MONEY = "decimal(38,2)"


def split_credit_matching(
    credited: DataFrame, holders: DataFrame, settlements: DataFrame, window_days: int = 1
) -> DataFrame:
    """Match settlements no single transfer explains to two transfers adding up to them.

    A distinct settlement is explained by a single transfer when one of its
    agent's credited transfers carries its RRN and its amount. Every other
    settlement is searched against pairs of the agent's *unsettled* credited
    transfers (those no single settlement explains: leftovers are matched
    against leftovers) dated from ``window_days`` before its value date to
    the value date, whose amounts add up to it. The search is a two-sum:
    each candidate first transfer gives the amount still missing, and an
    equi-join on (agent, amount) finds the second. Both sides are the
    exceptions of a day, so the work stays small even for the hub agent,
    and no pairs of an agent's transfers are enumerated.

    One row per unexplained settlement: the pair with the smallest request
    ids when one exists (``status`` 'pair'), else 'unmatched'; ``pairs`` is
    the number of pairs that add up.
    """
    agents = retailer_agents(holder_current_mapping(holders))
    owners = agents.withColumnRenamed("retailer_id", "client_id")
    transfers = lookup_join(credited, owners, ["client_id"], "inner").select(
        "aggent_id", "request_id", "transfer_no", "business_date", "amount"
    ).where(F.col("amount").isNotNull())
    dist = distinct_settlements(settlements).select("rrn_num", "aggent_id", "amount", "value_date")
    single = transfers.select(
        "aggent_id", F.col("transfer_no").alias("rrn_num"), "amount"
    ).distinct()
    unsettled = transfers.join(
        dist.select("aggent_id", F.col("rrn_num").alias("transfer_no"), "amount"),
        ["aggent_id", "transfer_no", "amount"],
        "left_anti",
    )
    open_rows = dist.join(single, ["aggent_id", "rrn_num", "amount"], "left_anti").withColumn(
        "settlement_id", F.xxhash64("rrn_num", "aggent_id", "amount", "value_date")
    )
    days = open_rows.select(
        "settlement_id", "aggent_id", F.col("amount").alias("target"),
        F.explode(F.sequence(F.date_sub("value_date", window_days), F.col("value_date")))
        .alias("business_date"),
    )
    first = days.join(
        unsettled.select("aggent_id", "business_date",
                         F.col("request_id").alias("first_request"),
                         F.col("amount").alias("first_amount")),
        ["aggent_id", "business_date"],
    ).withColumn("need", (F.col("target") - F.col("first_amount")).cast("decimal(18,2)"))
    second = unsettled.select(
        "aggent_id", F.col("business_date").alias("second_date"),
        F.col("request_id").alias("second_request"), F.col("amount").alias("need"),
    )
    window_ok = F.col("second_date").between(
        F.date_sub(F.col("value_date"), window_days), F.col("value_date")
    )
    pairs = (
        first.join(second, ["aggent_id", "need"])
        .join(open_rows.select("settlement_id", "value_date"), "settlement_id")
        .where(window_ok)
        .where(F.col("first_request") < F.col("second_request"))
        .groupBy("settlement_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.min(F.struct("first_request", "second_request")).alias("best"),
        )
    )
    return open_rows.join(pairs, "settlement_id", "left").select(
        "rrn_num", "aggent_id", "amount", "value_date",
        F.col("best.first_request").alias("first_request_id"),
        F.col("best.second_request").alias("second_request_id"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.when(F.col("pairs").isNotNull(), "pair").otherwise("unmatched").alias("status"),
    )
