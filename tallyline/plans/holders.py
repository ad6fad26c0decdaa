"""Wallet-holder mapping: current owner, conflicts and linked-entity clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import epoch_micros
from tallyline.operators.asof import as_of_join
from tallyline.operators.components import connected_components

HOLDER_COLUMNS = (
    "ret_wallet_id", "retailer_id", "retailer_name", "agent_code", "mobile_no", "state_code",
    "kyc_status", "onboarded_on", "updated_at",
)


def holder_current_mapping(holders: DataFrame) -> DataFrame:
    """One current row per wallet from the versioned holder table.

    The latest ``updated_at`` wins; ties go to the smallest retailer id,
    then the smallest name, NULL last. ``versions`` counts the wallet's
    distinct rows. One ``groupBy(wallet)`` with a ``min`` over an ordered
    struct (the time negated so that the latest sorts first).
    """
    order = F.struct(
        (-epoch_micros("updated_at")).alias("latest_first"),
        F.col("retailer_id").isNull().alias("retailer_missing"),
        F.col("retailer_id").alias("retailer_id"),
        F.col("retailer_name").isNull().alias("name_missing"),
        F.col("retailer_name").alias("retailer_name"),
        *[c for c in HOLDER_COLUMNS if c not in ("ret_wallet_id", "retailer_id", "retailer_name")],
    )
    best = holders.groupBy("ret_wallet_id").agg(
        F.min(order).alias("w"),
        F.count_distinct(F.struct(*HOLDER_COLUMNS)).alias("versions"),
    )
    return best.select(
        "ret_wallet_id",
        F.col("w.retailer_id").alias("retailer_id"),
        F.col("w.retailer_name").alias("retailer_name"),
        F.col("w.agent_code").alias("agent_code"),
        F.col("w.mobile_no").alias("mobile_no"),
        F.col("w.state_code").alias("state_code"),
        F.col("w.kyc_status").alias("kyc_status"),
        F.col("w.onboarded_on").alias("onboarded_on"),
        F.col("w.updated_at").alias("updated_at"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def topup_owner_at_credit(
    ledger: DataFrame, holders: DataFrame, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Every wallet top-up with the retailer who owned the wallet when it was credited.

    The owner is that of the wallet's latest version at or before the credit (versions of one
    time: smallest retailer, NULL last). A top-up older than all versions of its wallet, or of
    an unknown wallet, has no owner and no ``version_at``. Amounts are neither lost nor doubled.
    """
    versions = holders.groupBy(
        F.col("ret_wallet_id").alias("retailer_wallet_id"), F.col("updated_at").alias("version_at")
    ).agg(F.min("retailer_id").alias("retailer_id"))
    tops = ledger.where(F.col("comments") == cfg.recharge).select(
        "ledger_txn_id", "retailer_wallet_id", "transfer_date", "amount_transferred"
    )
    return as_of_join(tops, versions, ["retailer_wallet_id"], "transfer_date", "version_at").select(
        *tops.columns, "retailer_id", "version_at"
    )


def wallet_mapping_conflicts(holders: DataFrame) -> DataFrame:
    """Wallets whose rows name at least two retailers (NULL counting as one)."""
    has_null = F.max(F.col("retailer_id").isNull())
    agg = holders.groupBy("ret_wallet_id").agg(
        F.count_distinct("retailer_id").alias("named"),
        has_null.alias("has_null"),
        F.sort_array(F.collect_set("retailer_id")).alias("retailer_list"),
        F.count(F.lit(1)).alias("holder_rows"),
        F.max("updated_at").alias("last_updated_at"),
    )
    retailers = (F.col("named") + F.col("has_null").cast("int")).cast("bigint")
    return agg.where(retailers >= 2).select(
        "ret_wallet_id",
        retailers.alias("retailers"),
        "retailer_list",
        "has_null",
        F.col("holder_rows").cast("bigint").alias("holder_rows"),
        "last_updated_at",
    )


NODE_TYPES = (
    ("wallet", "ret_wallet_id"),
    ("retailer", "retailer_id"),
    ("agent", "agent_code"),
    ("mobile", "mobile_no"),
)


def retailer_entity_clusters(holders: DataFrame) -> DataFrame:
    """Wallets, retailers, agents and mobiles linked through holder rows.

    Node key is ``type:value``. A row links all its nodes; linking each to
    the row's wallet node gives the same components with fewer edges. A
    cluster is keyed by its smallest node key.
    """
    wallet_key = F.concat(F.lit("wallet:"), F.col("ret_wallet_id"))
    edges = reduce(
        DataFrame.unionByName,
        [
            holders.where(F.col(col).isNotNull()).select(
                wallet_key.alias("src"), F.concat(F.lit(f"{kind}:"), F.col(col)).alias("dst")
            )
            for kind, col in NODE_TYPES
        ],
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.count_if(F.col("node").startswith("wallet:")).alias("wallets"),
    )
    return labels.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("node_type"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("node_id"),
        F.col("component").alias("cluster_key"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
        F.col("wallets").cast("bigint").alias("wallets"),
    )


def retailer_agents(current: DataFrame) -> DataFrame:
    """The collecting agent of each retailer: smallest agent code of its current rows."""
    return (
        current.where(F.col("retailer_id").isNotNull() & F.col("agent_code").isNotNull())
        .groupBy("retailer_id")
        .agg(F.min("agent_code").alias("aggent_id"))
    )
