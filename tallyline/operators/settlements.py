"""Reductions of the bank settlement feed.

The feed reloads some rows a day later (identical but for ``loaded_at``).
A *settlement* is one distinct (rrn_num, aggent_id, amount, value_date),
NULL equal to NULL, which is what ``groupBy`` on those four columns gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTLEMENT_KEY = ("rrn_num", "aggent_id", "amount", "value_date")


def distinct_settlements(settlements: DataFrame) -> DataFrame:
    """One row per settlement with ``loads`` (rows it had) and ``last_loaded_at``."""
    return settlements.groupBy(*SETTLEMENT_KEY).agg(
        F.count(F.lit(1)).alias("loads"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
