"""Running totals and positions within large ordered groups, without hot tasks.

A window over a whole group (say, the hub wallet's month) runs in one task
however big the group is. Here a group is cut into blocks, say one per hour:
a window inside each block gives the within-block running figures, and a
window over one row per block gives the totals of all earlier blocks, which
are added back. The result equals the single-window one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def blocked_running_sum(
    df: DataFrame,
    group: list[str],
    block: Column,
    order: list[Column | str],
    value: str,
    sum_name: str,
    position_name: str,
) -> DataFrame:
    """Add a running sum of ``value`` and a 1-based position within ``group``.

    ``block`` must be constant within a run of the order (e.g. the hour of
    the ordering timestamp), so that blocks follow each other in order.
    Within-block figures and block totals are windows over the same
    (group, block) partitioning, so the input is shuffled once; the block
    totals (one row per block) are accumulated by a window per group.
    """
    blocked = df.withColumn("_block", block)
    in_block_order = Window.partitionBy(*group, "_block").orderBy(*order)
    in_block = in_block_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_block = Window.partitionBy(*group, "_block")
    runs = (
        blocked.withColumn("_run_sum", F.sum(value).over(in_block))
        .withColumn("_run_n", F.row_number().over(in_block_order))
        .withColumn("_block_sum", F.sum(value).over(whole_block))
        .withColumn("_block_n", F.count(F.lit(1)).over(whole_block))
    )
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = runs.where(F.col("_run_n") == 1).select(
        *group,
        "_block",
        F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_block_n").over(before), F.lit(0)).alias("_n_before"),
    )
    return (
        runs.join(offsets, [*group, "_block"])
        .withColumn(sum_name, F.col("_sum_before") + F.col("_run_sum"))
        .withColumn(position_name, (F.col("_n_before") + F.col("_run_n")).cast("bigint"))
        .drop("_block", "_run_sum", "_run_n", "_sum_before", "_n_before", "_block_sum", "_block_n")
    )
