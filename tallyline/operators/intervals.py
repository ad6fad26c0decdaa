"""Overlaps between two tilings of a number line, per group, without a range join.

Each side's rows are consecutive intervals (start, end] along a running
total. Both sides are cut into buckets of fixed width on that line; an
interval is listed in every bucket it touches, and two intervals meet by
an equi-join on (group, bucket). A pair is kept only in the bucket holding
the start of its overlap, so each overlapping pair comes out once. Work
per task is bounded by the bucket width, not by the size of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, start: str, end: str, width: int) -> DataFrame:
    first = F.floor(F.col(start) / width).cast("bigint")
    last = F.floor(F.col(end) / width).cast("bigint")
    return df.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def interval_overlaps(
    left: DataFrame,
    right: DataFrame,
    group: str,
    left_bounds: tuple[str, str],
    right_bounds: tuple[str, str],
    width: int,
) -> DataFrame:
    """All (left, right) pairs of the same group whose intervals overlap.

    Adds ``overlap_start`` and ``overlap`` (its positive length). Column
    names of the two sides must differ apart from ``group``.
    """
    ls, le = left_bounds
    rs, re_ = right_bounds
    lb = _bucketed(left, ls, le, width)
    rb = _bucketed(right, rs, re_, width)
    joined = lb.join(rb, [group, "_bucket"])
    start = F.greatest(F.col(ls), F.col(rs))
    stop = F.least(F.col(le), F.col(re_))
    return (
        joined.withColumn("overlap_start", start)
        .withColumn("overlap", stop - start)
        .where(F.col("overlap") > 0)
        .where(F.floor(F.col("overlap_start") / width).cast("bigint") == F.col("_bucket"))
        .drop("_bucket")
    )
