"""Joins that keep NULL join keys from piling into one task.

In a shuffled equi-join every row with a NULL key hashes to the same
partition, and NULL never matches, so at scale those rows only create a
hot task. Each side gets one more join key, ``_spread``: 0 for rows whose
keys are all present and a hash of the row for rows with a NULL key
(positive on the left, negative on the right). Present keys join as
before; NULL-key rows are spread over all partitions by their hash and
still match nothing, because their own key is NULL and the two sides'
spreads never coincide. Each input is planned once (no split-and-union).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = "_spread"


def _any_null(keys: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def spread_null_keys(df: DataFrame, keys: list[str], side: int, name: str = SPREAD) -> DataFrame:
    """Add the spreading key: 0, or for a row with a NULL key a hash signed by ``side``."""
    magnitude = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % F.lit(2**62) + 1
    return df.withColumn(name, F.when(_any_null(keys), magnitude * side).otherwise(F.lit(0)))


def full_outer_routed(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
) -> DataFrame:
    """``left FULL JOIN right ON left_keys = right_keys``; NULL keys never match.

    Column names of the two sides must be distinct.
    """
    if len(left_keys) != len(right_keys):
        raise ValueError("key lists differ in length")
    lhs = spread_null_keys(left, left_keys, 1, "_spread_l")
    rhs = spread_null_keys(right, right_keys, -1, "_spread_r")
    cond = reduce(
        lambda a, b: a & b,
        [lhs[lk] == rhs[rk] for lk, rk in zip(left_keys, right_keys)],
    ) & (lhs["_spread_l"] == rhs["_spread_r"])
    return lhs.join(rhs, cond, "full").drop("_spread_l", "_spread_r")


def anti_join_spread(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` rows with no ``right`` row on ``keys`` (a NULL key matches nothing)."""
    lhs = spread_null_keys(left, keys, 1)
    rhs = right.where(~_any_null(keys)).select(*keys).distinct().withColumn(SPREAD, F.lit(0))
    return lhs.join(rhs, [*keys, SPREAD], "left_anti").select(*left.columns)


def left_join_spread(
    left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str]
) -> DataFrame:
    """``left LEFT JOIN right``; left rows with a NULL key keep NULL right columns."""
    lhs = spread_null_keys(left, left_keys, 1, "_spread_l")
    rhs = right.withColumn("_spread_r", F.lit(0))
    cond = reduce(
        lambda a, b: a & b,
        [lhs[lk] == rhs[rk] for lk, rk in zip(left_keys, right_keys)],
    ) & (lhs["_spread_l"] == rhs["_spread_r"])
    return lhs.join(rhs, cond, "left").drop("_spread_l", "_spread_r")


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left", parts: int = 16
) -> DataFrame:
    """Join ``rows`` to a much smaller keyed ``table``, no key's rows in one task.

    A third of all rows may share one key. Each row goes to one of ``parts``
    parts of its key by a hash of its values (so a repeated task sends it the
    same way), and every table row is repeated once per part. Rows with a
    NULL key are spread alike and match nothing.

    Both sides are shuffled. Spark's size estimate counts neither the repeats nor
    what the table's files unpack to, so it may send a large table through the
    driver to every executor.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")
    repeated = table.withColumn(SPREAD, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn(SPREAD, part).join(repeated.hint("merge"), [*keys, SPREAD], how).drop(SPREAD)
