"""One-to-one matching of two sides by candidates taken in a fixed order.

Taking candidates one after the other, best first, is a sequential job. The
same pairs come out in rounds: a candidate that is the best one left for both
its sides is taken whatever else happens, so each round takes all of these at
once and drops what they rule out. Every round takes at least the best
candidate left, so the rounds end, usually after a few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def match_in_order(candidates: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """The candidates accepted when taken by ascending ``order`` while both sides are free.

    ``left`` and ``right`` name the columns with the two sides' keys, which are never NULL.
    ``order`` and the two keys together tell all candidates apart; the keys break ties.
    Returns (left, right).
    """
    rank = F.struct(*dict.fromkeys([*order, left, right])).alias("_rank")
    rest = candidates.select(left, right, rank).checkpoint()
    taken = []
    while not rest.isEmpty():
        best = rest.groupBy(left).agg(F.min("_rank").alias("_rank")).drop(left)
        both = best.join(rest.groupBy(right).agg(F.min("_rank").alias("_rank")).drop(right), "_rank")
        taken.append(both.select(f"_rank.{left}", f"_rank.{right}").checkpoint())
        rest = (
            rest.join(taken[-1].select(left), left, "left_anti")
            .join(taken[-1].select(right), right, "left_anti").checkpoint()
        )
    return reduce(DataFrame.unionByName, taken, candidates.select(left, right).limit(0))
