"""As-of joins: each row with the version of its key that held at the row's time.

Rows and versions are laid on one time line per key, and a window carries the
latest version forward. So nothing is compared pair by pair, and a key with
many versions costs no more than one with few. A hot key's rows are split by a
hash into parts, each with a copy of the key's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, parts: int = 16
) -> DataFrame:
    """Add to each of ``rows`` the latest of ``versions`` with ``since`` at or before ``at``.

    ``versions`` has ``keys``, ``since`` and other columns, none of which ``rows`` has, and one
    row per key and time. Rows without such a version, or with a NULL key or time, keep NULL in
    its columns; every row comes out once.
    """
    values = [c for c in versions.columns if c not in keys]
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int").alias("_part")
    kept = rows.select(
        *keys, part, F.col(at).alias("_time"), F.struct(*rows.columns).alias("_row")
    )
    known = versions.dropna(subset=[*keys, since]).select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"),
        F.col(since).alias("_time"), F.struct(*values).alias("_version"),
    )
    # A version sorts before the rows of its own time, and holds for them.
    line = Window.partitionBy(*keys, "_part").orderBy("_time", F.col("_row").isNotNull())
    latest = F.last("_version", ignorenulls=True).over(
        line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        kept.unionByName(known, allowMissingColumns=True)
        .withColumn("_version", latest)
        .where(F.col("_row").isNotNull())
        .select("_row.*", *[F.col("_version")[c].alias(c) for c in values])
    )
