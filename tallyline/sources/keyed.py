"""Tables kept current by merging new rows into the parts they fall in.

A table is split by a rule on its rows, such as their day or a hash of their
key. A merge reads and rewrites only the parts that new rows fall in, so its
cost follows the new rows and not the table. Each part's newest complete
version is its current one; a merge that dies half-way changes nothing.

``reduce`` combines stored and new rows by key. Live jobs merge a batch again
if it is replayed after a failure, so there its result must not change when
the same rows come twice (sets, ``min`` and ``max``, but no sums).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.sinks import matching_paths, versions, write_version

PART = "part"


def hashed(*keys: str, parts: int = 64) -> Column:
    """A rule that spreads keys evenly; ``parts`` stays fixed for the life of a table."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def current_parts(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each part's current rows, by the part's name."""
    complete = set(versions(spark, root))
    found = matching_paths(spark, f"{root}/version=*/{PART}=*")
    return {p.rsplit("=", 1)[1]: p for p in found if p.rsplit("/", 1)[0] in complete}


def read_keyed(spark: SparkSession, root: str, only: Iterable | None = None) -> DataFrame | None:
    """Current rows of the table, or of the parts named in ``only``; None where there are none."""
    parts = current_parts(spark, root)
    names = parts if only is None else {str(name) for name in only} & parts.keys()
    return spark.read.parquet(*[parts[name] for name in sorted(names)]) if names else None


def write_parts(rows: DataFrame, root: str, rule: Column) -> DataFrame:
    """Replace the parts that ``rows`` fall in by them; returns them as written."""
    return write_version(rows.withColumn(PART, rule.cast("string")), root, (PART,)).drop(PART)


def merge_keyed(
    rows: DataFrame, root: str, rule: Column, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``rows`` into the table; returns all current rows of the parts they fall in."""
    touched = [r[0] for r in rows.select(rule.cast("string")).distinct().collect()]
    stored = read_keyed(rows.sparkSession, root, touched)
    return write_parts(reduce(rows if stored is None else stored.unionByName(rows)), root, rule)
