"""Output tables whose rows are replaced without ever being at risk.

An output is a folder of immutable versions. A run writes a new version
under a name of its own and Spark's ``_SUCCESS`` marker makes it current;
nothing is deleted or overwritten. A write that dies half-way leaves the
earlier rows current and does not stand in the way of the next run, and a
DataFrame read from an earlier version stays readable.

Tables kept per date or per batch hold one such folder per part,
``<root>/<column>=<value>``, so replacing a part leaves all others alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATE_COLUMN = "report_date"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, in name order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the complete versions in ``folder`` (itself a glob or a path), oldest first."""
    return [p.rsplit("/", 1)[0] for p in matching_paths(spark, f"{folder}/version=*/_SUCCESS")]


def write_version(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the current version of ``folder`` and return it as written.

    With ``partition_by``, rows are first rebalanced on those columns, so the
    number of files follows the amount of data, not tasks times partitions.
    """
    spark = df.sparkSession
    found = versions(spark, folder)
    number = int(found[-1].rsplit("version=", 1)[1].split("_")[0]) + 1 if found else 0
    path = f"{folder}/version={number:08d}_{uuid.uuid4().hex}"
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_current(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current version of ``folder``, or None before its first complete write."""
    found = versions(spark, folder)
    return spark.read.parquet(found[-1]) if found else None


def read_all_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of every complete version, for outputs whose runs only add rows."""
    found = versions(spark, folder)
    return spark.read.parquet(*found) if found else None


def partition_path(root: str, value: dt.date | int, column: str = DATE_COLUMN) -> str:
    return f"{root.rstrip('/')}/{column}={value}"


def replace_date(
    df: DataFrame, root: str, day: dt.date, column: str = DATE_COLUMN
) -> DataFrame:
    """Replace the rows of one date with ``df`` (which holds only that date).

    A column named like the folder key is dropped, as the folder holds it.
    An empty ``df`` clears the date. Returns the rows as written.
    """
    return write_version(df.drop(column), partition_path(root, day, column))


def read_date(
    spark: SparkSession, root: str, day: dt.date, column: str = DATE_COLUMN
) -> DataFrame | None:
    """One date's current rows without the date column, or None if it was never written."""
    return read_current(spark, partition_path(root, day, column))


def read_parts(spark: SparkSession, root: str, column: str = DATE_COLUMN) -> DataFrame | None:
    """The current rows of every part of a table, with the part's key as ``column``."""
    current = {p.rsplit("/", 1)[0]: p for p in versions(spark, partition_path(root, "*", column))}
    if not current:
        return None
    return spark.read.option("basePath", root).parquet(*current.values()).drop("version")
