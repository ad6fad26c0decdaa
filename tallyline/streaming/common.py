"""Streaming sources and sinks shared by the live jobs.

Sources read an input table folder as a file stream, so new files landing
in it are picked up incrementally. Each micro-batch's rows go to a folder
of that batch, and a batch replayed after a restart replaces its own rows
instead of adding to them (exactly once, with the checkpoint).

``take_in`` keeps per batch only rows that merge by key, so its result does
not depend on how or in what order the input arrived, however late. Jobs
that drop late rows on purpose aggregate in update mode and read back each
key's newest row with ``read_latest``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources.sinks import partition_path, read_parts, write_version
from tallyline.sources.tables import DDL


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, schema: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """An input table as a stream of its Parquet files.

    ``<tables_dir>/<name>.parquet`` may be a folder of files (new files are
    new data) or a single file, which is then matched by name in its folder.
    """
    reader = spark.readStream.schema(schema or DDL[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def batch_writer(
    root: str, reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's reduced rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(reduce(batch), partition_path(root, batch_id, "batch"))

    return write


def drain(
    spark: SparkSession, tables_dir: str, name: str, work: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Hand a table's new files to ``handle`` in batches; the checkpoint is kept under ``work``."""
    run_until_drained(
        stream_table(spark, tables_dir, name)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint_{name}")
        .trigger(availableNow=True)
        .start()
    )


def take_in(
    spark: SparkSession, tables_dir: str, name: str, work: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a table's new files and return the reduced rows of all batches so far.

    ``reduce`` runs on each micro-batch. What it returns is kept under
    ``work`` with the stream's checkpoint; nothing is held in memory between
    batches, and no row is ever too late.
    """
    drain(spark, tables_dir, name, work, batch_writer(f"{work}/{name}", reduce))
    parts = read_parts(spark, f"{work}/{name}", "batch")
    return reduce(spark.createDataFrame([], DDL[name])) if parts is None else parts.drop("batch")


def read_latest(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row written by the newest batch (NULL keys compare equal)."""
    rows = read_parts(spark, root, "batch")
    if rows is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in rows.columns if c != "batch"]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch").alias("r")
    )
    return latest.select(*keys, "r.*").select(*cols)


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
