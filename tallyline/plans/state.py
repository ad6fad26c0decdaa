"""Keyed state tables kept current by merging new rows into them (upserts).

A table is split by a hash of its key. A merge combines the new rows with the
parts they fall in and writes only those anew; one that dies half-way leaves
the previous rows current.
Merges are associative reductions (sums and ordered ``min``), so applying
rows in any order or in any batching gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.operators.notices import latest_notice_order
from tallyline.sources.keyed import hashed, merge_keyed, read_keyed


# --------------------------------------------------------------- latest notice status


def _notice_candidates(notices: DataFrame, cfg: ReconConfig) -> DataFrame:
    return notices.where(F.col("request_id").isNotNull()).select(
        "request_id",
        F.lit(1).cast("bigint").alias("notices"),
        latest_notice_order(cfg).alias("best"),
    )


def _reduce_candidates(cands: DataFrame) -> DataFrame:
    return cands.groupBy("request_id").agg(
        F.sum("notices").alias("notices"), F.min("best").alias("best")
    )


LATEST_STATUS_COLUMNS = (
    "request_id", "client_id", "transfer_unique_no", "transfer_type", "status", "transfer_amt",
    "transfer_timestamp", "received_at", "notices",
)


def latest_status_view(state: DataFrame) -> DataFrame:
    return state.select(
        "request_id",
        *[F.col(f"best.{c}").alias(c) for c in LATEST_STATUS_COLUMNS[1:-1]],
        F.col("notices").cast("bigint").alias("notices"),
    )


def upsert_latest_status(
    spark: SparkSession, notices: DataFrame, root: str, cfg: ReconConfig = DEFAULT,
    parts: int = 64,
) -> DataFrame:
    """Merge a batch of notices into the latest-status table under ``root``.

    A request's row is replaced only by a notice that wins the ordering
    (later ``received_at``, then status precedence, later transfer time,
    smaller transfer number), so an older notice never overwrites a newer
    one. Returns the whole table in the report's columns.
    """
    batch = _reduce_candidates(_notice_candidates(notices, cfg))
    merge_keyed(batch, root, hashed("request_id", parts=parts), _reduce_candidates)
    table = read_keyed(spark, root)
    return latest_status_view(batch if table is None else table)
