"""Live jobs over the gateway notice stream.

Event times are zone-less in the data; watermarks work on instants, so
each job converts with ``to_event_time`` (UTC wall clock) and converts
back on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import day_end, from_event_time, to_event_time
from tallyline.operators.notices import credit_parts, credited_requests, merge_credit_parts
from tallyline.sources.sinks import write_version
from tallyline.sources.tables import DDL, NOTICES
from tallyline.streaming.common import batch_writer, read_latest, take_in

NOTICE_COLUMNS = [c.split()[0] for c in DDL[NOTICES].split(", ")]


def dedup_notices(notices: DataFrame, horizon: str = "2 days") -> DataFrame:
    """The notice stream without exact repeats (every column equal, NULL equal).

    A repeat shares its ``received_at`` with the original, so with the
    stream in ``received_at`` order the seen-notice state only has to be
    kept for ``horizon`` behind the newest notice; the watermark evicts it
    after that. A retry with a new ``received_at`` is a different notice.
    """
    return (
        notices.withColumn("_ev", to_event_time("received_at"))
        .withWatermark("_ev", horizon)
        .dropDuplicates([*NOTICE_COLUMNS, "_ev"])
        .drop("_ev")
    )


def start_dedup(notices: DataFrame, out: str, checkpoint: str, horizon: str = "2 days"):
    """Deliver the deduplicated stream to a Parquet folder, exactly once."""
    return (
        dedup_notices(notices, horizon)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(out)
    )


def on_time_credits(notices: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """CREDITED notices tagged with their day, deadline and whether they are on time.

    A notice is on time when received at most 24 hours after the end of its
    transfer's calendar day.
    """
    day = F.to_date("transfer_timestamp")
    deadline = day_end(F.date_add(day, 1))
    return notices.where(F.col("status") == cfg.credited).select(
        "request_id",
        day.alias("business_date"),
        F.col("transfer_type").alias("rail"),
        "transfer_amt",
        "received_at",
        (F.col("received_at") <= deadline).alias("on_time"),
        to_event_time(deadline).alias("deadline"),
    )


def start_counted(
    notices: DataFrame, root: str, checkpoint: str, cfg: ReconConfig = DEFAULT,
    lateness: str = "50 hours",
):
    """Each request's first on-time credited notice, kept current in ``root``.

    First = earliest ``received_at``, ties to the larger amount (NULL last),
    then the rail (NULL last) and the earlier transfer day. The key
    carries the notice's deadline, and the watermark on it (the newest
    deadline seen, less ``lateness``) drops a request's state once no
    on-time notice of its day can still arrive. A request whose notices
    name different days has one row per day here; the view keeps its first.
    """
    first = F.min(
        F.struct(
            "received_at",
            F.col("transfer_amt").isNull().alias("amt_null"),
            (-F.col("transfer_amt")).alias("neg_amt"),
            F.col("rail").isNull().alias("rail_null"),
            "rail",
            "business_date",
            "transfer_amt",
        )
    )
    counted = (
        on_time_credits(notices, cfg)
        .where("on_time")
        .withWatermark("deadline", lateness)
        .groupBy("request_id", "deadline")
        .agg(first.alias("f"))
        .select(
            "request_id",
            from_event_time("deadline").alias("deadline"),
            F.col("f.received_at").alias("received_at"),
            F.col("f.business_date").alias("business_date"),
            F.col("f.rail").alias("rail"),
            F.col("f.transfer_amt").alias("transfer_amt"),
        )
    )
    return (
        counted.writeStream.outputMode("update")
        .foreachBatch(batch_writer(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_late(notices: DataFrame, root: str, checkpoint: str, cfg: ReconConfig = DEFAULT):
    """Running count of credited notices dropped as late, per (day, rail)."""
    late = (
        on_time_credits(notices, cfg)
        .where(~F.col("on_time"))
        .groupBy("business_date", "rail")
        .agg(F.count(F.lit(1)).alias("late_dropped"))
    )
    return (
        late.writeStream.outputMode("update")
        .foreachBatch(batch_writer(root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_totals_view(spark: SparkSession, counted_root: str, late_root: str) -> DataFrame:
    """Per (day, rail): counted transfers, their amount and notices dropped as late."""
    per_day = read_latest(
        spark, counted_root, ["request_id", "deadline"],
        "request_id STRING, deadline TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "business_date DATE, rail STRING, transfer_amt DECIMAL(18,2)",
    )
    first = F.min(F.struct(
        "received_at",
        F.col("transfer_amt").isNull().alias("amt_null"),
        (-F.col("transfer_amt")).alias("neg_amt"),
        F.col("rail").isNull().alias("rail_null"),
        "rail",
        "business_date",
        "transfer_amt",
    ))
    counted = per_day.groupBy("request_id").agg(first.alias("f")).select(
        "f.business_date", "f.rail", "f.transfer_amt"
    )
    late = read_latest(
        spark, late_root, ["business_date", "rail"],
        "business_date DATE, rail STRING, late_dropped BIGINT",
    )
    totals = counted.groupBy("business_date", "rail").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("transfer_amt").alias("amount")
    )
    keys = (totals["business_date"].eqNullSafe(late["business_date"])) & (
        totals["rail"].eqNullSafe(late["rail"])
    )
    joined = totals.join(late, keys, "full")
    return joined.select(
        F.coalesce(totals["business_date"], late["business_date"]).alias("business_date"),
        F.coalesce(totals["rail"], late["rail"]).alias("rail"),
        F.coalesce(F.col("transfers"), F.lit(0)).cast("bigint").alias("transfers"),
        F.col("amount").cast("decimal(38,2)").alias("amount"),
        F.coalesce(F.col("late_dropped"), F.lit(0)).cast("bigint").alias("late_dropped"),
    )


def live_credits(
    spark: SparkSession, tables_dir: str, work: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """The credited transfers of all notices that have arrived so far."""
    parts = take_in(spark, tables_dir, NOTICES, work, lambda notices: credit_parts(notices, cfg))
    return credited_requests(merge_credit_parts(parts))


def rolling_volume(
    credited: DataFrame, length: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Sliding credited volume per rail.

    Windows start at every quarter hour of the transfer clock and cover
    [start, start + 1 hour).
    """
    return (
        credited.groupBy(F.window(to_event_time("transfer_timestamp"), length, slide).alias("w"), "rail")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount"))
        .select(
            from_event_time("w.start").alias("window_start"),
            from_event_time("w.end").alias("window_end"),
            "rail",
            "transfers",
            F.col("amount").cast("decimal(38,2)").alias("amount"),
        )
    )


def record_watermark(spark: SparkSession, query, folder: str) -> str | None:
    """Store the event-time watermark a finished run reached (ISO text, UTC)."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    write_version(spark.createDataFrame([(mark,)], "watermark STRING"), folder)
    return mark


def final_days(totals: DataFrame, watermark: str | None) -> DataFrame:
    """Rows of days whose on-time window has closed by ``watermark``.

    A day's last on-time notice can arrive until the end of the next day;
    once the counted stream's watermark has passed that deadline the day's
    counted transfers and amount cannot change any more (late notices can
    still add to ``late_dropped``).
    """
    if watermark is None:
        return totals.limit(0)
    closes = F.date_add("business_date", 2).cast("timestamp_ntz")
    mark = F.lit(watermark[:19].replace("T", " ")).cast("timestamp_ntz")
    return totals.where(closes <= mark)
