"""The daily reconciliation run and its restartable backfill.

A run covers a chunk of business dates (one date for the daily run) and
produces five outputs: the statement log, the three-way reconciliation,
the bank debit/credit summary, the rail extremes and the control totals.
Each output is computed for the whole chunk by one Spark job (every key
carries the date) and written to a folder of that run's own.

Only after all five outputs are written does the chunk's *manifest* name
the run for each of its dates, with the row counts. Readers follow the
manifest, so they see all five outputs of a date from one finished run: the
earlier one until a rerun is complete, then the new one. A restart redoes
the first incomplete chunk and carries on.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, DateRange, ReconConfig
from tallyline.functions.dates import business_date_for_run
from tallyline.plans import recon, reports, statement
from tallyline.sources import sinks
from tallyline.sources.statement_files import read_days
from tallyline.sources.tables import Tables

OUTPUTS = (
    "statement_log", "three_way_recon", "debit_credit_summary", "rail_extremes", "control_totals",
)
MANIFEST_COLUMNS = ("output", "business_date", "row_count")
MANIFEST_SCHEMA = "output STRING, business_date DATE, row_count BIGINT, run STRING"


class MissingStatementError(RuntimeError):
    """No statement file exists for a business date that is to be run."""


def _manifest(spark: SparkSession, root: str, days: tuple[dt.date, ...]) -> DataFrame:
    """Per date and output, the row count and folder of the newest finished run."""
    written = sinks.versions(spark, f"{root}/manifest")
    if not written:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    rows = spark.read.option("basePath", f"{root}/manifest").parquet(*written)
    return (
        rows.where(F.col("business_date").between(days[0], days[-1]))
        .groupBy("output", "business_date")
        .agg(F.max_by(F.struct("row_count", "run"), "version").alias("newest"))
        .select("output", "business_date", "newest.*")
    )


def completed_dates(spark: SparkSession, root: str, days: tuple[dt.date, ...]) -> set[dt.date]:
    """Dates of ``days`` that a finished run covers."""
    done = _manifest(spark, root, days).select("business_date").distinct().collect()
    return {row["business_date"] for row in done} & set(days)


def dates_with_statements(
    lines: DataFrame, days: tuple[dt.date, ...], cfg: ReconConfig = DEFAULT
) -> set[dt.date]:
    """Which of ``days`` have at least one statement file (a small aggregate)."""
    lo, hi = days[0].strftime("%Y/%m/%d"), (days[-1] + dt.timedelta(days=1)).strftime("%Y/%m/%d")
    path = F.col("source_path")
    found = (
        lines.where((path >= lo) & (path < hi))
        .select("source_path")
        .distinct()
        .where(statement.dated_file())
        .select(statement.folder_date().alias("d"))
        .distinct()
        .collect()
    )
    return {row["d"] for row in found} & set(days)


def run_chunk(
    spark: SparkSession, t: Tables, root: str, days: tuple[dt.date, ...],
    cfg: ReconConfig = DEFAULT, statement_root: str | None = None,
) -> None:
    """Produce the five outputs for a chunk of consecutive dates, then its manifest.

    The statement comes from the files under ``statement_root``, if given,
    and otherwise from the lines table.
    """
    first, last = days[0], days[-1]
    run = f"run_{uuid.uuid4().hex}"

    def written(output: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{output}/run={run}"
        rows.hint("rebalance", F.col("report_date")).write.parquet(path)
        return spark.read.parquet(path)

    lines = _statement_lines(spark, t, days, cfg, statement_root)
    # Later reports read the log as written, as the daily job always has.
    log = written("statement_log", statement.statement_log_by_day(lines, first, last, cfg))
    by_day = recon.three_way_recon(
        t.ledger, t.holders, t.notices, t.settlements, first, last, cfg
    ).withColumnRenamed("business_date", "report_date")
    outputs = {
        "statement_log": log,
        "three_way_recon": written("three_way_recon", by_day),
        "debit_credit_summary": written(
            "debit_credit_summary", reports.debit_credit_summary_by_day(log, cfg)
        ),
        "rail_extremes": written(
            "rail_extremes", reports.rail_extremes_by_day(t.notices, first, last, cfg)
        ),
        "control_totals": written(
            "control_totals",
            reports.control_totals_by_day(spark, t.ledger, log, t.notices, first, last, cfg),
        ),
    }
    per_date = functools.reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(name).alias("output"), "report_date").count()
        for name, rows in outputs.items()
    ])
    counts = {(row["output"], row["report_date"]): row["count"] for row in per_date.collect()}
    rows = [(name, day, counts.get((name, day), 0), run) for day in days for name in OUTPUTS]
    sinks.write_version(spark.createDataFrame(rows, MANIFEST_SCHEMA), f"{root}/manifest")


def _statement_lines(
    spark: SparkSession, t: Tables, days: tuple[dt.date, ...], cfg: ReconConfig,
    statement_root: str | None,
) -> DataFrame:
    return read_days(spark, statement_root, days, cfg) if statement_root else t.statement_lines


def read_manifest(spark: SparkSession, root: str, days: tuple[dt.date, ...]) -> DataFrame:
    return _manifest(spark, root, days).select(*MANIFEST_COLUMNS)


def read_output(
    spark: SparkSession, root: str, output: str, days: tuple[dt.date, ...]
) -> DataFrame:
    """An output's rows for the completed dates of ``days``, each from its newest finished run."""
    current = _manifest(spark, root, days).where(F.col("output") == output).select(
        F.col("business_date").alias("report_date"), "run"
    )
    runs = [row["run"] for row in current.select("run").distinct().collect()]
    if not runs:
        raise FileNotFoundError(f"no finished run under {root} covers these dates")
    rows = spark.read.option("basePath", f"{root}/{output}").parquet(
        *[f"{root}/{output}/run={run}" for run in runs]
    )
    # One row per date: small enough for every executor.
    return rows.join(F.broadcast(current), ["report_date", "run"], "left_semi").drop("run")


def daily_recon_run(
    spark: SparkSession, tables_dir: str, run_date: dt.date, root: str,
    cfg: ReconConfig = DEFAULT, statement_root: str | None = None,
) -> DataFrame:
    """Run the five outputs for the business date of ``run_date`` (the day before).

    Fails before writing anything when the business date has no statement
    file. Returns the manifest of the date.
    """
    day = business_date_for_run(run_date)
    t = Tables(spark, tables_dir)
    lines = _statement_lines(spark, t, (day,), cfg, statement_root)
    if day not in dates_with_statements(lines, (day,), cfg):
        raise MissingStatementError(f"no statement file for {day}")
    run_chunk(spark, t, root, (day,), cfg, statement_root)
    return read_manifest(spark, root, (day,))


def backfill(
    spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date, root: str,
    chunk_days: int = 31, cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Run every date of a range, resuming after the last completed chunk.

    Dates already in the manifest are skipped; the rest run in chunks of
    ``chunk_days`` consecutive dates. Stopping at any moment and calling
    again with the same arguments ends with the same outputs and manifest
    as one uninterrupted run. A date without a statement file still gets
    its outputs (an empty statement log), so no date is left out.
    """
    days = DateRange(first, last).days
    t = Tables(spark, tables_dir)
    done = completed_dates(spark, root, days)
    todo = [d for d in days if d not in done]
    chunk: list[dt.date] = []
    for day in todo:
        if chunk and (day - chunk[-1]).days != 1 or len(chunk) == chunk_days:
            run_chunk(spark, t, root, tuple(chunk), cfg)
            chunk = []
        chunk.append(day)
    if chunk:
        run_chunk(spark, t, root, tuple(chunk), cfg)
    return read_manifest(spark, root, days)


def history_upsert(
    spark: SparkSession, tables_dir: str, days: list[dt.date], root: str,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Merge three_way_recon's rows of each date run into a history table.

    Each run replaces exactly its date's rows (an empty result clears
    them), so runs in any order and with repeats leave the history equal to
    a backfill of the distinct dates. Returns the whole history.
    """
    t = Tables(spark, tables_dir)
    for day in days:
        rows = recon.three_way_recon(t.ledger, t.holders, t.notices, t.settlements, day, day, cfg)
        sinks.replace_date(rows.drop("business_date"), root, day, column="business_date")
    return sinks.read_parts(spark, root, "business_date").select(
        F.col("business_date").cast("date").alias("business_date"), *recon.RECON_COLUMNS
    )
