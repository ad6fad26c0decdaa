"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or a notebook calls. Each reads the
tables it needs, builds the plan from ``tallyline.plans`` and returns the
result DataFrame; jobs whose purpose is to keep a table current also write
it (under the session's shared folder unless an output root is given) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import (
    DEFAULT,
    DEFAULT_BUSINESS_DATE,
    DEFAULT_FIRST_DATE,
    DEFAULT_LAST_DATE,
    ReconConfig,
)
from tallyline.operators.notices import credited_transfers
from tallyline.plans import analytics, breaks, holders, lifecycle, recon, reports, state, statement, wallets
from tallyline.session import apply_runtime_defaults, output_folder, run_folder, shared_dir
from tallyline.sources import sinks
from tallyline.sources.statement_files import lines_of_files
from tallyline.sources.tables import Tables


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_runtime_defaults(spark)
    shared_dir(spark)
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- statement


def run_statement_ingest(
    spark: SparkSession,
    tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Type D's statement files into the statement log and write it for D.

    The log replaces D's earlier rows; D's quarantined lines are written
    beside it. Returns the log as written.
    """
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "statement_log", tables_dir, cfg)
    day_files = statement.one_copy_per_file(
        statement.files_of_day(t.statement_lines, business_date, cfg)
    )
    typed = statement.typed_lines(day_files, cfg)
    sinks.replace_date(statement.quarantined(typed), root + "_quarantine", business_date)
    return sinks.replace_date(statement.product_lines(typed, cfg), root, business_date)


def _statement_log(
    spark: SparkSession, tables_dir: str, business_date: dt.date, cfg: ReconConfig
) -> DataFrame:
    """D's statement log as last written; D's files are ingested only if there is none."""
    root = output_folder(spark, "statement_log", tables_dir, cfg)
    log = sinks.read_date(spark, root, business_date)
    return run_statement_ingest(spark, tables_dir, business_date, cfg=cfg) if log is None else log


def _write_statement_table(typed: DataFrame, root: str) -> DataFrame:
    """Write typed lines by file date and return those that typed cleanly.

    Lines that failed to type go to the table's ``quarantined=true`` half
    with their first bad field, so every line is typed and written once.
    """
    marked = typed.withColumn("quarantined", F.col("failed_field").isNotNull())
    table = sinks.write_version(marked, root, ("quarantined", "file_date"))
    return table.where(~F.col("quarantined"))


def run_statement_backfill_ingest(
    spark: SparkSession, tables_dir: str, output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Type every statement file into one table partitioned by file date."""
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "statement_table", tables_dir)
    typed = statement.typed_lines(statement.one_copy_per_file(t.statement_lines), cfg)
    return _write_statement_table(typed, root).select(
        "file_date", "line_no", *statement.LOG_COLUMNS
    )


def run_statement_csv_ingest(
    spark: SparkSession, tables_dir: str, output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Load the bank's CSV files, as delivered, into a typed table by file date."""
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "statement_csv_table", tables_dir)
    lines = lines_of_files(statement.one_copy_per_file(t.statement_files))
    return _write_statement_table(statement.typed_lines(lines, cfg), root).select(
        "source_path", "file_date", F.col("line_no").cast("bigint").alias("record_no"),
        *statement.LOG_COLUMNS,
    )


def run_statement_line_quarantine(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return statement.line_quarantine(_tables(spark, tables_dir).statement_lines, cfg)


def run_narration_decode(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return statement.narration_decode(_tables(spark, tables_dir).statement_lines, cfg)


def run_statement_file_select(
    spark: SparkSession, tables_dir: str,
    run_date: dt.date = DEFAULT_BUSINESS_DATE + dt.timedelta(days=1),
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    from tallyline.functions.dates import business_date_for_run

    day = business_date_for_run(run_date)
    return statement.file_selection(_tables(spark, tables_dir).statement_lines, day, cfg)


def run_statement_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statement.redelivered_files(_tables(spark, tables_dir).statement_lines)


def run_statement_balance_breaks(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return statement.balance_breaks(_tables(spark, tables_dir).statement_lines, cfg)


def run_product_code_mix(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return statement.product_code_mix(statement.statement_backfill(t.statement_lines, cfg), cfg)


# ---------------------------------------------------------------- reconciliation


def run_three_way_recon(
    spark: SparkSession,
    tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Reconcile D and write the result, replacing D's earlier rows."""
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "three_way_recon", tables_dir)
    df = recon.three_way_recon(
        t.ledger, t.holders, t.notices, t.settlements, business_date, business_date, cfg
    )
    return sinks.replace_date(df, root, business_date).select(*recon.RECON_COLUMNS)


def run_recon_by_key(
    spark: SparkSession, tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE, cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recon.recon_by_key(
        t.ledger, t.notices, t.settlements, business_date, business_date, cfg
    ).select(*recon.RECON_BY_KEY_COLUMNS)


def run_break_daily_rollup(
    spark: SparkSession, tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE, last: dt.date = DEFAULT_LAST_DATE,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    by_key = recon.recon_by_key(t.ledger, t.notices, t.settlements, first, last, cfg)
    return recon.break_daily_rollup(by_key)


def run_recon_backfill(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Reconcile every date of a range in one job, written partitioned by date."""
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "recon_backfill", tables_dir)
    df = recon.three_way_recon(t.ledger, t.holders, t.notices, t.settlements, first, last, cfg)
    return sinks.write_version(df, root, ("business_date",)).select(
        "business_date", *recon.RECON_COLUMNS
    )


def run_recon_restatement(
    spark: SparkSession, tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE, last: dt.date = DEFAULT_LAST_DATE,
    run_after: dt.timedelta = dt.timedelta(days=1, hours=6), cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """How each date's reconciliation differs from its daily run, as data arrived late.

    ``run_after`` is the time from the start of a business date to its daily run.
    """
    t = _tables(spark, tables_dir)
    sources = (t.ledger, t.holders, t.notices, t.settlements, first, last, cfg)
    return recon.recon_restatement(
        recon.three_way_recon(*sources, run_after=run_after), recon.three_way_recon(*sources)
    )


# ---------------------------------------------------------------- daily reports


def run_debit_credit_summary(
    spark: SparkSession,
    tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Bank summary of D from D's statement log, written for D."""
    _tables(spark, tables_dir)
    log = _statement_log(spark, tables_dir, business_date, cfg)
    root = output_root or output_folder(spark, "debit_credit_summary", tables_dir)
    summary = reports.debit_credit_summary(log, business_date, cfg)
    return sinks.replace_date(summary, root, business_date).select(*reports.SUMMARY_COLUMNS)


def run_rail_extremes(
    spark: SparkSession,
    tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "rail_extremes", tables_dir)
    extremes = reports.rail_extremes(t.notices, business_date, None, cfg)
    return sinks.replace_date(extremes, root, business_date).select(*reports.EXTREMES_COLUMNS)


def run_rail_extremes_mtd(
    spark: SparkSession, tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE, cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    return reports.rail_extremes_mtd(_tables(spark, tables_dir).notices, business_date, cfg)


def run_control_totals(
    spark: SparkSession,
    tables_dir: str,
    business_date: dt.date = DEFAULT_BUSINESS_DATE,
    bank_date: dt.date | None = None,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    log = _statement_log(spark, tables_dir, business_date, cfg)
    root = output_root or output_folder(spark, "control_totals", tables_dir)
    df = reports.control_totals(t.ledger, log, t.notices, business_date, bank_date, cfg)
    return sinks.replace_date(df, root, business_date).select(*reports.CONTROL_COLUMNS)


def run_control_totals_complete(
    spark: SparkSession, tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE, last: dt.date = DEFAULT_LAST_DATE,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    log = statement.statement_log_by_day(t.statement_lines, first, last, cfg)
    return reports.control_totals_complete(spark, t.ledger, log, t.notices, first, last, cfg)


def run_debit_credit_daily(
    spark: SparkSession, tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE, last: dt.date = DEFAULT_LAST_DATE,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    log = statement.statement_log_by_day(t.statement_lines, first, last, cfg)
    return reports.debit_credit_daily(log, first, last, cfg)


def run_credited_transfers(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return credited_transfers(_tables(spark, tables_dir).notices, cfg)


# ---------------------------------------------------------------- breaks


def _credited(t: Tables, cfg: ReconConfig, reused: bool = False) -> DataFrame:
    """Credited transfers; materialised once in the shared folder when a job
    reads them in several branches, so the notices are reduced only once."""
    df = credited_transfers(t.notices, cfg)
    return df.checkpoint(eager=True) if reused else df


def run_gateway_without_ledger(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.gateway_without_ledger(_credited(t, cfg), t.ledger, cfg)


def run_ledger_without_gateway(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.ledger_without_gateway(t.ledger, t.notices, cfg)


def run_lost_reference_matches(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    lacking = breaks.gateway_without_ledger(_credited(t, cfg), t.ledger, cfg)
    current = holders.holder_current_mapping(t.holders)
    return breaks.lost_reference_matches(lacking, t.ledger, current, cfg=cfg)


def run_credit_without_bank(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.credit_without_bank(_credited(t, cfg), t.settlements)


def run_bank_without_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.bank_without_gateway(t.settlements, t.notices)


def run_amount_mismatch_breaks(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.amount_mismatch_breaks(_credited(t, cfg), t.ledger, cfg)


def run_cross_day_matches(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.cross_day_matches(_credited(t, cfg), t.ledger, cfg)


def run_break_aging(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_LAST_DATE,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.break_aging(_credited(t, cfg), t.ledger, as_of, cfg)


def run_returned_without_reversal(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.returned_without_reversal(t.notices, t.ledger, cfg)


def run_client_mismatch(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    current = holders.holder_current_mapping(t.holders)
    return breaks.client_mismatch(_credited(t, cfg), t.ledger, current, cfg)


def run_double_credit_detection(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return breaks.double_credit_detection(_tables(spark, tables_dir).ledger, cfg)


def run_loan_reversal_pairs(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return breaks.loan_reversal_pairs(_tables(spark, tables_dir).ledger, cfg)


def run_orphan_ledger_wallets(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return breaks.orphan_ledger_wallets(t.ledger, t.holders, cfg)


def run_label_daily_totals(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return breaks.label_daily_totals(_tables(spark, tables_dir).ledger, cfg)


# ---------------------------------------------------------------- analytics


def run_retailer_daily_topups(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.retailer_daily_topups(_credited(_tables(spark, tables_dir), cfg))


def run_top_retailers_monthly(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.top_retailers_monthly(_credited(_tables(spark, tables_dir), cfg))


def run_hourly_rail_volume(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.hourly_rail_volume(_credited(_tables(spark, tables_dir), cfg))


def run_agent_daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.agent_daily_settlement(_tables(spark, tables_dir).settlements)


def run_monthly_source_rollup(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return analytics.monthly_source_rollup(_credited(t, cfg), t.ledger, t.settlements, cfg)


def run_wallet_topup_running_total(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.wallet_topup_running_total(_tables(spark, tables_dir).ledger, cfg)


def run_notification_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.notification_delay_profile(_tables(spark, tables_dir).notices)


def run_retailer_topup_velocity(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.retailer_topup_velocity(_credited(_tables(spark, tables_dir), cfg))


def run_rail_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rail_daily_totals(_tables(spark, tables_dir).notices)


def run_approx_distinct_payers(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.approx_distinct_payers(_tables(spark, tables_dir).notices, cfg)


def run_approx_amount_quantiles(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.approx_amount_quantiles(_credited(_tables(spark, tables_dir), cfg))


def run_heavy_hitter_clients(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    return analytics.heavy_hitter_clients(_credited(_tables(spark, tables_dir), cfg))


def run_audit_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    return analytics.audit_sample(_credited(_tables(spark, tables_dir), cfg, reused=True), fraction, seed)


def run_duplicate_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_notifications(_tables(spark, tables_dir).notices)


def run_rrn_agent_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rrn_agent_fanout(_tables(spark, tables_dir).settlements)


def run_statement_vs_settlement(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    backfill = statement.statement_backfill(t.statement_lines, cfg)
    return analytics.statement_vs_settlement(backfill, t.settlements, cfg)


def run_notification_latest_status(
    spark: SparkSession, tables_dir: str, output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Upsert every notice into a new latest-status state table and return it."""
    t = _tables(spark, tables_dir)
    root = output_root or run_folder(spark, "notification_latest_status")
    return state.upsert_latest_status(spark, t.notices, root, cfg)


# ---------------------------------------------------------------- holders


def run_holder_current_mapping(
    spark: SparkSession, tables_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the current wallet-holder mapping, replacing the previous one."""
    t = _tables(spark, tables_dir)
    root = output_root or output_folder(spark, "holder_current_mapping", tables_dir)
    return sinks.write_version(holders.holder_current_mapping(t.holders), root)


def run_topup_owner_at_credit(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    return holders.topup_owner_at_credit(t.ledger, t.holders, cfg)


def run_wallet_mapping_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.wallet_mapping_conflicts(_tables(spark, tables_dir).holders)


def run_retailer_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holders.retailer_entity_clusters(_tables(spark, tables_dir).holders)


# ---------------------------------------------------------------- daily pipeline


def run_daily_recon_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: dt.date = DEFAULT_BUSINESS_DATE + dt.timedelta(days=1),
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
    statement_root: str | None = None,
) -> DataFrame:
    """The daily entry point: business date = run date - 1, five outputs, manifest.

    With ``statement_root``, the statement is read from the bank's CSV files
    in the dated folder tree below it instead of the lines table.
    """
    from tallyline.plans import daily

    _tables(spark, tables_dir)
    root = output_root or run_folder(spark, "daily_recon")
    return daily.daily_recon_run(spark, tables_dir, run_date, root, cfg, statement_root)


def run_backfill_restart(
    spark: SparkSession,
    tables_dir: str,
    first: dt.date = DEFAULT_FIRST_DATE,
    last: dt.date = DEFAULT_LAST_DATE,
    output_root: str | None = None,
    chunk_days: int = 31,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Run the daily job over a range, resuming after completed dates; returns the manifest."""
    from tallyline.plans import daily

    _tables(spark, tables_dir)
    root = output_root or run_folder(spark, "daily_recon")
    manifest = daily.backfill(spark, tables_dir, first, last, root, chunk_days, cfg)
    return manifest.select("business_date", "output", "row_count")


HISTORY_RUNS = (
    dt.date(2024, 1, 16), dt.date(2024, 1, 15), dt.date(2024, 1, 16), dt.date(2024, 1, 17),
)


def run_recon_history_upsert(
    spark: SparkSession,
    tables_dir: str,
    days: tuple[dt.date, ...] = HISTORY_RUNS,
    output_root: str | None = None,
    cfg: ReconConfig = DEFAULT,
) -> DataFrame:
    """Merge each date's reconciliation into a history table, in the order given."""
    from tallyline.plans import daily

    _tables(spark, tables_dir)
    root = output_root or run_folder(spark, "recon_history")
    return daily.history_upsert(spark, tables_dir, list(days), root, cfg)


# ---------------------------------------------------------------- streaming
#
# Each live job below runs its stream over everything available now (a
# restartable run with its own checkpoint under the shared folder) and
# returns the resulting table.

def run_notification_stream_dedup(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    from tallyline.sources.tables import NOTICES
    from tallyline.streaming import notices as live
    from tallyline.streaming.common import run_until_drained, stream_table

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "notification_stream_dedup")
    run_until_drained(
        live.start_dedup(stream_table(spark, tables_dir, NOTICES), f"{work}/out", f"{work}/chk")
    )
    return spark.read.parquet(f"{work}/out").select(*live.NOTICE_COLUMNS)


def run_notification_stream_totals(
    spark: SparkSession, tables_dir: str, work: str | None = None, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.sources.tables import NOTICES
    from tallyline.streaming import notices as live
    from tallyline.streaming.common import run_until_drained, stream_table

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "notification_stream_totals")
    counted = run_until_drained(live.start_counted(
        stream_table(spark, tables_dir, NOTICES), f"{work}/counted", f"{work}/chk_counted", cfg
    ))
    live.record_watermark(spark, counted, f"{work}/watermark")
    run_until_drained(live.start_late(
        stream_table(spark, tables_dir, NOTICES), f"{work}/late", f"{work}/chk_late", cfg
    ))
    return live.stream_totals_view(spark, f"{work}/counted", f"{work}/late")


def run_rolling_rail_volume(
    spark: SparkSession, tables_dir: str, work: str | None = None, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.streaming import notices as live

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "rolling_rail_volume")
    return live.rolling_volume(live.live_credits(spark, tables_dir, work, cfg))


def run_ledger_gateway_stream_match(
    spark: SparkSession, tables_dir: str, work: str | None = None, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.streaming import matching

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "ledger_gateway_stream_match")
    return matching.matched_pairs(spark, tables_dir, work, cfg)


def run_unmatched_credit_alerts(
    spark: SparkSession, tables_dir: str, work: str | None = None, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.streaming import matching

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "unmatched_credit_alerts")
    return matching.unmatched_alerts(spark, tables_dir, work, cfg)


def run_settlement_stream_merge(
    spark: SparkSession, tables_dir: str, work: str | None = None
) -> DataFrame:
    from tallyline.streaming import ingest

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "settlement_stream_merge")
    return ingest.merge_settlements(spark, tables_dir, work)


def run_statement_stream_ingest(
    spark: SparkSession, tables_dir: str, work: str | None = None, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.streaming import ingest

    _tables(spark, tables_dir)
    work = work or run_folder(spark, "statement_stream_ingest")
    return ingest.ingested_statements(ingest.ingest_statements(spark, tables_dir, work, cfg))


def run_fifo_settlement_allocation(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.plans.allocation import fifo_settlement_allocation

    t = _tables(spark, tables_dir)
    return fifo_settlement_allocation(_credited(t, cfg, reused=True), t.holders, t.settlements)


# ---------------------------------------------------------------- behaviour


def run_topup_anomaly_scores(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.plans.behaviour import topup_anomaly_scores

    return topup_anomaly_scores(_credited(_tables(spark, tables_dir), cfg, reused=True))


def run_retailer_segments(
    spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.plans.behaviour import retailer_segments

    return retailer_segments(_credited(_tables(spark, tables_dir), cfg, reused=True), cfg.rails, k, seed)


def run_daily_volume_forecast(
    spark: SparkSession, tables_dir: str, horizon: int = 7, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.plans.behaviour import daily_volume_forecast

    return daily_volume_forecast(_credited(_tables(spark, tables_dir), cfg), horizon)


def run_split_credit_matching(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    from tallyline.plans.splits import split_credit_matching

    t = _tables(spark, tables_dir)
    return split_credit_matching(_credited(t, cfg, reused=True), t.holders, t.settlements)


def run_transfer_lifecycle(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Trace every notified transfer through all four systems."""
    t = _tables(spark, tables_dir)
    typed = statement.statement_backfill(t.statement_lines, cfg)
    return lifecycle.transfer_lifecycle(t.notices, t.ledger, typed, t.settlements, cfg)


def run_wallet_monthly_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every wallet its monthly account statement."""
    return wallets.wallet_monthly_statement(_tables(spark, tables_dir).ledger)


def run_statement_credit_without_notice(
    spark: SparkSession, tables_dir: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    t = _tables(spark, tables_dir)
    backfill = statement.statement_backfill(t.statement_lines, cfg)
    return breaks.statement_credit_without_notice(backfill, t.notices, cfg)
