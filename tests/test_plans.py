"""Physical plans: date filters reach the Parquet scans, reads are pruned, no Python UDFs."""

from __future__ import annotations

import datetime as dt

from tallyline import jobs
from tallyline.plans import recon, reports, statement
from tallyline.sources.tables import Tables

D = dt.date(2024, 1, 15)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recon_date_filters_are_pushed_to_the_scans(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(recon.three_way_recon(t.ledger, t.holders, t.notices, t.settlements, D))
    assert "PushedFilters: [IsNotNull(transfer_date), GreaterThanOrEqual(transfer_date" in plan
    assert "GreaterThanOrEqual(transfer_timestamp" in plan
    assert "GreaterThanOrEqual(value_date" in plan or "EqualTo(value_date" in plan


def test_statement_day_reads_only_its_folder(spark, small_dir):
    t = Tables(spark, small_dir)
    plan = _plan(statement.statement_log(t.statement_lines, D))
    assert "StringStartsWith(source_path,2024/01/15/)" in plan


def test_control_totals_read_each_source_once_and_prune_columns(spark, small_dir):
    t = Tables(spark, small_dir)
    log = statement.statement_log(t.statement_lines, D)
    plan = _plan(reports.control_totals(t.ledger, log, t.notices, D))
    # Ledger and notices once each; statement lines twice, one pass reading only
    # source_path to pick one copy of each file.
    assert plan.count("FileScan parquet") == 4
    assert plan.count("ReadSchema: struct<source_path:string>") == 1
    assert "ReadSchema: struct<amount_transferred:decimal(18,2),comments:string,transfer_date" in plan


def test_no_python_udf_in_any_plan(spark, small_dir):
    names = [
        "three_way_recon", "recon_by_key", "statement_backfill_ingest", "rail_extremes",
        "retailer_topup_velocity", "wallet_topup_running_total", "audit_sample",
        "notification_delay_profile", "fifo_settlement_allocation",
    ]
    for name in names:
        plan = _plan(getattr(jobs, f"run_{name}")(spark, small_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_top_retailers_limits_rows_before_the_shuffle(spark, small_dir):
    df = jobs.run_top_retailers_monthly(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
