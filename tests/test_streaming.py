"""Live jobs: restarts over input arriving in several files give the one-pass result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpers import bag, duckdb_rows
from tallyline import jobs
from tallyline.plans.sql import reference_sql
from tallyline.sources.sinks import read_current
from tallyline.sources.tables import NOTICES
from tallyline.streaming import notices as live
from tallyline.streaming.common import run_until_drained, stream_table


def _split_table(spark, tables_dir, name, folder, parts=4):
    """Deliver the notices as ``parts`` files, in ``received_at`` order."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    df = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at")))
    target = os.path.join(folder, f"{name}.parquet")
    for i in range(1, parts + 1):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(target)
        yield i


def test_dedup_survives_restarts(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    for _ in _split_table(spark, small_dir, NOTICES, src):
        stream = stream_table(spark, src, NOTICES, max_files_per_trigger=1)
        run_until_drained(live.start_dedup(stream, out, chk))
    got = bag(spark.read.parquet(out).select(*live.NOTICE_COLUMNS).collect())
    want = bag(duckdb_rows(small_dir, reference_sql("notification_stream_dedup")))
    assert got == want


def test_stream_totals_match_reference_after_split_arrival(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    work = str(tmp_path / "work")
    for _ in _split_table(spark, small_dir, NOTICES, src):
        pass
    got = bag(jobs.run_notification_stream_totals(spark, src, work).collect())
    want = bag(duckdb_rows(small_dir, reference_sql("notification_stream_totals")))
    assert got == want


def test_days_reported_final_keep_their_counted_figures(spark, small_dir, tmp_path):
    src = str(tmp_path / "src")
    work = str(tmp_path / "work")
    parts = _split_table(spark, small_dir, NOTICES, src, parts=4)
    next(parts)
    next(parts)
    early = jobs.run_notification_stream_totals(spark, src, work)
    mark = read_current(spark, f"{work}/watermark").first()["watermark"]
    final_early = {
        (r["business_date"], r["rail"]): (r["transfers"], r["amount"])
        for r in live.final_days(early, mark).collect()
    }
    assert final_early
    for _ in parts:
        pass
    full = {
        (r["business_date"], r["rail"]): (r["transfers"], r["amount"])
        for r in jobs.run_notification_stream_totals(spark, src, work).collect()
    }
    for key, value in final_early.items():
        assert full[key] == value, key
