"""Properties that hold whatever the data: splits, reruns, batching and partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag
from tallyline import jobs
from tallyline.plans import daily, state
from tallyline.sources import sinks
from tallyline.sources.tables import Tables

D1, D2, D3 = dt.date(2024, 1, 14), dt.date(2024, 1, 15), dt.date(2024, 1, 16)


def test_backfill_equals_union_of_single_days(spark, small_dir, tmp_path):
    ranged = jobs.run_recon_backfill(spark, small_dir, D1, D3, output_root=str(tmp_path / "r"))
    singles = []
    for day in (D1, D2, D3):
        for row in jobs.run_three_way_recon(spark, small_dir, day, str(tmp_path / "s")).collect():
            singles.append((day,) + tuple(row))
    assert bag(ranged.collect()) == bag(singles)


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    before = bag(jobs.run_recon_by_key(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = bag(jobs.run_recon_by_key(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_history_upsert_is_idempotent_and_order_free(spark, small_dir, tmp_path):
    a = jobs.run_recon_history_upsert(spark, small_dir, (D3, D1, D3), str(tmp_path / "a"))
    b = jobs.run_recon_history_upsert(spark, small_dir, (D1, D3), str(tmp_path / "b"))
    ranged = jobs.run_recon_backfill(spark, small_dir, D1, D1, output_root=str(tmp_path / "c"))
    ranged3 = jobs.run_recon_backfill(spark, small_dir, D3, D3, output_root=str(tmp_path / "d"))
    assert bag(a.collect()) == bag(b.collect()) == bag(ranged.collect() + ranged3.collect())


def test_rewriting_a_date_with_nothing_clears_it(spark, small_dir, tmp_path):
    root = str(tmp_path / "out")
    jobs.run_three_way_recon(spark, small_dir, D2, root)
    empty = jobs.run_three_way_recon(spark, small_dir, D2, root).limit(0)
    sinks.replace_date(empty, root, D2)
    assert sinks.read_date(spark, root, D2).count() == 0


def test_latest_status_upserts_in_batches_equal_one_pass(spark, small_dir, tmp_path):
    notices = Tables(spark, small_dir).notices
    one = bag(jobs.run_notification_latest_status(spark, small_dir, str(tmp_path / "one")).collect())
    root = str(tmp_path / "batches")
    parts = notices.randomSplit([0.3, 0.3, 0.4], seed=3)
    for part in reversed(parts):
        merged = state.upsert_latest_status(spark, part, root)
    assert bag(merged.collect()) == one


def test_backfill_restart_resumes_to_the_same_manifest(spark, small_dir, tmp_path):
    root = str(tmp_path / "daily")
    first = dt.date(2024, 1, 10)
    jobs.run_backfill_restart(spark, small_dir, first, first + dt.timedelta(days=1), root, 2)
    resumed = jobs.run_backfill_restart(spark, small_dir, first, first + dt.timedelta(days=4), root, 2)
    whole = jobs.run_backfill_restart(
        spark, small_dir, first, first + dt.timedelta(days=4), str(tmp_path / "whole"), 5
    )
    assert bag(resumed.collect()) == bag(whole.collect())
    assert resumed.count() == 5 * 5


def test_daily_run_refuses_a_date_without_statement_files(spark, small_dir, tmp_path):
    from tallyline.plans.daily import MissingStatementError

    with pytest.raises(MissingStatementError):
        jobs.run_daily_recon_run(spark, small_dir, dt.date(2030, 1, 2), str(tmp_path / "x"))
    assert not os.path.exists(tmp_path / "x")


def test_readers_see_only_finished_runs(spark, small_dir, tmp_path, monkeypatch):
    root = str(tmp_path / "daily")
    first = dt.date(2024, 1, 10)
    later = first + dt.timedelta(days=1)
    jobs.run_backfill_restart(spark, small_dir, first, first, root, 1)
    before = bag(daily.read_output(spark, root, "three_way_recon", (first, later)).collect())

    def stopped(*args):
        raise RuntimeError("stopped")

    # Both dates run again and stop between the outputs and the manifest.
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "write_version", stopped)
        with pytest.raises(RuntimeError):
            daily.run_chunk(spark, Tables(spark, small_dir), root, (first, later))
    assert bag(daily.read_output(spark, root, "three_way_recon", (first, later)).collect()) == before
    resumed = jobs.run_backfill_restart(spark, small_dir, first, later, root, 1)
    assert {r["business_date"] for r in resumed.collect()} == {first, later}


def test_a_failed_write_keeps_the_old_rows_and_blocks_nothing(spark, tmp_path):
    root = str(tmp_path)
    old = sinks.replace_date(spark.range(5), root, D2)
    failing = spark.range(0, 100, 1, 4).withColumn(
        "id", F.when(F.col("id") == 99, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="stop"):
        sinks.replace_date(failing, root, D2)
    assert sinks.read_date(spark, root, D2).count() == 5
    sinks.replace_date(spark.range(7), root, D2)
    assert sinks.read_date(spark, root, D2).count() == 7
    assert old.count() == 5


def test_an_earlier_result_outlives_a_run_over_other_tables(spark, small_dir, data_root):
    earlier = jobs.run_three_way_recon(spark, small_dir)
    rows = earlier.count()
    jobs.run_three_way_recon(spark, os.path.join(data_root, "sf0.01"))
    jobs.run_three_way_recon(spark, small_dir)
    assert earlier.count() == rows
