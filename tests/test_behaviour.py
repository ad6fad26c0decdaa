"""Behaviour jobs: anomaly scores by brute force, forecast by round trip and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyline import jobs
from tallyline.plans.behaviour import daily_rail_volume, forecast_backtest, retailer_segments


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def credited(spark, tables):
    return jobs.run_credited_transfers(spark, tables)


def test_anomaly_scores_match_brute_force(spark, tables, credited):
    by_client, want = defaultdict(list), {}
    for r in credited.collect():
        if r["client_id"] is not None and r["amount"] and r["amount"] > 0:
            by_client[r["client_id"]].append(r)
        else:
            want[r["request_id"]] = None
    assert want
    for client, items in by_client.items():
        for r in items:
            others = [o for o in items if o["request_id"] != r["request_id"]]
            if len(others) < 5:
                want[r["request_id"]] = None
                continue
            xs = [math.log(float(o["amount"])) for o in others]
            mean = sum(xs) / len(xs)
            std = math.sqrt(max(sum(x * x for x in xs) / len(xs) - mean * mean, 0.0))
            x = math.log(float(r["amount"]))
            z = (x - mean) / std if std > 1e-9 else 0.0
            hour = sum(o["transfer_timestamp"].hour == r["transfer_timestamp"].hour for o in others)
            rail = sum(o["rail"] == r["rail"] for o in others)
            want[r["request_id"]] = abs(z) + 2 * (1 - hour / len(others)) + 2 * (1 - rail / len(others))
    got = {r["request_id"]: r["score"] for r in jobs.run_topup_anomaly_scores(spark, tables).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None
        else:
            assert got[key] == pytest.approx(value, rel=1e-6, abs=1e-6)


def test_forecast_is_the_weekday_mean_of_the_last_four_weeks(spark, tables, credited):
    daily = {(r["rail"], r["business_date"]): r["transfers"] for r in daily_rail_volume(credited).collect()}
    end = max(day for _, day in daily)
    got = jobs.run_daily_volume_forecast(spark, tables).collect()
    assert Counter(r["rail"] for r in got) == {rail: 7 for rail, _ in daily}
    for r in got:
        same = [v for (rail, day), v in daily.items()
                if rail == r["rail"] and end - dt.timedelta(days=28) < day <= end
                and day.weekday() == r["forecast_date"].weekday()]
        assert r["transfers_forecast"] == pytest.approx(sum(same) / len(same))
        assert end < r["forecast_date"] <= end + dt.timedelta(days=7)


def test_forecast_held_out_error_is_small_on_busy_rails(spark, credited):
    cutoff = dt.date(2024, 3, 17)
    rows = forecast_backtest(credited, cutoff).collect()
    busy = {r["rail"] for r in rows if r["mean_actual"] >= 5}
    assert busy
    for rail in busy:
        mine = [r for r in rows if r["rail"] == rail]
        assert len(mine) == 7
        assert mine[0]["mae"] < 0.5 * mine[0]["mean_actual"], rail


def test_segments_cover_every_retailer_once_and_are_reproducible(spark, tables, credited):
    first = {r["client_id"]: r["segment"] for r in jobs.run_retailer_segments(spark, tables).collect()}
    clients = {r["client_id"] for r in credited.collect() if r["client_id"] is not None and r["amount"] and r["amount"] > 0}
    assert set(first) == clients
    assert set(first.values()) <= set(range(5)) and len(set(first.values())) > 1
    again = {r["client_id"]: r["segment"] for r in jobs.run_retailer_segments(spark, tables).collect()}
    assert again == first


def test_a_retailer_without_any_known_rail_has_a_segment(spark):
    day = dt.datetime(2024, 3, 1)
    rows = [
        (f"r{n % 4}", "UPI" if n % 4 else None, Decimal(100 + n), day + dt.timedelta(hours=5 * n), day.date())
        for n in range(24)
    ]
    transfers = spark.createDataFrame(
        rows, "client_id STRING, rail STRING, amount DECIMAL(18,2), transfer_timestamp TIMESTAMP_NTZ, business_date DATE"
    )
    got = {r["client_id"]: r["share_upi"] for r in retailer_segments(transfers, ("UPI", "IMPS"), k=2).collect()}
    assert got == {"r0": 0.0, "r1": 1.0, "r2": 1.0, "r3": 1.0}
