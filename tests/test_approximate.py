"""Jobs whose answers are estimates or samples, checked against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from tallyline import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def credited(spark, tables):
    return jobs.run_credited_transfers(spark, tables).collect()


def test_distinct_payers_within_five_percent(spark, tables):
    notices = spark.read.parquet(os.path.join(tables, "collect_notifications.parquet")).collect()
    exact = defaultdict(set)
    counts = Counter()
    for n in notices:
        if n["status"] == "CREDITED" and n["remitter_ifsc"] is not None and n["remitter_account"] is not None:
            day = n["transfer_timestamp"].date()
            exact[day].add((n["remitter_ifsc"], n["remitter_account"]))
            counts[day] += 1
    got = {r["business_date"]: r for r in jobs.run_approx_distinct_payers(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, payers in exact.items():
        assert abs(got[day]["distinct_payers"] - len(payers)) <= 0.05 * len(payers)
        assert got[day]["notices"] == counts[day]


def test_amount_quantiles_rank_within_one_percent(spark, tables, credited):
    by_rail = defaultdict(list)
    for c in credited:
        if c["rail"] is not None and c["amount"] is not None:
            by_rail[c["rail"]].append(c["amount"])
    got = {r["rail"]: r for r in jobs.run_approx_amount_quantiles(spark, tables).collect()}
    assert set(got) == set(by_rail)
    for rail, amounts in by_rail.items():
        amounts.sort()
        n = len(amounts)
        assert got[rail]["transfers"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[rail][col]
            assert value in amounts
            lo = amounts.index(value) + 1
            hi = n - amounts[::-1].index(value)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (rail, col)


def test_heavy_hitters_are_exactly_the_one_percent_clients(spark, tables, credited):
    n_total = len(credited)
    per_client = Counter(c["client_id"] for c in credited if c["client_id"] is not None)
    want = {k for k, v in per_client.items() if v >= 0.01 * n_total}
    got = {r["client_id"]: r for r in jobs.run_heavy_hitter_clients(spark, tables).collect()}
    assert set(got) == want
    for k in want:
        assert abs(got[k]["transfers_estimate"] - per_client[k]) <= 0.001 * n_total


def test_audit_sample_sizes_and_reproducibility(spark, tables, credited):
    strata = Counter((c["business_date"], c["rail"]) for c in credited)
    rows = jobs.run_audit_sample(spark, tables).collect()
    picked = Counter((r["business_date"], r["rail"]) for r in rows)
    assert set(picked) == set(strata)
    for key, n in strata.items():
        assert picked[key] == max(1, round(0.01 * n)) or picked[key] == max(1, int(0.01 * n + 0.5))
    assert all(r["stratum_size"] == strata[(r["business_date"], r["rail"])] for r in rows)
    assert len({r["request_id"] for r in rows}) == len(rows)
    again = jobs.run_audit_sample(spark, tables).collect()
    assert sorted(r["request_id"] for r in again) == sorted(r["request_id"] for r in rows)
    other = jobs.run_audit_sample(spark, tables, seed=99).collect()
    assert sorted(r["request_id"] for r in other) != sorted(r["request_id"] for r in rows)
