"""Lost references, owners over time and restated days, on small hand-made tables.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

import golden
from golden import m, ts
from helpers import bag
from tallyline import jobs
from tallyline.operators.matching import match_in_order
from tallyline.plans import recon
from tallyline.plans.recon import RECON_COLUMNS
from tallyline.sources.tables import Tables


def holder(wallet, retailer, since):
    return (wallet, retailer, "Shop", "A1", "5550000001", "MH", "VERIFIED", dt.date(2020, 1, 1), ts(since))


def topup(number, wallet, amount, at, reference=None, label="RECHARGE"):
    return (number, reference, wallet, m(amount), "CR", label, ts(at))


def test_lost_references_pair_the_closest_first(spark, tmp_path):
    notices = [
        golden.notice("Q1", "C1", "U1", "UPI", "CREDITED", "100.00", "2024-01-15 10:00:00"),
        golden.notice("Q2", "C1", "U2", "UPI", "CREDITED", "100.00", "2024-01-15 10:20:00"),
        golden.notice("Q3", "C1", "U3", "UPI", "CREDITED", "100.00", "2024-01-16 09:00:00"),
        golden.notice("Q4", "C2", "U4", "UPI", "CREDITED", "70.00", "2024-01-15 23:30:00"),
        golden.notice("Q5", "C2", "U5", "UPI", "CREDITED", "70.00", "2024-01-15 23:30:00"),
        golden.notice("Q6", "C2", "U6", "UPI", "CREDITED", "80.00", "2024-01-15 12:00:00"),
        golden.notice("Q7", None, "U7", "UPI", "CREDITED", "90.00", "2024-01-15 12:00:00"),
    ]
    ledger = [
        topup(1, "W1", "100.00", "2024-01-15 10:18:00"),  # nearest to Q2, though Q1 was first
        topup(2, "W1", "100.00", "2024-01-15 11:20:00"),  # then left for Q1
        topup(3, "W2", "70.00", "2024-01-16 23:30:00"),  # both Q4 and Q5, exactly a day late: the smaller id
        topup(4, "W2", "80.00", "2024-01-15 10:59:59"),  # a second too early for Q6
        topup(5, "W2", "80.00", "2024-01-15 12:00:00", label="Recharge"),  # not the exact label
        topup(6, "W3", "90.00", "2024-01-15 12:00:00"),  # owner unknown, as is the client of Q7
    ]
    holders = [holder("W1", "C1", "2020-01-01 00:00:00"), holder("W2", "C2", "2020-01-01 00:00:00"),
               holder("W3", None, "2020-01-01 00:00:00")]
    folder = golden.write_day(spark, str(tmp_path), notices=notices, ledger=ledger, holders=holders)
    rows = jobs.run_lost_reference_matches(spark, folder).collect()
    assert {(r["request_id"], r["ledger_txn_id"], r["candidates"]) for r in rows} == {
        ("Q2", 1, 2), ("Q1", 2, 2), ("Q4", 3, 1),
    }
    assert {r["request_id"]: (r["client_id"], r["retailer_wallet_id"], r["amount"]) for r in rows}["Q4"] == ("C2", "W2", m("70.00"))


@pytest.mark.parametrize("seed", range(3))
def test_matching_in_rounds_equals_one_by_one(spark, seed):
    rng = random.Random(seed)
    found = {(rng.randrange(40), rng.randrange(40)): rng.randrange(6) for _ in range(300)}
    candidates = [(a, b, gap) for (a, b), gap in found.items()]
    used_a, used_b, want = set(), set(), set()
    for gap, a, b in sorted((gap, a, b) for a, b, gap in candidates):
        if a not in used_a and b not in used_b:
            used_a.add(a)
            used_b.add(b)
            want.add((a, b))
    df = spark.createDataFrame(candidates, "a int, b int, gap int")
    assert set(map(tuple, match_in_order(df, "a", "b", ["gap"]).collect())) == want
    assert match_in_order(df.limit(0), "a", "b", ["gap"]).count() == 0


def test_topups_belong_to_the_owner_of_their_time(spark, tmp_path):
    holders = [
        holder("W1", "C1", "2024-01-01 00:00:00"), holder("W1", "C2", "2024-01-10 12:00:00"),
        holder("W1", "C2", "2024-01-10 12:00:00"), holder("W1", None, "2024-01-10 12:00:00"),
        holder("W1", "C9", "2024-01-20 00:00:00"), holder("W2", None, "2024-01-01 00:00:00"),
        holder("W3 ", "C3", "2020-01-01 00:00:00"),
    ]
    ledger = [
        topup(1, "W1", "1.00", "2023-12-31 23:59:59"), topup(2, "W1", "2.00", "2024-01-10 11:59:59"),
        topup(3, "W1", "3.00", "2024-01-10 12:00:00"), topup(4, "W1", "4.00", "2024-02-01 00:00:00"),
        topup(5, "W2", "5.00", "2024-01-05 00:00:00"), topup(6, "W3", "6.00", "2024-01-05 00:00:00"),
        topup(7, "W1", "7.00", "2024-01-05 00:00:00", label="LOAN"),
    ]
    folder = golden.write_day(spark, str(tmp_path), ledger=ledger, holders=holders)
    rows = jobs.run_topup_owner_at_credit(spark, folder).collect()
    assert {r["ledger_txn_id"]: (r["retailer_id"], r["version_at"]) for r in rows} == {
        1: (None, None), 2: ("C1", ts("2024-01-01 00:00:00")), 3: ("C2", ts("2024-01-10 12:00:00")),
        4: ("C9", ts("2024-01-20 00:00:00")), 5: (None, ts("2024-01-01 00:00:00")), 6: (None, None),
    }
    assert len(rows) == 6 and sum(r["amount_transferred"] for r in rows) == Decimal("21.00")


def test_restatement_lists_what_came_after_the_daily_run(spark, tmp_path):
    late = ts("2024-01-16 06:00:01")
    notices = [n[:-1] + (late,) if n[0] == "Q1" else n[:-1] + (ts("2024-01-16 06:00:00"),) for n in golden.NOTICE_ROWS]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    rows = jobs.run_recon_restatement(spark, folder, golden.D, golden.D).collect()
    changes = {(r["change"], r["ledger_id"], r["request_id"], r["bank_rrn"]): r for r in rows}
    # Its ledger and bank rows stood alone until the notice joined them.
    added = [r for r in rows if r["change"] == "added"]
    assert [(r["ledger_id"], r["request_id"], r["gateway_amount"], r["copies"]) for r in added if r["request_id"]] == [("Q1", "Q1", m("100.00"), 1)]
    assert changes[("withdrawn", "Q1", None, None)]["ledger_amount"] == m("100.00")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_restated_days_add_up(spark, data_root, dataset):
    """As run, less what was withdrawn, plus what was added, is what the reconciliation says now."""
    folder, first, last = f"{data_root}/{dataset}", dt.date(2024, 1, 10), dt.date(2024, 1, 20)
    t = Tables(spark, folder)
    columns = ["business_date", *RECON_COLUMNS]
    as_run = bag(recon.three_way_recon(
        t.ledger, t.holders, t.notices, t.settlements, first, last, run_after=dt.timedelta(hours=30),
    ).select(*columns).collect())
    now = bag(jobs.run_recon_backfill(spark, folder, first, last).collect())
    changes = Counter()
    for *row, change, copies in jobs.run_recon_restatement(spark, folder, first, last).collect():
        changes += bag([row for _ in range(copies)]) if change == "added" else Counter()
        as_run -= bag([row for _ in range(copies)]) if change == "withdrawn" else Counter()
    assert changes
    assert as_run + changes == now
