"""Traced transfers and wallet statements, worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import golden
from golden import m, ts
from tallyline import jobs

ZERO = m("0.00")


def _move(number, wallet, flag, amount, at, label="RECHARGE", reference=None):
    return (number, reference, wallet, m(amount), flag, label, ts(at))


def test_lifecycle_of_the_golden_day(spark, tmp_path):
    ledger = golden.LEDGER_ROWS + [
        _move(20, "W1", "DR", "100.00", "2024-01-17 09:00:00", "RECHARGE_REVERSAL", "Q1"),
        _move(21, "W1", "CR", "50.00", "2024-01-18 09:00:00", "recharge", "Q5"),
    ]
    notices = golden.NOTICE_ROWS + [
        golden.notice("Q1", "C1", None, "IMPS", "RETURNED", None, "2024-01-15 00:00:00", "2024-01-16 08:00:00"),
        golden.notice("Q12", "C1", None, "UPI", "PENDING", "1.00", "2024-01-15 08:00:00"),
    ]
    settlements = golden.SETTLEMENT_ROWS + [("U3", "A4", m("180.00"), golden.D, ts("2024-01-17 02:00:00"))]
    folder = golden.write_day(spark, str(tmp_path), ledger=ledger, notices=notices, settlements=settlements)
    rows = {r["request_id"]: r for r in jobs.run_transfer_lifecycle(spark, folder).collect()}
    assert set(rows) == {n[0] for n in notices}

    amounts = ("gateway_amount", "ledger_amount", "statement_amount", "settled_amount")
    got = {key: (r["status"], *[r[a] for a in amounts], r["missing"]) for key, r in rows.items()}
    assert got["Q1"] == ("RETURNED", None, ZERO, m("100.00"), m("100.00"), [])
    assert got["Q2"] == ("CREDITED", m("200.00"), m("150.00"), m("200.00"), m("200.00"), [])
    assert got["Q3"] == ("CREDITED", m("300.00"), m("300.00"), m("300.00"), m("300.00"), [])
    assert got["Q4"] == ("CREDITED", m("400.00"), m("400.00"), ZERO, m("400.00"), ["statement"])
    assert got["Q5"] == ("CREDITED", m("50.00"), ZERO, ZERO, m("50.00"), ["ledger", "statement"])
    assert got["Q11"] == ("CREDITED", m("999.00"), ZERO, m("999.00"), ZERO, ["ledger", "settlement"])
    assert got["Q12"] == ("PENDING", m("1.00"), ZERO, ZERO, ZERO, ["ledger", "statement", "settlement"])

    first = rows["Q1"]
    assert (first["transfer_no"], first["sent_at"], first["wallet_credited_at"]) == (
        "U1", ts("2024-01-15 00:00:00"), ts("2024-01-15 00:00:00")
    )
    assert (first["on_statement_at"], first["settled_on"]) == (ts("2024-01-15 09:00:00"), golden.D)


def test_wallet_statement_carries_balances_over_quiet_months(spark, tmp_path):
    ledger = [
        _move(3, "W1", "DR", "30.00", "2024-01-10 10:00:00"),
        _move(2, "W1", "CR", "20.00", "2024-01-10 10:00:00"),
        _move(4, "W1", "CR", "50.00", "2024-01-10 11:30:00"),
        _move(5, "W1", "cr", "99.00", "2024-01-31 23:59:59"),
        _move(6, "W1", "DR", "15.00", "2024-03-01 00:00:00"),
        _move(7, "W2", "CR", "5.00", "2024-04-02 00:00:00"),
    ]
    folder = golden.write_day(spark, str(tmp_path), ledger=ledger)
    result = jobs.run_wallet_monthly_statement(spark, folder)
    got = [tuple(r) for r in result.orderBy("retailer_wallet_id", "month").collect()]

    def row(wallet, month, opening, credits, debits, movements, lowest, closing):
        return (wallet, dt.date(2024, month, 1), m(opening), m(credits), m(debits), movements, m(lowest), m(closing))

    assert got == [
        row("W1", 1, "0.00", "70.00", "30.00", 4, "-10.00", "40.00"),
        row("W1", 2, "40.00", "0.00", "0.00", 0, "40.00", "40.00"),
        row("W1", 3, "40.00", "0.00", "15.00", 1, "25.00", "25.00"),
        row("W1", 4, "25.00", "0.00", "0.00", 0, "25.00", "25.00"),
        row("W2", 4, "0.00", "5.00", "0.00", 1, "0.00", "5.00"),
    ]


def test_wallet_statement_of_an_empty_ledger_is_empty(spark, tmp_path):
    folder = golden.write_day(spark, str(tmp_path), ledger=[])
    assert jobs.run_wallet_monthly_statement(spark, folder).count() == 0
