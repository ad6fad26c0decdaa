"""The five daily reports on the hand-made golden day, with expected rows worked by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

import golden
from helpers import bag
from tallyline import jobs


@pytest.fixture(scope="module")
def day_dir(spark, tmp_path_factory):
    return golden.write_day(spark, str(tmp_path_factory.mktemp("golden")))


def m(x):
    return None if x is None else Decimal(x)


def test_statement_log_decodes_and_keeps_product_lines(spark, day_dir):
    rows = jobs.run_statement_ingest(spark, day_dir).select(
        "urn", "txns_id", "rrn_num", "mobile_num", "aggent_id"
    ).collect()
    assert bag(rows) == bag([
        ("N1", "900001", "U11", "5550000001", "A1"),
        ("N2", "900001", "U1", "5550000001", "A1"),
        ("N3", "900001", "U2", "5550000002", "A2"),
        ("N4", "900001", "U3", None, None),
        ("N5", "900001", "U8", "", "A1"),
        ("N6", "900001", "U9", "5550000003", "A2"),
    ])


def test_three_way_recon(spark, day_dir):
    rows = jobs.run_three_way_recon(spark, day_dir).collect()
    expect = [
        ("Q1", "Q1", "U1", "U1", "IMPS", "C1", "CREDITED", "100.00", "100.00", "100.00", "0.00", "0.00"),
        ("Q2", "Q2", "U2", "U2", "IMPS", "C2", "CREDITED", "200.00", "190.00", "200.00", "-10.00", "0.00"),
        ("Q3", "Q3", "U3", "U3", "NEFT", "C3", "CREDITED", "300.00", "300.00", "120.00", "0.00", "-180.00"),
        ("Q3", "Q3", "U3", "U3", "NEFT", "C3", "CREDITED", "300.00", "300.00", "180.00", "0.00", "-120.00"),
        ("Q4", None, "U4", "U4", "RTGS", None, "CREDITED", "400.00", "0.00", "400.00", "-400.00", "0.00"),
        ("Q5", None, None, "U5", "UPI", None, "CREDITED", "50.00", "0.00", "0.00", "-50.00", "-50.00"),
        ("Q6", None, None, "U6", "IMPS", None, "CREDITED", "200.00", "0.00", "0.00", "-200.00", "-200.00"),
        (None, "Q7", None, None, None, "C1", None, "0.00", "70.00", "0.00", "70.00", "0.00"),
        (None, None, "U8", None, None, None, None, "0.00", "0.00", "80.00", "0.00", "80.00"),
        (None, None, None, None, None, None, None, "0.00", "0.00", "5.00", "0.00", "5.00"),
    ]
    assert bag(rows) == bag([r[:7] + tuple(m(x) for x in r[7:]) for r in expect])


def test_debit_credit_summary_pairs_on_the_date(spark, day_dir):
    rows = jobs.run_debit_credit_summary(spark, day_dir).collect()
    assert bag(rows) == bag([
        (golden.D, "900001", m("30.00"), m("600.00")),
        (golden.D, "900001", m("20.00"), m("600.00")),
    ])


def test_rail_extremes_breaks_ties_on_the_smallest_number(spark, day_dir):
    rows = jobs.run_rail_extremes(spark, day_dir).collect()
    assert bag(rows) == bag([
        ("U2", "U1", m("200.00"), m("100.00"), "IMPS", "detail", "bank", "CREDITED"),
        ("U3", "U3", m("300.00"), m("300.00"), "NEFT", "detail", "bank", "CREDITED"),
        ("U4", "U4", m("400.00"), m("400.00"), "RTGS", "detail", "bank", "CREDITED"),
        ("U5", "U5", m("50.00"), m("50.00"), "UPI", "detail", "bank", "CREDITED"),
    ])


def test_control_totals(spark, day_dir):
    rows = jobs.run_control_totals(spark, day_dir).collect()
    assert bag(rows) == bag([(
        golden.D, 6, m("600.00"), 5, 1, m("25.00"), m("40.00"), m("1060.00"), m("500.00"),
        m("300.00"), m("400.00"), m("50.00"), m("1250.00"), m("-460.00"), m("-650.00"),
    )])


def test_control_totals_old_bank_date_gives_null_bank_figures(spark, day_dir):
    row = jobs.run_control_totals(spark, day_dir, bank_date=dt.date(2022, 8, 7)).collect()[0]
    assert row["bank_credit_amount"] is None
    assert row["bank_vs_ledger_diff"] is None and row["bank_vs_gateway_diff"] is None


def test_control_totals_vanish_when_a_rail_is_quiet(spark, tmp_path):
    notices = [n for n in golden.NOTICE_ROWS if n[0] != "Q4"]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    assert jobs.run_control_totals(spark, folder).count() == 0


def test_null_amount_keeps_control_row_but_drops_rail_extreme(spark, tmp_path):
    notices = [n[:5] + (None,) + n[6:] if n[0] == "Q4" else n for n in golden.NOTICE_ROWS]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    row = jobs.run_control_totals(spark, folder).collect()[0]
    assert row["rtgs_amount"] is None
    rails = {r["rail"] for r in jobs.run_rail_extremes(spark, folder).collect()}
    assert rails == {"IMPS", "NEFT", "UPI"}
    recon = {r["request_id"]: r for r in jobs.run_three_way_recon(spark, folder).collect()}
    assert recon["Q4"]["gateway_amount"] == m("0.00")


def test_duplicate_winner_rows_multiply(spark, tmp_path):
    notices = golden.NOTICE_ROWS + [n for n in golden.NOTICE_ROWS if n[0] == "Q3"]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    neft = [r for r in jobs.run_rail_extremes(spark, folder).collect() if r["rail"] == "NEFT"]
    assert len(neft) == 4 and len(set(neft)) == 1


def test_null_transfer_number_wins_the_tie(spark, tmp_path):
    notices = [n[:2] + (None,) + n[3:] if n[0] == "Q6" else n for n in golden.NOTICE_ROWS]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    imps = [r for r in jobs.run_rail_extremes(spark, folder).collect() if r["rail"] == "IMPS"]
    assert [r["max_transfer_no"] for r in imps] == [None]


def test_debit_only_day_keeps_null_credit_side(spark, tmp_path):
    lines = golden.statement_rows([s for s in golden.STATEMENT if s[6] != "C"])
    folder = golden.write_day(spark, str(tmp_path), lines=lines)
    rows = jobs.run_debit_credit_summary(spark, folder).collect()
    assert bag(rows) == bag([(None, None, m("30.00"), None), (None, None, m("20.00"), None)])


def test_duplicate_holder_row_doubles_recon_ledger_only(spark, tmp_path):
    holders = golden.HOLDER_ROWS + [golden.HOLDER_ROWS[0]]
    folder = golden.write_day(spark, str(tmp_path), holders=holders)
    recon = {r["ledger_id"]: r for r in jobs.run_three_way_recon(spark, folder).collect()}
    assert recon["Q1"]["ledger_amount"] == m("200.00")
    assert recon["Q7"]["ledger_amount"] == m("140.00")
    assert jobs.run_control_totals(spark, folder).collect()[0]["ledger_net_amount"] == m("1060.00")


def test_two_part_narrations_type_with_null_parts(spark, tmp_path):
    short = [s[:3] + ("/".join(s[3].split("/")[:2]) if s[3] else None,) + s[4:] for s in golden.STATEMENT]
    folder = golden.write_day(spark, str(tmp_path), lines=golden.statement_rows(short))
    rows = jobs.run_statement_ingest(spark, folder).collect()
    assert len(rows) == 6
    assert all(r["mobile_num"] is None and r["aggent_id"] is None for r in rows)


def test_decimal_amounts_balance_exactly(spark, tmp_path):
    ledger = golden.LEDGER_ROWS + [
        (20, "QX", "W1", m("0.10"), "CR", "RECHARGE", golden.ts("2024-01-15 18:00:00")),
        (21, "QX", "W1", m("0.20"), "CR", "RECHARGE", golden.ts("2024-01-15 18:00:01")),
    ]
    notices = golden.NOTICE_ROWS + [
        golden.notice("QX", "C1", "UX", "UPI", "CREDITED", "0.30", "2024-01-15 18:00:00")
    ]
    folder = golden.write_day(spark, str(tmp_path), ledger=ledger, notices=notices)
    recon = {r["request_id"]: r for r in jobs.run_three_way_recon(spark, folder).collect()}
    assert recon["QX"]["ledger_diff"] == m("0.00")


def test_session_time_zone_does_not_change_results(spark, day_dir):
    before = bag(jobs.run_three_way_recon(spark, day_dir).collect())
    log_before = bag(jobs.run_statement_ingest(spark, day_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        from tallyline.plans import recon, statement
        from tallyline.sources.tables import Tables

        t = Tables(spark, day_dir)
        after = bag(
            recon.three_way_recon(t.ledger, t.holders, t.notices, t.settlements, golden.D)
            .drop("business_date").collect()
        )
        log_after = bag(statement.statement_log(t.statement_lines, golden.D).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert log_before == log_after


def test_amount_mismatch_counts_a_missing_amount_as_zero(spark, tmp_path):
    notices = [n[:5] + (None,) + n[6:] if n[0] == "Q3" else n for n in golden.NOTICE_ROWS]
    folder = golden.write_day(spark, str(tmp_path), notices=notices)
    rows = {r["request_id"]: tuple(r)[1:] for r in jobs.run_amount_mismatch_breaks(spark, folder).collect()}
    assert rows["Q3"] == (m("0.00"), m("300.00"), m("300.00"), 1)
