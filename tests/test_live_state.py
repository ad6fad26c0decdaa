"""State of live jobs: few parts are rewritten, replays change nothing, alerts are raised once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline import jobs
from tallyline.sources.keyed import current_parts, hashed, merge_keyed, read_keyed
from tallyline.sources.sinks import read_all_versions
from tallyline.sources.tables import DDL, LEDGER, NOTICES, SETTLEMENTS

NOON = dt.datetime(2024, 1, 10, 12)


def _minutes(n):
    return NOON + dt.timedelta(minutes=n)


def _deliver(spark, folder, name, rows):
    """Add one file of made-up rows, given as dicts, to a table folder."""
    columns = [c.split()[0] for c in DDL[name].split(", ")]
    data = [tuple(row.get(c) for c in columns) for row in rows]
    spark.createDataFrame(data, DDL[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _notice(request, minute, **other):
    sent = _minutes(minute)
    return {"request_id": request, "status": "CREDITED", "transfer_amt": Decimal("10.00"),
            "transfer_timestamp": sent, "received_at": sent} | other


def _topup(number, request, minute):
    return {"ledger_txn_id": number, "unique_identification_no": request, "comments": "RECHARGE", "dr_cr": "CR",
            "retailer_wallet_id": "RW1", "amount_transferred": Decimal("10.00"), "transfer_date": _minutes(minute)}


def test_merge_rewrites_only_the_parts_of_new_rows(spark, tmp_path):
    root = str(tmp_path / "table")

    def newest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"))

    merge_keyed(spark.range(500).withColumn("value", F.lit(1)), root, hashed("id", parts=16), newest)
    before = current_parts(spark, root)
    assert len(before) == 16
    for _ in range(2):
        merge_keyed(spark.createDataFrame([(7, 3)], "id long, value int"), root, hashed("id", parts=16), newest)
    after = current_parts(spark, root)
    assert sum(before[part] != after[part] for part in before) == 1
    rows = {r["id"]: r["value"] for r in read_keyed(spark, root).collect()}
    assert rows == {i: 3 if i == 7 else 1 for i in range(500)}


def test_unfinished_merge_leaves_the_table_as_it_was(spark, tmp_path):
    root = str(tmp_path / "table")
    merge_keyed(spark.range(5), root, hashed("id", parts=2), lambda rows: rows.distinct())
    (tmp_path / "table" / "version=00000009_stopped" / "part=0").mkdir(parents=True)
    assert read_keyed(spark, root).count() == 5


def test_settlement_totals_follow_reloads_and_second_agents(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    row = {"rrn_num": "1", "aggent_id": "A", "amount": Decimal("5.00"), "value_date": NOON.date(), "loaded_at": NOON}
    _deliver(spark, src, SETTLEMENTS, [row, row | {"rrn_num": "2"}, row | {"rrn_num": None}])
    jobs.run_settlement_stream_merge(spark, src, work)
    before = current_parts(spark, f"{work}/totals")
    _deliver(spark, src, SETTLEMENTS, [row | {"loaded_at": _minutes(9)}, row | {"aggent_id": "B"}])
    got = {r["rrn_num"]: r for r in jobs.run_settlement_stream_merge(spark, src, work).collect()}
    assert {k: (r["settled_amount"], r["agents"]) for k, r in got.items()} == {
        "1": (Decimal("10.00"), 2), "2": (Decimal("5.00"), 1), None: (Decimal("5.00"), 1)
    }
    assert got["1"]["last_loaded_at"] == _minutes(9)
    after = current_parts(spark, f"{work}/totals")
    assert sum(before[part] != after[part] for part in before) == 1


def test_pairs_use_the_earliest_credit_whichever_arrives_first(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    day = 24 * 60
    _deliver(spark, src, NOTICES, [_notice("both", 2 * day), _notice("late", 0)])
    _deliver(spark, src, LEDGER, [_topup(1, "both", 2 * day + 5), _topup(2, "both", 10), _topup(3, "late", day + 1)])
    first = jobs.run_ledger_gateway_stream_match(spark, src, work).collect()
    assert [(r["request_id"], r["ledger_txn_id"]) for r in first] == [("both", 1)]
    _deliver(spark, src, NOTICES, [_notice("both", 0, transfer_amt=Decimal("9.00"))])
    _deliver(spark, src, LEDGER, [_topup(4, "late", day), _topup(5, "late", -60), _topup(6, "late", -61)])
    second = jobs.run_ledger_gateway_stream_match(spark, src, work).collect()
    assert {(r["request_id"], r["ledger_txn_id"], r["lag_seconds"]) for r in second} == {
        ("both", 2, 600), ("late", 4, day * 60), ("late", 5, -3600)
    }
    assert {r["gateway_amount"] for r in second} == {Decimal("10.00")}


def test_alerts_wait_for_their_deadline_and_are_written_once(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")

    def run():
        standing = {r["request_id"] for r in jobs.run_unmatched_credit_alerts(spark, src, work).collect()}
        return standing, sorted(r["request_id"] for r in read_all_versions(spark, f"{work}/alerts").collect())

    _deliver(spark, src, NOTICES, [_notice("paid", 0), _notice("open", 0), _notice("slow", 0), _notice("new", 20)])
    _deliver(spark, src, LEDGER, [_topup(1, "paid", 29)])
    assert run() == (set(), [])
    _deliver(spark, src, LEDGER, [_topup(2, "slow", 31)])
    assert run() == ({"open", "slow"}, ["open", "slow"])
    assert run() == ({"open", "slow"}, ["open", "slow"])
    _deliver(spark, src, LEDGER, [_topup(3, "open", 30), _topup(4, "other", 90)])
    assert run() == ({"slow", "new"}, ["new", "open", "slow"])
