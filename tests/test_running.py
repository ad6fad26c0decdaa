"""Running totals in blocks: the same as one window, though a busy day runs in several tasks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators.running import blocked_running_sum


def test_blocks_add_up_to_one_running_total(spark):
    start = dt.datetime(2024, 1, 10)
    rows = [
        ("busy" if n % 5 else "calm", n, start + dt.timedelta(minutes=7 * (n * 37 % 400)), Decimal(n % 11))
        for n in range(600)
    ]
    moves = spark.createDataFrame(rows, "wallet string, id int, at timestamp_ntz, amount decimal(18,2)")
    hour = F.date_trunc("hour", "at")
    assert moves.where("wallet = 'busy'").select(hour).distinct().count() > 24
    result = blocked_running_sum(moves, ["wallet"], hour, ["at", "id"], "amount", "total", "place")
    want, totals = {}, defaultdict(lambda: (Decimal(0), 0))
    for wallet, number, _, amount in sorted(rows, key=lambda r: (r[2], r[1])):
        total, place = totals[wallet]
        want[number] = totals[wallet] = (total + amount, place + 1)
    assert {r["id"]: (r["total"], r["place"]) for r in result.collect()} == want
