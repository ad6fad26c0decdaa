"""A small hand-made business day (2024-01-15), written as the five input tables.

All rows are made up for the tests. The day exercises the awkward cases:
a wallet without a holder row, an RRN settled to two agents, a settlement
a day late, short and over-long narrations, a line dated the day before,
a debit line with an empty mobile part and a statement line of another
product.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from tallyline.sources.tables import DDL, HOLDERS, LEDGER, NOTICES, SETTLEMENTS, STATEMENT_LINES

D = dt.date(2024, 1, 15)
PATH = "2024/01/15/bank_statements/BS_20240115_0001/BS_20240115_0001.csv"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


HEADER = ("No", "Txn Date", "Account", "Description", "Value Date", "Cheque", "DrCr", "Amount",
          "Posted", "Balance", "URN", "Ref")

STATEMENT = [
    ("1", "2024-01-14 23:59:59", "1001", "900001/U11/5550000001/A1", "2024-01-15", None, "C", "999.00", "2024-01-15", "999.00", "N1", "B1"),
    ("2", "2024-01-15 09:00:00", "1001", "900001/U1/5550000001/A1", "2024-01-15", None, "C", "100.00", "2024-01-15", "1099.00", "N2", "B2"),
    ("3", "2024-01-15 09:00:00", "1001", "900001/U2/5550000002/A2/extra", "2024-01-15", None, "C", "200.00", "2024-01-15", "1299.00", "N3", "B3"),
    ("4", "2024-01-15 11:00:00", "1001", "900001/U3", "2024-01-15", None, "C", "300.00", "2024-01-15", "1599.00", "N4", "B4"),
    ("5", "2024-01-15 12:00:00", "1001", "900001/U8//A1", "2024-01-15", "000042", "D", "30.00", "2024-01-15", "1569.00", "N5", "B5"),
    ("6", "2024-01-15 13:00:00", "1001", "900001/U9/5550000003/A2", "2024-01-15", None, "D", "20.00", "2024-01-15", "1549.00", "N6", "B6"),
    ("7", "2024-01-15 14:00:00", "1001", "777777/U7/5550000004/A3", "2024-01-15", None, "C", "70.00", "2024-01-15", "1619.00", "N7", "B7"),
    ("8", "2024-01-15 15:00:00", "1001", None, "2024-01-15", None, "C", "5.00", "2024-01-15", "1624.00", "N8", "B8"),
]

LEDGER_ROWS = [
    (1, "Q1", "W1", m("100.00"), "CR", "RECHARGE", ts("2024-01-15 00:00:00")),
    (2, "Q2", "W2", m("150.00"), "CR", "RECHARGE", ts("2024-01-15 10:00:00")),
    (3, "Q2", "W2", m("40.00"), "CR", "LOAN_REVERSAL", ts("2024-01-15 10:30:00")),
    (4, "Q3", "W3", m("300.00"), "CR", "RECHARGE", ts("2024-01-15 11:00:00")),
    (5, "Q4", "W9", m("400.00"), "CR", "RECHARGE", ts("2024-01-15 13:00:00")),
    (6, "Q7", "W1", m("70.00"), "CR", "RECHARGE", ts("2024-01-15 12:00:00")),
    (7, "Q8", "W2", m("500.00"), "CR", "LOAN", ts("2024-01-15 14:00:00")),
    (8, "Q9", "W1", m("25.00"), "DR", "RECHARGE_REVERSAL", ts("2024-01-15 15:00:00")),
    (9, "Q0", "W1", m("999.00"), "CR", "RECHARGE", ts("2024-01-16 00:00:00")),
]

HOLDER_ROWS = [
    ("W1", "C1", "Shop one", "A1", "5550000001", "MH", "VERIFIED", dt.date(2020, 1, 1), ts("2020-01-01 00:00:00")),
    ("W2", "C2", "Shop two", "A2", "5550000002", "MH", "VERIFIED", dt.date(2020, 1, 1), ts("2020-01-01 00:00:00")),
    ("W3", "C3", "Shop three", "A3", "5550000003", "MH", "VERIFIED", dt.date(2020, 1, 1), ts("2020-01-01 00:00:00")),
]


def notice(req, client, tn, rail, status, amt, when, received=None):
    t = ts(when)
    return (req, client, tn, rail, status, None if amt is None else m(amt), t, None, None, None,
            ts(received) if received else t + dt.timedelta(seconds=2))


NOTICE_ROWS = [
    notice("Q1", "C1", "U1", "IMPS", "CREDITED", "100.00", "2024-01-15 00:00:00"),
    notice("Q2", "C2", "U2", "IMPS", "CREDITED", "200.00", "2024-01-15 10:00:00"),
    notice("Q3", "C3", "U3", "NEFT", "CREDITED", "300.00", "2024-01-15 11:00:00"),
    notice("Q4", "C9", "U4", "RTGS", "CREDITED", "400.00", "2024-01-15 13:00:00"),
    notice("Q5", "C1", "U5", "UPI", "CREDITED", "50.00", "2024-01-15 23:59:59"),
    notice("Q6", "C2", "U6", "IMPS", "CREDITED", "200.00", "2024-01-15 16:00:00"),
    notice("Q10", "C1", "U10", "UPI", "RETURNED", "60.00", "2024-01-15 17:00:00"),
    notice("Q11", "C1", "U11", "IMPS", "CREDITED", "999.00", "2024-01-14 23:59:59"),
]

SETTLEMENT_ROWS = [
    ("U1", "A1", m("100.00"), D, ts("2024-01-16 02:00:00")),
    ("U2", "A2", m("200.00"), D, ts("2024-01-16 02:00:00")),
    ("U3", "A3", m("120.00"), D, ts("2024-01-16 02:00:00")),
    ("U3", "A4", m("180.00"), D, ts("2024-01-16 02:00:00")),
    ("U4", "A9", m("400.00"), D, ts("2024-01-16 02:00:00")),
    ("U8", "A1", m("80.00"), D, ts("2024-01-16 02:00:00")),
    (None, "A1", m("5.00"), D, ts("2024-01-16 02:00:00")),
    ("U5", "A1", m("50.00"), dt.date(2024, 1, 16), ts("2024-01-17 02:00:00")),
]


def statement_rows(statement=STATEMENT, path=PATH):
    rows = [(path, 1) + HEADER]
    rows += [(path, i + 2) + line for i, line in enumerate(statement)]
    return rows


def write_day(
    spark: SparkSession,
    folder: str,
    ledger=None,
    holders=None,
    notices=None,
    settlements=None,
    lines=None,
) -> str:
    """Write the golden day (or replacements of some tables) as Parquet tables."""
    tables = {
        LEDGER: LEDGER_ROWS if ledger is None else ledger,
        HOLDERS: HOLDER_ROWS if holders is None else holders,
        NOTICES: NOTICE_ROWS if notices is None else notices,
        SETTLEMENTS: SETTLEMENT_ROWS if settlements is None else settlements,
        STATEMENT_LINES: statement_rows() if lines is None else lines,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, DDL[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
