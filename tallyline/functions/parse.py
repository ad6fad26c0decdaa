"""Typing of statement text fields without exceptions.

Each parser first checks the layout with a regular expression and then
uses a ``try_cast`` to an exact type, so a malformed value becomes NULL
instead of failing the task. Time values are cast straight to
TIMESTAMP_NTZ, which does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted statement time layouts: regular expression and the rewrite to
# ISO 'yyyy-MM-dd HH:mm:ss' text (yyyy-MM-dd HH:mm:ss, dd-MM-yyyy
# HH:mm:ss and dd/MM/yyyy HH:mm).
TIMESTAMP_LAYOUTS = (
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", "$1-$2-$3 $4:$5:$6"),
    (r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:$6"),
    (r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$", "$3-$2-$1 $4:$5:00"),
)

# Accepted statement date layouts (yyyy-MM-dd and dd-MM-yyyy).
DATE_LAYOUTS = (
    (r"^(\d{4})-(\d{2})-(\d{2})$", "$1-$2-$3"),
    (r"^(\d{2})-(\d{2})-(\d{4})$", "$3-$2-$1"),
)

# Money: optional sign, digits, up to two decimals.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
DIGITS_PATTERN = r"^[0-9]+$"


def _rewrite(c: Column, layouts, target: str) -> Column:
    branches = [
        F.when(c.rlike(rx), F.regexp_replace(c, rx, repl).try_cast(target))
        for rx, repl in layouts
    ]
    return F.coalesce(*branches)


def parse_timestamp(c: Column) -> Column:
    """Statement time text to TIMESTAMP_NTZ; NULL when no layout fits."""
    return _rewrite(c, TIMESTAMP_LAYOUTS, "timestamp_ntz")


def parse_date(c: Column) -> Column:
    """Statement date text to DATE; NULL when no layout fits."""
    return _rewrite(c, DATE_LAYOUTS, "date")


def parse_money(c: Column) -> Column:
    """Money text to DECIMAL(18,2); NULL when malformed or too large."""
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast("decimal(18,2)"))


def parse_digits(c: Column) -> Column:
    """Digit-only text to BIGINT; NULL when malformed or too large."""
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))
