"""Business dates and statement locations derive every part from the business date."""

from __future__ import annotations

import datetime as dt
import re

from tallyline.functions.dates import business_date_for_run, folder_for, stamp_for
from tallyline.plans.statement import file_name_pattern
from tallyline.sources.statement_files import day_glob


def test_new_year_run_looks_in_last_years_folder():
    day = business_date_for_run(dt.date(2024, 1, 1))
    assert day == dt.date(2023, 12, 31)
    assert folder_for(day) == "2023/12/31"
    assert stamp_for(day) == "20231231"
    assert day_glob("/data", day).startswith("/data/2023/12/31/")


def test_month_end_run_uses_the_business_dates_month():
    day = business_date_for_run(dt.date(2024, 9, 1))
    assert folder_for(day) == "2024/08/31"


def test_file_pattern_accepts_both_extension_cases_and_rejects_other_days():
    rx = re.compile(file_name_pattern(dt.date(2024, 1, 15)).replace("(?i:csv)", "(?:[cC][sS][vV])"))
    ok = "2024/01/15/bank_statements/BS_20240115_0071/BS_20240115_0071.csv"
    assert rx.match(ok) and rx.match(ok.replace(".csv", ".CSV"))
    assert rx.match(ok).group(1) == "0071"
    assert not rx.match(ok.replace("BS_20240115_0071.csv", "BS_20240114_0071.csv"))
    assert not rx.match(ok.replace("2024/01/15", "2024/01/16"))
