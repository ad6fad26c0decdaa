"""Every job with reference SQL returns the same bag of rows as DuckDB."""

from __future__ import annotations

import os

import pytest

from helpers import bag, duckdb_rows
from tallyline import jobs
from tallyline.plans.sql import reference_sql, reference_sql_names

NAMES = reference_sql_names()


def _datasets(root: str) -> list[str]:
    return [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    job = getattr(jobs, f"run_{name}")
    for dataset in _datasets(data_root):
        tables_dir = os.path.join(data_root, dataset)
        got = bag(job(spark, tables_dir).collect())
        want = bag(duckdb_rows(tables_dir, reference_sql(name)))
        assert got == want, f"{name} on {dataset}: {list((got - want).items())[:3]} vs {list((want - got).items())[:3]}"


def test_every_reference_sql_has_a_job():
    for name in NAMES:
        assert hasattr(jobs, f"run_{name}"), name
