"""The CSV folder-tree reader gives the lines table the jobs read."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import golden
from helpers import bag
from tallyline import jobs
from tallyline.plans import daily, statement
from tallyline.sources.statement_files import lines_of_files, read_days, read_tree
from tallyline.sources.tables import Tables


def _write_tree(root):
    # Statement files made up for the test: the golden day, once under each extension case,
    # plus a file of another day that a day read must not list.
    text = "\n".join(",".join("" if v is None else v for v in row) for row in [golden.HEADER] + golden.STATEMENT)
    for rel in (
        golden.PATH,
        golden.PATH.replace(".csv", ".CSV"),
        "2024/01/16/bank_statements/BS_20240116_0001/BS_20240116_0001.csv",
    ):
        target = root / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text + "\n")


def test_day_read_matches_the_lines_table(spark, tmp_path):
    _write_tree(tmp_path)
    lines = read_days(spark, str(tmp_path), (golden.D,))
    got = bag(lines.where(lines.source_path == golden.PATH).collect())
    assert got == bag(golden.statement_rows())
    assert {r.source_path for r in lines.select("source_path").distinct().collect()} == {
        golden.PATH, golden.PATH.replace(".csv", ".CSV")
    }
    log = statement.statement_log(lines, golden.D)
    assert log.count() == 6


def test_tree_read_sees_every_day(spark, tmp_path):
    _write_tree(tmp_path)
    days = {
        r.file_date for r in statement.statement_backfill(read_tree(spark, str(tmp_path))).collect()
    }
    assert days == {golden.D, dt.date(2024, 1, 16)}


def _csv_rows(path, text):
    """What Python's own CSV reader makes of a file; empty fields are NULL."""
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    for number, record in enumerate(records, 1):
        fields = [v or None for v in record[:12]]
        yield (path, number, *fields, *[None] * (12 - len(fields)))


def test_quoted_fields_are_read_as_csv(spark):
    # Made-up records: commas, doubled quotes and line breaks in quotes, blank lines, both line
    # ends, a backslash, missing and further fields.
    text = (
        'No,Txn Date\r\n1,"a, ""b""\nc\r\nd",x\r\n\r\n2,\\,"q"\n\n'
        + "3," + ",".join("abcdefghijklmn") + '\n4,"",' + '" padded ",last'
    )
    files = spark.createDataFrame([("p", text), ("empty", ""), ("null", None)], "source_path STRING, content STRING")
    assert bag(lines_of_files(files).collect()) == bag(_csv_rows("p", text))


def test_delivered_files_match_pythons_csv_reader(spark, small_dir):
    files = Tables(spark, small_dir).statement_files
    want = [row for f in files.collect() for row in _csv_rows(f.source_path, f.content)]
    assert bag(lines_of_files(files).collect()) == bag(want)


def test_csv_table_holds_one_copy_of_each_file(spark, small_dir, tmp_path):
    rows = jobs.run_statement_csv_ingest(spark, small_dir, str(tmp_path)).collect()
    keys = {(r.source_path.lower(), r.record_no) for r in rows}
    assert len(keys) == len(rows) > 0
    assert all(r.record_no > 1 and r.file_date for r in rows)


def test_daily_run_from_the_folder_tree_equals_the_lines_table(spark, small_dir, tmp_path):
    """The tree's folder names hold a space and a plus sign."""
    tree, day = tmp_path / "bank files+1", dt.date(2024, 1, 15)
    files = Tables(spark, small_dir).statement_files
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(small_dir):
        if name != "statement_lines.parquet":
            os.symlink(os.path.join(small_dir, name), tables / name)
    lines_of_files(files).write.parquet(str(tables / "statement_lines.parquet"))
    for f in files.collect():
        target = tree / f.source_path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(f.content, newline="")
    results = []
    for out, root in (("a", None), ("b", str(tree))):
        out = str(tmp_path / out)
        manifest = jobs.run_daily_recon_run(
            spark, str(tables), day + dt.timedelta(days=1), out, statement_root=root
        )
        outputs = [bag(daily.read_output(spark, out, o, (day,)).collect()) for o in daily.OUTPUTS]
        results.append((bag(manifest.collect()), outputs))
    assert results[0] == results[1]
    assert results[0][1][0]
