"""Bank statement files: selection, typing, quarantine and the statement log.

The statement arrives as CSV files, one per collection account per posting
day, under ``YYYY/MM/DD/<folder>/BS_YYYYMMDD_<account>/BS_YYYYMMDD_<account>.csv``.
The jobs work on the *lines table* of those files (one row per text line,
fields as raw text, with the file path and 1-based line number), which
``tallyline.sources.statement_files`` builds from the files themselves.

Everything here is one scan -> project -> filter stage per file set; the
only shuffles are the tiny per-file aggregates that pick one copy of a
file delivered twice and count lines.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import folder_for, stamp_for
from tallyline.functions.parse import parse_date, parse_digits, parse_money, parse_timestamp
from tallyline.functions.text import NARRATION_PARTS, clean_text, narration_columns, part_count

RAW_FIELDS = (
    "row_number", "transaction_date", "cod_account_number", "narration", "value_date",
    "cheque_number", "drcr_flag", "amount", "date_post", "running_balance", "urn",
    "bank_reference_number",
)

# Typed fields in the order their failures are reported, with their parsers.
TYPED_FIELDS = (
    ("transaction_date", parse_timestamp),
    ("cod_account_number", parse_digits),
    ("value_date", parse_date),
    ("amount", parse_money),
    ("date_post", parse_date),
    ("running_balance", parse_money),
)

TEXT_FIELDS = ("narration", "cheque_number", "drcr_flag", "urn", "bank_reference_number")

# Columns of the statement log, in order.
LOG_COLUMNS = (
    "transaction_date", "cod_account_number", "narration", "value_date", "cheque_number",
    "drcr_flag", "amount", "date_post", "running_balance", "urn", "bank_reference_number",
) + NARRATION_PARTS

FOLDER_DATE_RX = r"^(\d{4})/(\d{2})/(\d{2})/"


def file_name_pattern(day: dt.date, cfg: ReconConfig = DEFAULT) -> str:
    """Regular expression of a statement path for ``day``; group 1 is the account."""
    return (
        "^" + re.escape(folder_for(day)) + "/(?:.*/)?"
        + re.escape(cfg.statement_prefix + stamp_for(day)) + r"_([^/]+)\.(?i:csv)$"
    )


def files_of_day(lines: DataFrame, day: dt.date, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Lines of the statement files that belong to business day ``day``.

    The folder prefix is a plain ``startswith`` so it reaches the Parquet
    scan as a pushed-down filter; the file-name check runs after it.
    """
    path = F.col("source_path")
    return lines.where(path.startswith(folder_for(day) + "/")).where(
        path.rlike(file_name_pattern(day, cfg))
    )


def folder_date(path: Column | str = "source_path") -> Column:
    """The date of a file's YYYY/MM/DD folder, NULL if the path has none."""
    c = F.col(path) if isinstance(path, str) else path
    iso = F.regexp_extract(c, FOLDER_DATE_RX + ".*", 0)
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(c, FOLDER_DATE_RX, 1),
        F.regexp_extract(c, FOLDER_DATE_RX, 2),
        F.regexp_extract(c, FOLDER_DATE_RX, 3),
    )
    return F.when(iso != "", ymd.try_cast("date"))


def one_copy_per_file(lines: DataFrame, keep_path: Column | None = None) -> DataFrame:
    """Keep one copy of a file delivered under names differing only in case.

    The copy with the smallest path wins. The choice is a per-file
    aggregate (a handful of rows per file after map-side combining) and a
    semi-join back, so no file's lines are gathered in one task. An
    optional rule on the path (``keep_path``, over column ``source_path``)
    is checked once per file on that aggregate, not once per line.
    """
    chosen = (
        lines.groupBy(F.lower("source_path").alias("file_key"))
        .agg(F.min("source_path").alias("source_path"))
        .select("source_path")
    )
    if keep_path is not None:
        chosen = chosen.where(keep_path)
    return lines.join(chosen, "source_path", "left_semi")


def typed_lines(lines: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Type every data line (line 1 of each file is its header and skipped).

    Output: source_path, line_no, file_date, the statement log columns,
    plus ``failed_field`` / ``failed_raw`` naming the first field whose
    non-NULL text does not type (NULL for a clean line).

    Built as three projections (clean, parse, check) so that each field is
    cleaned and parsed once per line: the failure tests read the parsed
    columns instead of repeating the parsers inside conditional branches.
    """
    body = lines.where(F.col("line_no") != 1)
    typed_names = [name for name, _ in TYPED_FIELDS]
    cleaned = body.select(
        "source_path",
        "line_no",
        *[clean_text(F.col(name), cfg).alias(f"c_{name}") for name in RAW_FIELDS],
        *[F.col(name).alias(f"raw_{name}") for name in typed_names],
    )
    parsed = cleaned.select(
        "*",
        *[parser(F.col(f"c_{name}")).alias(f"t_{name}") for name, parser in TYPED_FIELDS],
        *[
            part.alias(f"p_{key}")
            for key, part in narration_columns(F.col("c_narration"), cfg).items()
        ],
        folder_date().alias("file_date"),
    )
    bad = {name: F.col(f"c_{name}").isNotNull() & F.col(f"t_{name}").isNull() for name in typed_names}
    failed_field = F.coalesce(*[F.when(bad[n], F.lit(n)) for n in typed_names])
    failed_raw = F.coalesce(*[F.when(bad[n], F.col(f"raw_{n}")) for n in typed_names])
    out = []
    for c in LOG_COLUMNS:
        if c in NARRATION_PARTS:
            out.append(F.col(f"p_{c}").alias(c))
        elif c in typed_names:
            out.append(F.col(f"t_{c}").alias(c))
        else:
            out.append(F.col(f"c_{c}").alias(c))
    return parsed.select(
        "source_path",
        "line_no",
        "file_date",
        *out,
        failed_field.alias("failed_field"),
        failed_raw.alias("failed_raw"),
    )


def clean_rows(typed: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """The given columns of the lines that typed cleanly.

    The selection is a generator over each line's own values, so the
    failure test is read from the typed columns instead of being pushed
    below them (which would run every parser twice per line).
    """
    ok = F.col("failed_field").isNull()
    return typed.select(F.inline(F.when(ok, F.array(F.struct(*columns)))))


def product_lines(typed: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The statement log rows of typed lines: clean lines of this product."""
    return clean_rows(typed, LOG_COLUMNS).where(F.col("txns_id") == cfg.product_code)


def statement_log(lines: DataFrame, day: dt.date, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Business day ``day``'s statement log: this product's typed lines.

    Reads only the day's files, one copy of each, skips headers, drops
    quarantined lines and keeps lines whose narration code is the product
    code. Lines of other transaction dates stay.
    """
    return product_lines(typed_lines(one_copy_per_file(files_of_day(lines, day, cfg)), cfg), cfg)


def quarantined(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("failed_field").isNotNull()).select(
        "source_path", "line_no", F.col("failed_field").alias("field"),
        F.col("failed_raw").alias("raw"),
    )


def statement_backfill(lines: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every file typed into one table with its folder date; no product filter."""
    typed = typed_lines(one_copy_per_file(lines), cfg)
    return clean_rows(typed, ["file_date", "line_no", *LOG_COLUMNS])


def line_quarantine(lines: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Every line of every file that cannot be typed, with its first bad field."""
    return quarantined(typed_lines(lines, cfg))


def narration_decode(lines: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Narration parts of every data line, split exactly as stored."""
    parts = narration_columns("narration", cfg)
    return lines.where(F.col("line_no") != 1).select(
        "source_path",
        "line_no",
        *[parts[c].alias(c) for c in NARRATION_PARTS],
        part_count("narration", cfg).alias("part_count"),
    )


def file_selection(lines: DataFrame, day: dt.date, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """The statement files of business day ``day`` with their account and size."""
    return (
        files_of_day(lines, day, cfg)
        .groupBy("source_path")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .select(
            "source_path",
            F.regexp_extract("source_path", file_name_pattern(day, cfg), 1).alias("account"),
            F.lit(day).alias("business_date"),
            "line_count",
        )
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once under names differing only in case.

    ``identical`` is exact: every (line_no, twelve fields) row is grouped
    across the copies, NULL equal to NULL, and the file is identical when
    every such row is held by every copy. Paths and their line counts come
    from one pass reading only ``source_path``; only the lines of
    redelivered files are read in full.
    """
    per_path = lines.groupBy("source_path").agg(F.count(F.lit(1)).alias("n_lines"))
    groups = (
        per_path.groupBy(F.lower("source_path").alias("file_key"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list(F.struct("source_path", "n_lines"))).alias("files"),
        )
        .where(F.col("copies") >= 2)
    )
    dup_lines = lines.join(
        groups.select("file_key", "copies"), F.lower(lines["source_path"]) == groups["file_key"]
    )
    differing = (
        dup_lines.groupBy("file_key", "copies", "line_no", *RAW_FIELDS)
        .agg(F.count_distinct("source_path").alias("holders"))
        .where(F.col("holders") < F.col("copies"))
        .select("file_key")
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    return groups.join(differing, "file_key", "left").select(
        "file_key",
        F.col("copies").cast("bigint").alias("copies"),
        F.transform("files", lambda f: f["source_path"]).alias("paths"),
        F.col("files")[0]["n_lines"].cast("bigint").alias("lines"),
        F.col("differs").isNull().alias("identical"),
    )


def balance_breaks(
    lines: DataFrame, cfg: ReconConfig = DEFAULT, block_lines: int = 4096
) -> DataFrame:
    """Lines whose running balance does not follow from the previous typed line.

    The previous typed line is the nearest earlier line of the same file
    that typed cleanly. To avoid gathering a whole file into one task,
    lines are cut into blocks of ``block_lines`` line numbers: windows
    inside each block give most predecessors (and each block's last line),
    and the first line of a block takes the last typed line of the nearest
    earlier non-empty block from a window over one row per block. Both
    branches read the same (file, block) partitioning, so lines are
    shuffled once.
    """
    typed = typed_lines(lines, cfg)
    good = clean_rows(
        typed, ["source_path", "line_no", "running_balance", "amount", "drcr_flag"]
    ).select(
        "source_path",
        "line_no",
        "running_balance",
        "amount",
        F.upper(F.col("drcr_flag")).alias("flag"),
        F.floor(F.col("line_no") / block_lines).alias("block"),
    )
    in_block = Window.partitionBy("source_path", "block").orderBy("line_no")
    whole_block = Window.partitionBy("source_path", "block")
    windowed = (
        good.withColumn("prev_line", F.lag("line_no").over(in_block))
        .withColumn("prev_balance", F.lag("running_balance").over(in_block))
        .withColumn("block_last", F.max("line_no").over(whole_block))
    )
    block_ends = windowed.where(F.col("line_no") == F.col("block_last")).select(
        "source_path",
        "block",
        F.lag("line_no").over(Window.partitionBy("source_path").orderBy("block")).alias("earlier_line"),
        F.lag("running_balance").over(Window.partitionBy("source_path").orderBy("block"))
        .alias("earlier_balance"),
    )
    checked = (
        windowed.join(block_ends, ["source_path", "block"])
        .withColumn("previous_line_no", F.coalesce("prev_line", "earlier_line"))
        .withColumn(
            "previous_balance",
            F.when(F.col("prev_line").isNotNull(), F.col("prev_balance"))
            .otherwise(F.col("earlier_balance")),
        )
        .where(F.col("previous_line_no").isNotNull() & F.col("previous_balance").isNotNull())
        .where(F.col("amount").isNotNull() & F.col("flag").isin(cfg.credit_flag, cfg.debit_flag))
        .where(F.col("running_balance").isNotNull())
    )
    signed = F.when(F.col("flag") == cfg.credit_flag, F.col("amount")).otherwise(-F.col("amount"))
    expected = (F.col("previous_balance") + signed).cast("decimal(38,2)")
    return (
        checked.withColumn("expected_balance", expected)
        .where(F.col("running_balance") != F.col("expected_balance"))
        .select(
            "source_path",
            "line_no",
            F.col("previous_line_no").cast("int").alias("previous_line_no"),
            "expected_balance",
            "running_balance",
            (F.col("running_balance") - F.col("expected_balance"))
            .cast("decimal(38,2)")
            .alias("gap"),
        )
    )


def product_code_mix(backfill: DataFrame, cfg: ReconConfig = DEFAULT) -> DataFrame:
    """Lines and values per narration code and posting day of the typed table."""
    flag = F.col("drcr_flag")
    zero = F.lit(0).cast("decimal(38,2)")
    return backfill.groupBy("file_date", "txns_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(flag == cfg.credit_flag, F.col("amount"))), zero)
        .cast("decimal(38,2)")
        .alias("credit_amount"),
        F.coalesce(F.sum(F.when(flag == cfg.debit_flag, F.col("amount"))), zero)
        .cast("decimal(38,2)")
        .alias("debit_amount"),
        F.count_if(~F.coalesce(flag.isin(cfg.credit_flag, cfg.debit_flag), F.lit(False)))
        .alias("other_flag_lines"),
    )


# A file of folder YYYY/MM/DD whose name carries the same date stamp.
STAMP_RX = r"/BS_(\d{8})_[^/]+\.(?i:csv)$"


def dated_file(path: Column | str = "source_path") -> Column:
    """The path is a statement file whose name stamp is its folder's date."""
    c = F.col(path) if isinstance(path, str) else path
    folder_stamp = F.concat(F.substring(c, 1, 4), F.substring(c, 6, 2), F.substring(c, 9, 2))
    stamp = F.regexp_extract(c, STAMP_RX, 1)
    return c.rlike(FOLDER_DATE_RX) & (stamp != "") & (stamp == folder_stamp)


def statement_log_by_day(
    lines: DataFrame, first: dt.date, last: dt.date, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """The statement log of every business date of a range, keyed by ``report_date``.

    For each date D, exactly ``statement_log(lines, D)``: lines of D's
    folder whose file name carries D's stamp, one copy of each file.
    """
    if cfg.statement_prefix != "BS_":
        raise ValueError("dated file pattern assumes the BS_ prefix")
    lo, hi = first.strftime("%Y/%m/%d"), (last + dt.timedelta(days=1)).strftime("%Y/%m/%d")
    path = F.col("source_path")
    in_range = lines.where((path >= lo) & (path < hi))
    typed = typed_lines(one_copy_per_file(in_range, dated_file()), cfg)
    return clean_rows(
        typed.withColumnRenamed("file_date", "report_date"), ["report_date", *LOG_COLUMNS]
    ).where(F.col("txns_id") == cfg.product_code)
