"""Reading bank statement CSV files from the dated folder tree.

The bank delivers one CSV per collection account per posting day under
``<root>/YYYY/MM/DD/<folder>/BS_YYYYMMDD_<account>/BS_YYYYMMDD_<account>.csv``
(extension in either case). The jobs work on the *lines table* of those
files: one row per CSV record with the path relative to the root, its
1-based number in the file and the twelve fields as raw text (the first
record is the file's header and is kept as line 1).

Each file is read whole by one task, cut into records outside quotes and
parsed with ``from_csv`` against a twelve-string schema, so commas, line
breaks and doubled quotes inside quoted fields are text and nothing is
inferred. Statement files are one account's day, so a task holds one file,
never a whole day's data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.functions.dates import folder_for, stamp_for
from tallyline.plans.statement import RAW_FIELDS
from tallyline.sources.sinks import matching_paths

# A record: text up to a line end outside double quotes. Blank lines hold none.
RECORD_RX = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))++'

FIELDS_SCHEMA = ", ".join(f"{name} STRING" for name in RAW_FIELDS)


def day_glob(root: str, day: dt.date, cfg: ReconConfig = DEFAULT) -> str:
    """Glob of business day ``day``'s statement files; all parts come from ``day``."""
    return (
        f"{root.rstrip('/')}/{folder_for(day)}/*/{cfg.statement_prefix}{stamp_for(day)}_*/"
        f"{cfg.statement_prefix}{stamp_for(day)}_*.[cC][sS][vV]"
    )


def tree_glob(root: str, cfg: ReconConfig = DEFAULT) -> str:
    """Glob of every statement file in the tree."""
    return f"{root.rstrip('/')}/*/*/*/*/{cfg.statement_prefix}*/{cfg.statement_prefix}*.[cC][sS][vV]"


def lines_of_files(files: DataFrame) -> DataFrame:
    """The lines table of statement files given as ``source_path`` and ``content``."""
    records = F.regexp_extract_all("content", F.lit(RECORD_RX), F.lit(0))
    return (
        files.select("source_path", F.posexplode(records).alias("pos", "record"))
        .select(
            "source_path",
            (F.col("pos") + 1).cast("int").alias("line_no"),
            F.from_csv("record", FIELDS_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'}).alias("f"),
        )
        .select("source_path", "line_no", *[F.col(f"f.{n}").alias(n) for n in RAW_FIELDS])
    )


def read_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Statement files matching path globs: path relative to the tree's root, and text.

    Every file lies six levels below the root, so its relative path is its
    last six parts. Spark reports paths URL-encoded; a plus sign is itself.
    """
    found = [p for p in patterns if matching_paths(spark, p)]
    if not found:
        return spark.createDataFrame([], "source_path STRING, content STRING")
    encoded = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return spark.read.text(found, wholetext=True).select(
        F.substring_index(F.url_decode(encoded), "/", -6).alias("source_path"),
        F.col("value").alias("content"),
    )


def read_days(
    spark: SparkSession, root: str, days: tuple[dt.date, ...], cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Lines of the given business days' files only; other folders are never listed."""
    return lines_of_files(read_files(spark, [day_glob(root, day, cfg) for day in days]))


def read_tree(spark: SparkSession, root: str, cfg: ReconConfig = DEFAULT) -> DataFrame:
    return lines_of_files(read_files(spark, [tree_glob(root, cfg)]))
