"""Live ingestion of statement files and of the settlement feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig
from tallyline.operators.settlements import SETTLEMENT_KEY
from tallyline.plans import statement
from tallyline.sources.keyed import hashed, merge_keyed, read_keyed, write_parts
from tallyline.sources.tables import DDL, SETTLEMENTS, STATEMENT_LINES
from tallyline.streaming.common import drain, take_in


def ingest_statements(
    spark: SparkSession, tables_dir: str, work: str, cfg: ReconConfig = DEFAULT
) -> DataFrame:
    """Type newly arrived statement lines; return all typed lines so far.

    Each line is typed once, when it arrives. A file's lines may come in
    several arrivals, and lines that fail to type stay in the result with
    their failure (see ``statement.quarantined``).
    """
    return take_in(
        spark, tables_dir, STATEMENT_LINES, work, lambda lines: statement.typed_lines(lines, cfg)
    )


def ingested_statements(typed: DataFrame) -> DataFrame:
    """The statement table of the lines typed so far, one copy of each file."""
    columns = ["file_date", "line_no", *statement.LOG_COLUMNS]
    return statement.clean_rows(statement.one_copy_per_file(typed), columns)


def _settlement_parts(settlements: DataFrame) -> DataFrame:
    """Rows that settle the same thing as one, with its last load."""
    return settlements.groupBy(*SETTLEMENT_KEY).agg(F.max("loaded_at").alias("loaded_at"))


def _totals(settlements: DataFrame) -> DataFrame:
    return settlements.groupBy("rrn_num").agg(
        F.sum("amount").cast("decimal(38,2)").alias("settled_amount"),
        F.count_distinct("aggent_id").cast("bigint").alias("agents"),
        F.min("value_date").alias("first_value_date"),
        F.max("value_date").alias("last_value_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_settlements(spark: SparkSession, tables_dir: str, work: str, parts: int = 64) -> DataFrame:
    """Per RRN: settled amount over distinct settlements, agents, dates, last load.

    Distinct settlements and the totals per RRN are two tables split alike by
    a hash of the RRN. A batch merges its rows into the first and replaces
    the totals of only those parts.
    """
    rule = hashed("rrn_num", parts=parts)

    def merge(batch: DataFrame, _: int) -> None:
        merged = merge_keyed(_settlement_parts(batch), f"{work}/settlements", rule, _settlement_parts)
        write_parts(_totals(merged), f"{work}/totals", rule)

    drain(spark, tables_dir, SETTLEMENTS, work, merge)
    totals = read_keyed(spark, f"{work}/totals")
    return _totals(spark.createDataFrame([], DDL[SETTLEMENTS])) if totals is None else totals
