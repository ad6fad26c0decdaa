"""Input tables, read as Parquet datasets under one root folder.

Each reader returns the table as stored; callers select the columns they
need so Parquet reads only those, and filters on dates and codes reach
the scan as pushed-down predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LEDGER = "wallet_ledger"
NOTICES = "collect_notifications"
SETTLEMENTS = "bank_settlements"
STATEMENT_LINES = "statement_lines"
HOLDERS = "wallet_holders"
STATEMENT_FILES = "statement_files"

TABLES = (LEDGER, NOTICES, SETTLEMENTS, STATEMENT_LINES, HOLDERS)

# Columns of each input, in stored order.
COLUMNS = {
    LEDGER: (
        "ledger_txn_id", "unique_identification_no", "retailer_wallet_id",
        "amount_transferred", "dr_cr", "comments", "transfer_date",
    ),
    NOTICES: (
        "request_id", "client_id", "transfer_unique_no", "transfer_type", "status",
        "transfer_amt", "transfer_timestamp", "remitter_ifsc", "remitter_account",
        "remarks", "received_at",
    ),
    SETTLEMENTS: ("rrn_num", "aggent_id", "amount", "value_date", "loaded_at"),
    STATEMENT_LINES: (
        "source_path", "line_no", "row_number", "transaction_date",
        "cod_account_number", "narration", "value_date", "cheque_number",
        "drcr_flag", "amount", "date_post", "running_balance", "urn",
        "bank_reference_number",
    ),
    HOLDERS: (
        "ret_wallet_id", "retailer_id", "retailer_name", "agent_code", "mobile_no",
        "state_code", "kyc_status", "onboarded_on", "updated_at",
    ),
}

# Spark DDL of each input, used to declare schemas for streaming reads.
DDL = {
    LEDGER: (
        "ledger_txn_id BIGINT, unique_identification_no STRING, retailer_wallet_id STRING, "
        "amount_transferred DECIMAL(18,2), dr_cr STRING, comments STRING, "
        "transfer_date TIMESTAMP_NTZ"
    ),
    NOTICES: (
        "request_id STRING, client_id STRING, transfer_unique_no STRING, "
        "transfer_type STRING, status STRING, transfer_amt DECIMAL(18,2), "
        "transfer_timestamp TIMESTAMP_NTZ, remitter_ifsc STRING, remitter_account STRING, "
        "remarks STRING, received_at TIMESTAMP_NTZ"
    ),
    SETTLEMENTS: (
        "rrn_num STRING, aggent_id STRING, amount DECIMAL(18,2), value_date DATE, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    STATEMENT_LINES: (
        "source_path STRING, line_no INT, row_number STRING, transaction_date STRING, "
        "cod_account_number STRING, narration STRING, value_date STRING, "
        "cheque_number STRING, drcr_flag STRING, amount STRING, date_post STRING, "
        "running_balance STRING, urn STRING, bank_reference_number STRING"
    ),
    HOLDERS: (
        "ret_wallet_id STRING, retailer_id STRING, retailer_name STRING, "
        "agent_code STRING, mobile_no STRING, state_code STRING, kyc_status STRING, "
        "onboarded_on DATE, updated_at TIMESTAMP_NTZ"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class Tables:
    """The inputs of one data set, read lazily from ``root``."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    @property
    def ledger(self) -> DataFrame:
        return self.read(LEDGER)

    @property
    def notices(self) -> DataFrame:
        return self.read(NOTICES)

    @property
    def settlements(self) -> DataFrame:
        return self.read(SETTLEMENTS)

    @property
    def statement_lines(self) -> DataFrame:
        return self.read(STATEMENT_LINES)

    @property
    def statement_files(self) -> DataFrame:
        """Statement files as delivered: ``source_path`` and the whole text, ``content``."""
        return self.read(STATEMENT_FILES)

    @property
    def holders(self) -> DataFrame:
        return self.read(HOLDERS)
