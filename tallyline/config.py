"""Business vocabulary of the reconciliation, kept in one frozen object.

Every label, rail name, product code and text format the jobs compare
against lives here, so a deployment with other spellings changes one
object and no query code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReconConfig:
    # Ledger movement labels (`comments` column), compared exactly.
    recharge: str = "RECHARGE"
    recharge_reversal: str = "RECHARGE_REVERSAL"
    loan: str = "LOAN"
    loan_reversal: str = "LOAN_REVERSAL"

    # Gateway status of a transfer that reached the collection account.
    credited: str = "CREDITED"
    # Tie order for "latest status" picks: earlier in the tuple wins a tie.
    status_precedence: tuple[str, ...] = ("RETURNED", "REJECTED", "CREDITED", "PENDING")

    # Payment rails reported as their own control-total columns.
    rails: tuple[str, ...] = ("IMPS", "NEFT", "RTGS", "UPI")

    # Narration code of this business's product lines on the bank statement.
    product_code: str = "900001"
    narration_separator: str = "/"

    # Constant labels of the rail extremes report.
    report_label: str = "detail"
    aggregator_label: str = "bank"

    # Statement text that stands for a missing value (after trimming).
    null_spellings: tuple[str, ...] = ("", "NA", "NaN")

    # Statement debit / credit flags.
    debit_flag: str = "D"
    credit_flag: str = "C"

    # Folder under each day's YYYY/MM/DD folder that holds statement files,
    # and the file-name stem before the date stamp.
    statement_folder: str = "bank_statements"
    statement_prefix: str = "BS_"

    @property
    def recon_ledger_labels(self) -> tuple[str, str]:
        """Ledger labels that count as money into the wallet for a top-up."""
        return (self.recharge, self.loan_reversal)

    @property
    def volume_labels(self) -> tuple[str, str]:
        """Ledger labels counted as the day's transactions in control totals."""
        return (self.recharge, self.loan)

    @property
    def configured_labels(self) -> tuple[str, ...]:
        return (self.recharge, self.recharge_reversal, self.loan, self.loan_reversal)


DEFAULT = ReconConfig()

# Default business date of single-day jobs and the default backfill range.
DEFAULT_BUSINESS_DATE = dt.date(2024, 1, 15)
DEFAULT_FIRST_DATE = dt.date(2024, 1, 1)
DEFAULT_LAST_DATE = dt.date(2024, 3, 31)


@dataclass(frozen=True)
class DateRange:
    first: dt.date = DEFAULT_FIRST_DATE
    last: dt.date = DEFAULT_LAST_DATE
    days: tuple[dt.date, ...] = field(init=False)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"empty date range {self.first} .. {self.last}")
        n = (self.last - self.first).days + 1
        object.__setattr__(
            self, "days", tuple(self.first + dt.timedelta(days=i) for i in range(n))
        )
