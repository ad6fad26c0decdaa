"""tallyline: wallet top-up reconciliation on Spark.

Lines up a wallet ledger, a collection gateway's transfer notices and the
bank's statement files and settlement feed, and reports where they
disagree. Every job is a DataFrame plan; see README.md for the catalogue.
"""

from tallyline.config import DEFAULT, ReconConfig

__all__ = ["DEFAULT", "ReconConfig"]
