"""Text cleaning and narration decoding as JVM-side column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.config import DEFAULT, ReconConfig

NARRATION_PARTS = ("txns_id", "rrn_num", "mobile_num", "aggent_id")


def clean_text(col: Column | str, cfg: ReconConfig = DEFAULT) -> Column:
    """Trim spaces and read the configured null spellings as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed.isin(*cfg.null_spellings), F.lit(None).cast("string")).otherwise(trimmed)


def split_parts(col: Column | str, cfg: ReconConfig = DEFAULT) -> Column:
    """Split on the narration separator, keeping empty parts; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(cfg.narration_separator), -1)


def narration_columns(col: Column | str, cfg: ReconConfig = DEFAULT) -> dict[str, Column]:
    """Parts one to four of a narration as named columns.

    A missing part is NULL and an empty one is ''; parts after the fourth
    are ignored.
    """
    parts = split_parts(col, cfg)
    return {name: F.get(parts, i) for i, name in enumerate(NARRATION_PARTS)}


def part_count(col: Column | str, cfg: ReconConfig = DEFAULT) -> Column:
    """Number of separator-delimited parts; 0 for NULL text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(split_parts(c, cfg)))


def near_label(col: Column | str, labels: tuple[str, ...]) -> Column:
    """The configured label the text equals after trimming and upper-casing."""
    c = F.col(col) if isinstance(col, str) else col
    norm = F.upper(F.trim(c))
    return F.when(norm.isin(*labels), norm).otherwise(F.lit(None).cast("string"))
