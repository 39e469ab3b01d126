"""Text comparison helpers.

Codes and names compare exactly by default (binary), which keeps every
spelling apart and gives deterministic output.  Where a report should treat
case and accent variants as one value, compare under a collation instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CASE_AND_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def collated(df: DataFrame, columns: list[str], collation: str = CASE_AND_ACCENT_INSENSITIVE) -> DataFrame:
    """Re-type ``columns`` under ``collation``, so grouping, joins and
    distinct treat their case and accent variants as equal."""
    return df.withColumns({c: F.collate(F.col(c), collation) for c in columns})


def exact(c) -> Column:
    """A column back under binary comparison."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, "UTF8_BINARY")
