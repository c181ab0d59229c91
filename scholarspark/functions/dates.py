"""Date expressions. Vendor dates are text and some are malformed; those become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scholarspark.functions._col import ColumnOrName, as_col


def parse_date(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date; text that is not a valid calendar date (or empty) gives null."""
    return F.try_to_date(as_col(col), fmt)


def parse_timestamp(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to a timestamp without time zone (a date parses to midnight)."""
    return F.try_to_timestamp(as_col(col), F.lit(fmt)).cast("timestamp_ntz")


def year_of(col: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Year of a text date; null when the text is not a valid date."""
    return F.year(parse_date(col, fmt))
