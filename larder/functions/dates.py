"""Week, date-key and timestamp expressions.

Weeks are ``YYYY-Www`` text; with zero padding their text order is their time
order, so ranges are plain string comparisons that Parquet can push down.
Timestamps are produced without a zone, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col


def week_range(c: Column | str, first: str | None, last: str | None) -> Column:
    """Inclusive range on week text; either bound may be open."""
    c = col(c)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (c >= first)
    if last is not None:
        cond = cond & (c <= last)
    return cond


def date_key_to_timestamp(c: Column | str) -> Column:
    """A ``yyyyMMdd`` integer key to midnight of that day; invalid keys give NULL."""
    parsed = F.try_to_timestamp(col(c).cast("string"), F.lit("yyyyMMdd"))
    return parsed.cast("timestamp_ntz")


def text_to_timestamp(c: Column | str) -> Column:
    """Timestamp text such as '2023-07-28 09:05:00'; unreadable text gives NULL."""
    return col(c).try_cast("timestamp_ntz")


def week_gap(last: Column | str, nxt: Column | str) -> Column:
    """``next - last`` running week numbers, 0 when either is NULL."""
    last, nxt = col(last), col(nxt)
    return F.when(last.isNotNull() & nxt.isNotNull(), nxt - last).otherwise(F.lit(0))
