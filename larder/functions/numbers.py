"""Numeric parsing of free-text fields and numeric labels.

Cooking times and versions are stored as text that may be '', '5-10',
'120 min' or 'abc'.  Every parse uses ``try_cast`` so a bad value becomes NULL
under both ANSI and legacy SQL modes instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col, is_blank


def to_float(c: Column | str) -> Column:
    """Text to float; only plain numbers count, so '20d' and 'NaN' give NULL."""
    c = col(c)
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), c).try_cast("float")


def to_int(c: Column | str) -> Column:
    """Text to int; fractions, letters and blanks give NULL."""
    return col(c).try_cast("int")


def to_int_truncated(c: Column | str) -> Column:
    """Text to int, dropping a decimal fraction first ('20.5' gives 20)."""
    body = F.regexp_extract(F.trim(col(c)), r"^([+-]?[0-9]+)(\.[0-9]*)?$", 1)
    return F.when(body != "", body).try_cast("int")


def duration_label(c: Column | str, default: float) -> Column:
    """Minutes from a catalogue time label.

    Blank or one character gives ``default``; more than three characters give
    the first two characters as a number, or ``default`` if they are not one;
    two or three characters are read whole (NULL if unreadable).  So '20-30'
    gives 20, '120 min' 12, '5' the default and 'abc' NULL.
    """
    c = col(c)
    fallback = F.lit(default).cast("float")
    size = F.coalesce(F.length(c), F.lit(0))
    long_label = F.coalesce(to_float(F.left(c, F.lit(2))), fallback)
    return F.when(size > 3, long_label).when(size > 1, to_float(c)).otherwise(fallback)


def minutes_or_default(c: Column | str, default: float = 99.0) -> Column:
    """``default`` for a blank time, else the time read as a number."""
    return F.when(is_blank(c), F.lit(default).cast("float")).otherwise(to_float(c))


def total_minutes(on: Column | str, on_max: Column | str, off: Column | str,
                  off_max: Column | str, mode: str = "standard") -> Column:
    """Hands-on plus hands-off minutes, preferring the maxima.

    ``standard``: (on if on_max is blank or off_max is 0, else on_max) +
    (off if off_max is blank or 0, else off_max).
    ``zero_only``: a maximum is replaced only when it is 0, and the hands-off
    fallback is read as a whole number; a blank maximum gives NULL.
    ``fixed_fallback``: as standard, but each fallback is 99.
    Any NULL term makes the total NULL.
    """
    on, on_max, off, off_max = col(on), col(on_max), col(off), col(off_max)
    off_max_zero = to_float(off_max) == 0
    if mode == "zero_only":
        first = F.when(to_float(on_max) == 0, to_float(on)).otherwise(to_float(on_max))
        second = F.when(off_max_zero, to_int_truncated(off)).otherwise(to_float(off_max))
        return (first + second).cast("float")
    if mode == "standard":
        fallback_on, fallback_off = to_float(on), to_float(off)
    elif mode == "fixed_fallback":
        fallback_on = fallback_off = F.lit(99.0).cast("float")
    else:
        raise ValueError(f"unknown total-minutes mode {mode!r}")
    first = (F.when((on_max == "") | off_max_zero | on_max.isNull(), fallback_on)
              .otherwise(to_float(on_max)))
    second = (F.when((off_max == "") | off_max_zero | off_max.isNull(), fallback_off)
               .otherwise(to_float(off_max)))
    return (first + second).cast("float")


def nutrient_sentinel(c: Column | str, mode: str) -> Column:
    """Mark unknown nutrient values.

    ``zero``: 0 becomes 999, NULL stays NULL.  ``zero_or_null``: 0 and NULL
    become 999.  ``null_to_zero``: NULL becomes 0.
    """
    c = col(c)
    if mode == "zero":
        out = F.when(c == 0, F.lit(999.0)).otherwise(c)
    elif mode == "zero_or_null":
        out = F.when(c.isNull() | (c == 0), F.lit(999.0)).otherwise(c)
    elif mode == "null_to_zero":
        out = F.coalesce(c, F.lit(0.0))
    else:
        raise ValueError(f"unknown nutrient mode {mode!r}")
    return out.cast("double")


def price_label(c: Column | str) -> Column:
    """A price as text, 'na' when it is NULL."""
    return F.coalesce(col(c).cast("string"), F.lit("na"))


def round_cost(c: Column | str, digits: int = 2) -> Column:
    """Half-up rounding of an exact decimal cost."""
    return F.round(col(c), digits)
