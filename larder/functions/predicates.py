"""Row predicates for eligibility rules.

Each returns a boolean Column with SQL NULL logic: a NULL input makes the test
NULL, and ``where`` drops the row, exactly as the equivalent SQL would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col


def _fold(c: Column, fold: str | None) -> Column:
    if fold == "lower":
        return F.lower(c)
    if fold == "upper":
        return F.upper(c)
    if fold is None:
        return c
    raise ValueError(f"unknown fold {fold!r}")


def allow_values(c: Column | str, values: Iterable[str], fold: str | None = None) -> Column:
    """``c IN values``, optionally on the lower- or upper-cased value."""
    return _fold(col(c), fold).isin(list(values))


def deny_values(c: Column | str, values: Iterable[str], fold: str | None = None) -> Column:
    """``c NOT IN values``; NULL fails."""
    return ~_fold(col(c), fold).isin(list(values))


def exclude_patterns(c: Column | str, patterns: Iterable[str], fold: str | None = None) -> Column:
    """``c NOT LIKE p`` for every SQL ``LIKE`` pattern; NULL fails."""
    c = _fold(col(c), fold)
    cond = F.lit(True)
    for p in patterns:
        cond = cond & ~c.like(p)
    return cond


def contains_none(c: Column | str, words: Iterable[str], fold: str | None = "lower") -> Column:
    """None of ``words`` occurs in ``c`` (lower-cased by default); NULL fails."""
    return exclude_patterns(c, [f"%{w}%" for w in words], fold)


def present(c: Column | str) -> Column:
    """Non-empty and not 'N/A'; NULL fails."""
    c = col(c)
    return (F.length(c) > 0) & (c != "N/A")


def retired_sku(status: Column | str, inactive_scope: Column, archived_scope: Column) -> Column:
    """``(inactive_scope AND status has 'Inactive') OR (status has 'Archived' AND archived_scope)``.

    Containment is case-sensitive, so 'inactive' and 'ARCHIVED' are not retired.
    """
    s = col(status)
    return (inactive_scope & s.contains("Inactive")) | (s.contains("Archived") & archived_scope)
