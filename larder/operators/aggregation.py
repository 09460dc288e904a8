"""List aggregates and conditional sums.

Collected lists have no defined order in SQL.  These aggregates sort them, so
the same input always gives the same text; paired lists (codes and names) are
sorted together as structs so that position i of each list describes the
same row.  NULL elements are skipped and an empty group gives ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import col


def set_text(c: Column | str, sep: str) -> Column:
    """Distinct non-NULL values, sorted and joined with ``sep``."""
    return F.concat_ws(sep, F.sort_array(F.collect_set(col(c))))


class TupleList:
    """The rows of a group as one sorted array of tuples, with texts and counts read from it.

    Several texts and counts taken from one ``TupleList`` share a single
    aggregate, so a list, its paired list and its distinct count come out of
    one shuffle, where ``distinct`` followed by ``groupBy`` and
    ``count_distinct`` would plan three.  With ``distinct`` repeated tuples
    are kept once (``collect_set`` also drops them before the shuffle).
    """

    def __init__(self, cols: Sequence[Column | str], distinct: bool = False):
        self.fields = [f"f{i}" for i in range(len(cols))]
        tup = F.struct(*[col(c).alias(f) for c, f in zip(cols, self.fields)])
        self.array = F.sort_array(F.collect_set(tup) if distinct else F.collect_list(tup))

    def values(self, i: int) -> Column:
        """The non-NULL values of field ``i``, in the array's order."""
        return F.filter(F.transform(self.array, _field_getter(self.fields[i])),
                        lambda v: v.isNotNull())

    def text(self, i: int, sep: str) -> Column:
        """Field ``i`` of every tuple joined with ``sep``; NULL values skipped."""
        return F.concat_ws(sep, F.transform(self.array, _field_getter(self.fields[i])))

    def count(self, i: int, distinct: bool = False) -> Column:
        """``count(field)`` or ``count(DISTINCT field)`` over the group's tuples."""
        vals = self.values(i)
        return F.size(F.array_distinct(vals) if distinct else vals).cast("long")


def _field_getter(name: str):
    # A one-argument function, so ``transform`` passes only the element.
    def get(s: Column) -> Column:
        return s[name]
    return get


def sum_when(cond: Column, amount: Column) -> Column:
    """``SUM(CASE WHEN cond THEN amount ELSE 0 END)``: 0 for rows outside ``cond``."""
    return F.sum(F.when(cond, amount).otherwise(F.lit(0)))
