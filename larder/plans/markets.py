"""Per-market eligibility rules, held as data.

Each market decides which recipes are plannable (the pool) and which recipe
weeks are checked for missing prices.  The rules differ in many small ways,
so they are declared here once and turned into Column predicates by
:func:`rule`; the plans never hard-code a market's rule inline.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.predicates import (
    allow_values,
    contains_none,
    deny_values,
    exclude_patterns,
    present,
)

READY = "ready for menu planning"

# Title words that mark test or discarded recipes.
TITLE_WORDS_BASIC = ("not use", "wrong")
TITLE_WORDS = ("not use", "wrong", "test")
TITLE_WORDS_GB = ("not use", "wrong", "test", "brexit")

# Recipe-code patterns (SQL LIKE, case-sensitive) excluded in CA.
CA_CODE_EXCLUDED = ("C%", "%-FR", "ADD%", "RMOD%", "RCON%", "RAO%", "RRS%")
# Recipe-code patterns excluded in DACH.
DACH_CODE_EXCLUDED = ("%CH", "TEST%", "HE%", "ADD%", "CO%", "XMAS%")


@dataclass(frozen=True)
class Rule:
    """A conjunction of simple tests on named columns.

    ``status_in``/``status_not_in`` compare the lower-cased status;
    ``title_without`` lists words that must not occur in the lower-cased
    title; ``code_not_like`` lists case-sensitive LIKE patterns, and
    ``code_not_like_upper`` patterns tested on the upper-cased code.
    """
    status_col: str = "status"
    title_col: str = "title"
    code_col: str = "unique_recipe_code"
    status_in: tuple[str, ...] | None = None
    status_not_in: tuple[str, ...] | None = None
    title_without: tuple[str, ...] = ()
    code_not_like: tuple[str, ...] = ()
    code_not_like_upper: tuple[str, ...] = ()
    extra: tuple = field(default_factory=tuple)


def rule(r: Rule) -> Column:
    cond = F.lit(True)
    if r.status_in is not None:
        cond = cond & allow_values(r.status_col, r.status_in, fold="lower")
    if r.status_not_in is not None:
        cond = cond & deny_values(r.status_col, r.status_not_in, fold="lower")
    if r.title_without:
        cond = cond & contains_none(r.title_col, r.title_without)
    if r.code_not_like:
        cond = cond & exclude_patterns(r.code_col, r.code_not_like)
    if r.code_not_like_upper:
        cond = cond & exclude_patterns(r.code_col, r.code_not_like_upper, fold="upper")
    for e in r.extra:
        cond = cond & e()
    return cond


# --- Missing-price eligibility, per priced-picklist market ------------------

def _fr_ready_or_not_nl() -> Column:
    """Planned FR recipes count only without 'NL' in the code."""
    return (F.lower("recipe_status") == READY) | ~F.col("unique_recipe_code").like("%NL%")


MISSING_PRICE_RULES: dict[str, Rule] = {
    "dkse": Rule(status_col="recipe_status", status_not_in=("inactive", "rejected")),
    "fr": Rule(status_col="recipe_status", status_in=(READY, "planned"),
               extra=(_fr_ready_or_not_nl,)),
    "gb": Rule(status_col="recipe_status", status_in=(READY, "final cook"),
               title_without=TITLE_WORDS_GB, code_not_like=("%MOD%", "%ASD%", "GC%")),
    "it": Rule(status_col="recipe_status", status_in=(READY,)),
    "ca": Rule(status_col="recipe_status", status_in=(READY, "active", "in development"),
               title_without=TITLE_WORDS, code_not_like=CA_CODE_EXCLUDED),
}


def dach_catalog_allowed() -> Column:
    """DACH catalogue recipes whose priced weeks are checked for missing prices."""
    status = F.col("status")
    return (rule(Rule(code_col="uniquerecipecode", status_in=(READY, "pool", "rework"),
                      title_without=TITLE_WORDS_BASIC, code_not_like=DACH_CODE_EXCLUDED))
            & ((status == READY) | F.col("versionused").isNotNull())
            & present("primaryprotein")
            & (F.col("country") == "DACH")
            & ~F.col("title").like("PLACEH%")
            & ((status == READY) | (F.col("absolutelastused") >= "2019-W01")))
