"""Text clean-up and labelling expressions.

All are built-in Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown on the dashboard for a value that is missing.
NOT_AVAILABLE = "not available"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Delete tabs and line feeds (carriage returns stay; no space is added)."""
    return F.regexp_replace(col(c), r"\t|\n", "")


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string.  White space is not blank."""
    c = col(c)
    return c.isNull() | (c == "")


def fill_blank(c: Column | str, default: str = NOT_AVAILABLE) -> Column:
    """Replace NULL or '' by ``default``."""
    c = col(c)
    return F.when(is_blank(c), F.lit(default)).otherwise(c)


def taxonomy_part(c: Column | str, n: int) -> Column:
    """The trimmed ``n``-th part of a ``Main - Cut`` label.

    A missing part is '' (so 'Tofu' has cut ''), and NULL stays NULL.
    """
    return F.trim(F.split_part(col(c), F.lit("-"), F.lit(n)))


def strict_concat(*cols: Column | str) -> Column:
    """Concatenate with no separator; NULL if any input is NULL."""
    return F.concat(*[col(c) for c in cols])


def search_text(first: Column | str, *optional: Column | str) -> Column:
    """``first`` followed by the optional parts; NULL only when ``first`` is."""
    return F.concat(col(first), *[F.coalesce(col(c), F.lit("")) for c in optional])


def vegetable_label(c: Column | str, on_null: str | None, on_empty: str | None) -> Column:
    """Separate replacements for a NULL and an empty vegetable."""
    c = col(c)
    return (F.when(c.isNull(), F.lit(on_null))
             .when(c == "", F.lit(on_empty))
             .otherwise(c))


def prefix_override(code: Column | str, prefix: str, label: str, other: Column) -> Column:
    """``label`` for codes starting with ``prefix``, else ``other``."""
    return F.when(col(code).startswith(prefix), F.lit(label)).otherwise(other)


def steps_or_default(steps: Column | str) -> Column:
    """Joined step text, or NA when absent or when it holds a run of empty steps.

    The run is matched as ' |  |  ' inside the text: two adjacent empty steps,
    or an empty step followed by one that starts with a blank.
    """
    s = col(steps)
    return F.when(s.isNull() | s.like("% |  |  %"), F.lit(NOT_AVAILABLE)).otherwise(s)


def change_label(kind: Column | str, added: Column | str, removed: Column | str) -> Column:
    """'added:<x>' / 'removed:<x>' for exact kinds with a non-empty value, else 'no change'."""
    kind, added, removed = col(kind), col(added), col(removed)
    return (F.when((kind == "added") & (added != ""), F.concat(F.lit("added:"), added))
             .when((kind == "removed") & (removed != ""), F.concat(F.lit("removed:"), removed))
             .otherwise(F.lit("no change")))
