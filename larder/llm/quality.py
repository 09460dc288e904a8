"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the
measurements and one bit per failed rule; a policy is a set of rules, so a new
policy version or the effect of leaving one rule out is a bitwise operation on
the ledger and never reads a text again.  All expressions are Spark's own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 8


def words_of(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found twice or more, the first included.

    Runs are compared by 64-bit hashes within one text.  Texts whose runs all
    differ, the usual case, stop after that test; the others sort their runs to
    find the equal ones and add up the stretches that these cover.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, window)))

    def covered(runs):
        # Sorted (hash, start) pairs: a run is repeated if a neighbour has its hash.
        pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs):
            hashes = F.transform(pairs, lambda p: p["h"])
            before = F.concat(F.array(F.lit(None).cast("long")), hashes)
            after = F.concat(F.slice(hashes, 2, F.size(hashes)), F.array(F.lit(None).cast("long")))
            marked = F.arrays_zip(pairs.alias("p"), before.alias("b"), after.alias("a"))
            twice = F.filter(marked, lambda m: (m["p"]["h"] == m["b"]) | (m["p"]["h"] == m["a"]))
            places = F.array_sort(F.transform(twice, lambda m: m["p"]["i"]))
            start = F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last"))
            return F.aggregate(places, start, lambda s, i: F.struct(
                (s["n"] + F.least(F.lit(window), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])

        return _let(pairs, repeated)

    count = lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)
    return F.when(F.size(words) <= window, 0).otherwise(_let(runs, count))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``measured`` of counts over each whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (of these,
    equal to an earlier one) and ``n_repeat_words``, all long.  Null and empty
    texts count 0 everywhere.  A column named ``measured`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(words):
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _let(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words")))

    return docs.withColumn("measured", _let(words_of(F.col(text)), counts))


def _share(part: str, whole: str, percent: int) -> Column:
    return 100 * F.col(f"measured.{part}") > percent * F.col(f"measured.{whole}")


def rules() -> dict[str, Column]:
    """Rules by name; true where a document fails.  A rule's bit is its place here:
    add new ones at the end, so that stored ledgers keep their meaning."""
    return {
        "few_words": F.col("measured.n_words") < 20,
        "repeated_words": _share("n_repeat_words", "n_words", 30),
        "duplicate_lines": (F.col("measured.n_dup_lines") > 2) & _share("n_dup_lines", "n_lines", 30),
        "symbols": _share("n_symbols", "n_words", 10),
        "short_words": F.col("measured.word_chars") < 2 * F.col("measured.n_words"),
        "long_words": F.col("measured.word_chars") > 25 * F.col("measured.n_words"),
    }


#: Policies by version: the rules whose failure rejects a document.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "duplicate_lines", "symbols", "short_words", "long_words"),
}


def ledger(measured: DataFrame, checks: Mapping[str, Column] | None = None) -> DataFrame:
    """``measured`` rows with ``failed``, a long that has bit k set if rule k fails."""
    checks = rules() if checks is None else checks
    bits = F.lit(0).cast("long")
    for k, failed in enumerate(checks.values()):
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << k)).otherwise(0).cast("long"))
    return measured.withColumn("failed", bits)


def policy_mask(names: Sequence[str], checks: Sequence[str] | None = None) -> int:
    """The bits of the named rules."""
    order = list(rules() if checks is None else checks)
    return sum(1 << order.index(name) for name in names)


def passes(names: Sequence[str], failed: str = "failed") -> Column:
    """True for documents that fail none of the named rules."""
    return F.col(failed).bitwiseAND(policy_mask(names)) == 0


def ablation(kept_ledger: DataFrame, names: Sequence[str]) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``n_failed`` (documents that fail
    it) and ``n_only`` (documents that only this rule rejects, so that a policy
    without it would keep them).  The ledger is first counted by its bits, of
    which there are few values, and an empty one gives zeros."""
    by_bits = kept_ledger.groupBy(F.col("failed").bitwiseAND(policy_mask(names)).alias("bits")).count()
    sums = [F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias(f"{kind}_{k}")
            for k, name in enumerate(names)
            for kind, hit in (("failed", F.col("bits").bitwiseAND(policy_mask([name])) != 0),
                              ("only", F.col("bits") == policy_mask([name])))]
    rows = F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"failed_{k}").alias("n_failed"),
                              F.col(f"only_{k}").alias("n_only")) for k, name in enumerate(names)))
    return by_bits.agg(*sums).select(F.inline(rows))
