"""Filtering pages by lists of URLs and by host rules.

A list of URLs can be far too long to send to every task.  A blocked Bloom
filter of its canonical forms has a fixed size, answers for most pages that
they are not listed, and passes the few possible hits to an exact join with
the list, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in one block, and the bits that a URL sets in its block.
BLOCK_WORDS = 8
BITS_PER_URL = 6


class HostRule(NamedTuple):
    """``verdict`` for pages of ``host`` and its subdomains whose path starts with ``path``."""
    host: str
    path: str
    verdict: str


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host without a leading ``www.`` or ``m.``, and path without an ending slash.

    Scheme, query and fragment don't tell pages apart.  Null without a host.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"/+$", "")))


def host_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> Column:
    """``struct<rule, verdict>`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    dotted = F.concat(F.lit("."), host)
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = dotted.endswith(f".{rule.host}") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's block, and for each of its bits the word in the block and the mask."""
    hashes = hashes.view(np.uint64)
    block = (hashes >> np.uint64(32)) % np.uint64(blocks)
    mixed = (hashes & np.uint64(0xFFFFFFFF))[:, None] * np.array(
        [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xD3A2646D], np.uint64)
    place = (mixed >> np.uint64(23)) & np.uint64(BLOCK_WORDS * 64 - 1)
    word = block[:, None] * np.uint64(BLOCK_WORDS) + place // np.uint64(64)
    return word.astype(np.int64), np.uint64(1) << (place % np.uint64(64))


def build_filter(hashes: DataFrame, blocks: int) -> np.ndarray:
    """Blocked Bloom filter of a column of 64-bit hashes, as an array of words.

    Each task folds its own rows into words; equal words are then joined by
    bitwise or.  The filter's size, ``64 * blocks`` bytes, is what reaches the
    driver, whatever the length of the list.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = np.zeros(blocks * BLOCK_WORDS, np.uint64)
        for batch in batches:
            at, mask = _bits(batch.iloc[:, 0].to_numpy(), blocks)
            np.bitwise_or.at(words, at.ravel(), mask.ravel())
        used = np.flatnonzero(words)
        yield pd.DataFrame({"at": used, "word": words[used].view(np.int64)})

    table = hashes.mapInPandas(fold, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word"))
    found = table.toPandas()
    words = np.zeros(blocks * BLOCK_WORDS, np.uint64)
    words[found["at"].to_numpy()] = found["word"].to_numpy().astype(np.int64).view(np.uint64)
    return words


def in_filter(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """False for hashes that are certainly not in the filter."""
    at, mask = _bits(hashes, len(words) // BLOCK_WORDS)
    return ((words[at] & mask) == mask).all(axis=1)


def maybe_listed(hashed: Column, words: np.ndarray) -> Column:
    """:func:`in_filter` for a column."""
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(in_filter(batch.to_numpy(), words))

    return F.pandas_udf(look_up, "boolean")(hashed)


def judge_pages(pages: DataFrame, listed: DataFrame, rules: Sequence[HostRule], blocks: int = 1 << 14) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``pages`` needs ``page_id`` and ``url``, ``listed`` a column ``url`` of blocked
    ones.  The longest host rule that fits decides; without one, a page is
    blocked if its canonical URL is in the list.  Pages without a host are
    allowed, and so are all pages without a rule if the list is empty.  Repeated
    pages are judged each.  ``blocks`` sets the filter's size (1 MB by default):
    a fuller filter passes more pages to the join but never changes a verdict.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          canonical_url(F.col("url")).alias("canonical"))
    judged = judged.withColumn("_rule", host_rule(F.col("host"), F.col("path"), rules))
    blocked = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    words = build_filter(blocked.select(F.xxhash64("canonical")), blocks)
    judged = judged.withColumn("_maybe", F.col("canonical").isNotNull()
                               & maybe_listed(F.xxhash64(F.coalesce("canonical", F.lit(""))), words))
    # Pages that the filter clears get a null key, so they match nothing.
    judged = judged.withColumn("_key", F.when(F.col("_maybe") & F.col("_rule").isNull(), F.col("canonical")))
    sure = judged.where("_key is null").withColumn("_hit", F.lit(False))
    hits = judged.where("_key is not null").join(
        blocked.select(F.col("canonical").alias("_key"), F.lit(True).alias("_hit")), "_key", "left")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_hit"), "block").otherwise("allow"))
    return sure.unionByName(hits).select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                                         verdict.alias("verdict"), "url")
