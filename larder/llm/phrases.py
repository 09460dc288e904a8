"""Phrases whose words keep together, mined from stripes.

A stripe belongs to a prefix of zero or more words and counts the words that
follow it.  Each task counts its own texts, and stripes of one prefix are added
word by word after one shuffle.  Their entries are the counts of all phrases one
word longer, the entry of the prefix itself is its total, and the largest entry
tells whether a longer phrase covers it.

Two passes over the texts are enough: the first counts words and pairs, the
second only looks at longer phrases all of whose pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.urls import build_filter, in_filter
from larder.session import materialize

# A phrase ends at these marks; A-Z become lower case and tabs blanks.
END = b"."
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz ........." )
# Text that a task counts before it sends its stripes on.
COUNTED_BYTES = 10_000_000
# A stripe is split by its next words into so many parts, which tasks merge apart.
PARTS = 16
# The filter of frequent pairs has 64 bytes a block, 32 MB at most.
MOST_BLOCKS = 1 << 19
STRIPES = "lang string, prefix string, part int, words string, counts binary"
ENTRIES = "lang string, prefix string, word string, n long"


def split_words(texts: list[bytes]) -> pa.DictionaryArray:
    """All words of ``texts`` in order, and an ``END`` after each piece of a text."""
    data = np.frombuffer(END.join([*texts, b""]).translate(_CLEAN), np.uint8)
    blank, end = data == 32, data == END[0]
    first = end.copy()
    first[0] = True
    first[1:] |= blank[:-1] | end[:-1]
    kept = data[~blank]
    starts = np.flatnonzero(first[~blank]).astype(np.int32)
    offsets = np.append(starts, np.int32(len(kept)))
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(kept)).dictionary_encode()


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def pair_hashes(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring words, given by their own hashes."""
    own = pd.util.hash_array(np.array([lang], object))[0]
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second + own)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _stripes(lang: str, prefixes: pa.Array, prefix: np.ndarray, following: np.ndarray, words: pa.Array,
             parts: np.ndarray) -> pa.RecordBatch:
    """One row for each prefix and part: the words that follow and how often.

    ``prefix`` and ``following`` number the entries of ``prefixes`` and ``words``."""
    width = len(words)
    code = (prefix.astype(np.int64) * PARTS + parts[following]) * width + following
    code, counts = np.unique(code, return_counts=True)
    row, following = np.divmod(code, width)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    offsets = np.append(starts, len(row)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), words.take(pa.array(following)))
    data = pa.py_buffer(counts.astype("<u4").tobytes())
    row = row[starts]
    return pa.RecordBatch.from_arrays([
        pa.array([lang]).take(pa.array(np.zeros(len(row), np.int8))), prefixes.take(pa.array(row // PARTS)),
        pa.array((row % PARTS).astype(np.int32)), pc.binary_join(lists, " "),
        pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(4 * offsets), data])],
        ["lang", "prefix", "part", "words", "counts"])


def short_stripes(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Stripes of the empty prefix and of single words."""
    found = split_words(texts)
    words, ids = found.dictionary, found.indices.to_numpy()
    parts = (word_hashes(words) % np.uint64(PARTS)).astype(np.int64)
    word = ids != words.index(END.decode()).as_py()
    yield _stripes(lang, pa.array([""]), np.zeros(word.sum(), np.int64), ids[word], words, parts)
    both = word[:-1] & word[1:]
    yield _stripes(lang, words, ids[:-1][both], ids[1:][both], words, parts)


def long_stripes(lang: str, texts: list[bytes], frequent: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Stripes of prefixes of two words and more, as far as all pairs may be ``frequent``."""
    found = split_words(texts)
    words, ids = found.dictionary, found.indices.to_numpy()
    hashes = word_hashes(words)
    parts = (hashes % np.uint64(PARTS)).astype(np.int64)
    word = ids != words.index(END.decode()).as_py()
    at = np.flatnonzero(word[:-1] & word[1:])
    pairs = np.zeros(len(ids), bool)
    for some in np.array_split(at, len(at) // 250_000 + 1):
        pairs[some] = in_filter(pair_hashes(lang, hashes[ids[some]], hashes[ids[some + 1]]), frequent)
    prefixes, prefix, at = words, ids.astype(np.int64), np.flatnonzero(pairs)
    for size in range(2, longest):
        # Here every ``at`` begins ``size`` words whose pairs are frequent; number these phrases.
        code, own = np.unique(prefix[at] * len(words) + ids[at + size - 1], return_inverse=True)
        head, last = np.divmod(code, len(words))
        prefixes = pc.binary_join_element_wise(prefixes.take(pa.array(head)), words.take(pa.array(last)), " ")
        prefix = np.zeros(len(ids), np.int64)
        prefix[at] = own
        at = at[pairs[at + size - 1]]
        if not len(at):
            return
        yield _stripes(lang, prefixes, prefix[at], ids[at + size], words, parts)


def _count(stripes):
    """Applies ``stripes(lang, texts)`` to the texts of each language, some megabytes at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                texts.setdefault(lang, []).append(text)
                size += len(text)
                if size >= COUNTED_BYTES:
                    for item in texts.items():
                        yield from stripes(*item)
                    texts, size = {}, 0
        for item in texts.items():
            yield from stripes(*item)

    return count


def _add_up(rows: pa.Table, least: int) -> pa.RecordBatch:
    """Adds stripes of equal prefixes word by word.  Keeps entries of at least ``least``,
    and the sum of the empty prefix's entries, without a word."""
    lists = pc.split_pattern(rows["words"].combine_chunks(), " ")
    words = lists.flatten().dictionary_encode()
    keys = pc.binary_join_element_wise(rows["lang"], rows["prefix"], "\t").combine_chunks().dictionary_encode()
    key = keys.indices.to_numpy()[pc.list_parent_indices(lists).to_numpy()]
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").astype(np.int64)
    code = key.astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
    order = np.argsort(code)
    code = code[order]
    starts = np.flatnonzero(np.diff(code, prepend=-1))
    sums, code = np.add.reduceat(counts[order], starts), code[starts]
    kept = sums >= least
    key, word = np.divmod(code[kept], len(words.dictionary))
    pairs = pc.split_pattern(keys.dictionary, "\t", max_splits=1, reverse=True)
    langs, prefixes = pc.list_element(pairs, 0), pc.list_element(pairs, 1)
    found = [pa.array(langs.take(pa.array(key))), prefixes.take(pa.array(key)),
             words.dictionary.take(pa.array(word)), pa.array(sums[kept])]
    empty = np.flatnonzero(pc.equal(prefixes, "").to_numpy(zero_copy_only=False))
    all_keys = code // len(words.dictionary)
    totals = [sums[all_keys == k].sum() for k in empty]
    extra = [langs.take(pa.array(empty)), prefixes.take(pa.array(empty)),
             pa.nulls(len(empty), pa.string()), pa.array(totals, pa.int64())]
    return pa.RecordBatch.from_arrays([pa.concat_arrays(x) for x in zip(found, extra)], ["lang", "prefix", "word", "n"])


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """Counts of at least ``least`` in the merged stripes, and the number of words of each language.

    One shuffle brings a prefix's part together.  Tasks read it sorted and hold no
    more than the rows of one part and those of a batch.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            key = rows["key"].to_numpy()
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if done:
                yield _add_up(rows.slice(0, done), least)
            held = rows.slice(done)
        if held is not None and len(held):
            yield _add_up(held, least)

    keyed = stripes.withColumn("key", F.xxhash64("lang", "prefix", "part"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(merge, ENTRIES)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = (pd.util.hash_array(batch[c].to_numpy(object), categorize=False) for c in ("prefix", "word"))
            keys = np.zeros(len(batch), np.uint64)
            for lang, own in batch.groupby("lang").indices.items():
                keys[own] = pair_hashes(lang, first[own], second[own])
            yield pd.DataFrame({"key": keys.view(np.int64)})

    # Sixteen bits a pair.  A fuller filter lets more phrases be counted in vain.
    blocks = min(pairs.count() // 32 + 1, MOST_BLOCKS)
    return build_filter(pairs.mapInPandas(hashed, "key long"), blocks)


def count_phrases(spark: SparkSession, docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in their language.

    Returns ``lang``, ``prefix`` (all words but the last), ``word`` and ``n``, and one row
    for each language whose ``word`` is null and whose ``n`` counts all its words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("binary").alias("text")).where("text is not null")
    short = merge_stripes(texts.mapInArrow(_count(short_stripes), STRIPES), least)
    short = materialize(spark, short, "word_and_pair_counts")
    if longest < 3:
        return short
    frequent = _pair_filter(short.where("prefix <> '' and word is not null"))
    further = texts.mapInArrow(_count(lambda *item: long_stripes(*item, frequent, longest)), STRIPES)
    return short.unionByName(materialize(spark, merge_stripes(further, least), "phrase_counts"))


def mine_phrases(spark: SparkSession, docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80,
                 best: int = 2000) -> DataFrame:
    """The ``best`` collocations of each language in ``docs`` (``text`` and ``lang``).

    Words are runs of characters other than blanks and tabs, A-Z in lower case;
    phrases don't reach across ``.,;:!?`` or line ends.  A phrase of 2 to ``longest``
    words with ``a >= least`` occurrences is cut in two where ``2,000,000 * a / (l + r)``,
    rounded down, is lowest; ``l`` and ``r`` count its parts, and the first such cut
    counts.  Phrases inside a longer one that has ``covered`` percent of their
    occurrences are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ``n`` being the words of the
    language; ties in score go to the larger ``a``, then to the phrase that is first
    in byte order.  A null language is ``und``.  Null and empty texts add nothing,
    repeated rows count each, and an empty table gives an empty result.
    """
    entries = count_phrases(spark, docs, least, longest)
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "word")
    counts = entries.where("word is not null").select("lang", phrase.alias("phrase"), "prefix", F.col("n").alias("a"))
    found = counts.where("prefix <> ''").withColumn("words", F.split("phrase", " "))

    # A longer phrase with enough occurrences contains one of one word more that has them too.
    rest = F.array_join(F.slice("words", 2, longest), " ")
    inside = (found.where(F.size("words") > 2).select("lang", F.explode(F.array("prefix", rest)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))

    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.lit(longest)), " ").alias("right"))
    side = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(n))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000BD) div (cast(l as decimal(20,0)) + r)")
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
              .join(inside, ["lang", "phrase"], "left")
              .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100
                                                 < F.col("cut.a").cast("decimal(20,0)") * covered)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = entries.where("word is null").groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l",
                                           "cut.r", "n", "cut.score")
