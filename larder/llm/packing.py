"""Packing documents into sequences of a fixed number of tokens.

Only the histogram of lengths decides how to pack.  Lengths are placed longest
first, each into the pattern that has most room left, and a pattern counts how
many sequences look like it.  The patterns are then joined back to the pieces
by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.rows import number_rows
from larder.llm.tokens import KNOWN_WORDS, word_ids
from larder.session import materialize

SEQUENCE = 4096
# Bytes of token ids that a task gathers before it sends them on.
SENT_BYTES = 4_000_000


def pack_lengths(histogram: dict[int, int], capacity: int = SEQUENCE) -> pd.DataFrame:
    """Shortest pack first over a histogram of lengths.

    Returns runs of pieces: pieces of ``length`` with ranks from ``rank`` on lie at
    ``offset`` of the sequences from ``sequence`` on, one in each.  A pattern is a
    run of sequences filled alike; placing a length into part of a pattern's
    sequences splits it, so there are at most as many splits as lengths and
    patterns, whatever the number of documents.
    """
    room: list[tuple[int, int, int]] = []  # (tokens used, first sequence, sequences) of open patterns
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        filled = []
        while left:
            if room and room[0][0] + length <= capacity:
                used, first, many = heapq.heappop(room)
            else:
                # As few as hold all that is left: further pieces of this length go into them next.
                used, first, many = 0, sequences, -(-left // (capacity // length))
                sequences += many
            here = min(left, many)
            runs.append((length, rank, first, used))
            filled.append((used + length, first, here))
            if many > here:
                heapq.heappush(room, (used, first + here, many - here))
            rank, left = rank + here, left - here
            if not left or not room or room[0][0] + length > capacity:
                for pattern in filled:
                    heapq.heappush(room, pattern)
                filled = []
        while room and room[0][0] >= capacity:
            heapq.heappop(room)
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE,
               remembered: int = KNOWN_WORDS) -> DataFrame:
    """Token ids of each whole text and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, and ``ids`` as
    little-endian unsigned 32-bit numbers.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = word_ids(tokenizer, remembered)
        end = end_id.to_bytes(4, "little")
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
        rows, size = [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], ids_of(text or "" for text in batch["text"])):
                ids += end
                for start in range(0, len(ids) // 4, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                size += len(ids)
                # The ids take more room than the texts, so they leave before the batch is done.
                if size >= SENT_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        encode, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a packed sequence.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` from 1 to ``capacity``.  The
    pieces of a sequence lie without gaps from 0.  Ranks come from one global
    sort, so a length that very many pieces share is ranked by several tasks.
    """
    placed = number_rows(spark, pieces, ["length", "doc_id", "start", "ids_crc32"], "_place")
    # At most one row per length reaches the driver.
    counts = {row["length"]: row["count"] for row in placed.groupBy("length").count().collect()}
    runs = pack_lengths(counts, capacity)
    first = np.zeros(capacity + 2, np.int64)
    for length, count in counts.items():
        first[length + 1] = count
    starts = first.cumsum()[runs["length"].to_numpy(np.int64)] + runs["rank"].to_numpy(np.int64)
    sequence, offset = runs["sequence"].to_numpy(np.int64), runs["offset"].to_numpy(np.int64)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for place in batches:
            run = np.searchsorted(starts, place, side="right") - 1
            yield pd.DataFrame({"sequence_id": sequence[run] + place.to_numpy() - starts[run], "offset": offset[run]})

    found = F.pandas_udf(find, "sequence_id long, offset long")(F.col("_place"))
    return placed.withColumn("_found", found).select(*pieces.columns, "_found.sequence_id", "_found.offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 2,
                   capacity: int = SEQUENCE, with_ids: bool = True, remembered: int = KNOWN_WORDS) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and, if asked
    for, ``ids``.  Workers remember the ids of ``remembered`` words.  Null and empty texts hold the end id alone.  Repeated rows are
    packed each.  An empty table gives an empty result.
    """
    pieces = cut_pieces(docs, tokenizer, end_id, capacity, remembered)
    pieces = pieces if with_ids else pieces.drop("ids")
    # Written once: the sort by length would otherwise encode every text twice.
    pieces = materialize(spark, pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    packed = pack(spark, pieces.drop("ids"), capacity)
    if with_ids:
        packed = packed.join(pieces.select("_piece", "ids"), "_piece")
    return packed.drop("_piece")
