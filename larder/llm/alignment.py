"""How the tokens of two tokenizers correspond, counted over all documents.

Both tokenizers cut the same bytes.  Where tokens of both end, a group ends, and all
tokens of a group are linked with each other.  Most groups hold one token of each
side with the same bytes.  Which ids these are is known beforehand, so their counts
are vectors as long as the vocabulary; only the pairs of other groups are shuffled.

Texts are read in chunks.  A chunk aligns each of its different words once and
afterwards gets back the counts of its own pairs, so what a pair costs grows with the
chunks that hold it and not with the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import materialize

# Bytes of text in a chunk, and in the slices of it whose pairs are told apart by document.
CHUNK_BYTES, SLICE_BYTES = 3_000_000, 500_000
# Words that are encoded as one line, and lines that are encoded in one call.
LINE_WORDS, ENCODED_LINES = 200, 20
# Words that are aligned together.
ALIGNED_WORDS = 20_000


class Side(NamedTuple):
    """A tokenizer: the bytes of its ids, one after the other, and how it encodes lines."""
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    encode: object

    @classmethod
    def of(cls, pieces: list[bytes], encode) -> Side:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(lengths) - lengths, lengths, encode)

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        return self.data[np.arange(lengths.sum()) + np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)]


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones stand
    for themselves, all others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def sides(path_a: str, path_b: str) -> tuple[Side, Side, np.ndarray]:
    """Both tokenizers, and for each id of the first the id of the second with the same bytes, or -1.

    The first is a byte-level file for tokenizers, the second a sentencepiece model.
    """
    import sentencepiece
    from tokenizers import Tokenizer

    # A task encodes on its own core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    first = Tokenizer.from_file(path_a)
    first.encode_special_tokens = True
    letters = byte_letters()
    pieces_a = [bytes(letters.get(c, 0) for c in first.id_to_token(i) or "") for i in range(first.get_vocab_size())]
    encode_a = lambda lines: [e.ids for e in first.encode_batch_fast([f" {x}" for x in lines], add_special_tokens=False)]

    second = sentencepiece.SentencePieceProcessor(model_file=path_b)
    pieces_b, same = [], {}
    for i in range(second.get_piece_size()):
        piece = second.id_to_piece(i)
        as_byte = re.fullmatch("<0x([0-9A-F]{2})>", piece) if second.is_byte(i) else None
        pieces_b.append(bytes.fromhex(as_byte[1]) if as_byte else piece.replace("▁", " ").encode())
        if not (as_byte and pieces_b[-1] in same):
            same[pieces_b[-1]] = i
    encode_b = lambda lines: second.encode(lines, num_threads=1)
    return (Side.of(pieces_a, encode_a), Side.of(pieces_b, encode_b),
            np.array([same.get(piece, -1) for piece in pieces_a], np.int64))


class Aligned(NamedTuple):
    """The alignment of each text of a list.

    ``links`` are all pairs of linked ids with their text's place, both ids and how
    often; ``valid`` is false where a tokenizer does not give the text's bytes back."""
    valid: np.ndarray
    sizes: np.ndarray
    groups: pa.Array
    links: np.ndarray


def _tokens(side: Side, lines: list[str], words: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Ids of all ``lines`` and the place of the word that each belongs to.  Lines after
    the first ``words`` words are texts of their own.  None if words are not kept apart."""
    counts, ids = [], []
    # A few lines at a time: the encoders' own results take far more room than the ids.
    for i in range(0, len(lines), ENCODED_LINES):
        found = side.encode(lines[i:i + ENCODED_LINES])
        counts += map(len, found)
        ids.append(np.fromiter(chain.from_iterable(found), np.int64))
    counts, ids = np.array(counts, np.int64), np.concatenate([np.zeros(0, np.int64), *ids])
    joined = -(-words // LINE_WORDS)
    begins = side.data[side.starts[ids]] == 32
    in_words = counts[:joined].sum()
    begins[in_words:] = False
    own = np.cumsum(begins) - 1
    if own[in_words - 1] != words - 1 if in_words else words:
        return None
    own[in_words:] = np.repeat(np.arange(len(lines) - joined) + words, counts[joined:])
    return ids, own


def align(a: Side, b: Side, words: list[str], whole: list[str]) -> Aligned:
    """Alignment of a blank and each of ``words``, then of a blank and each of ``whole``.

    ``words`` neither hold blanks nor begin or end with other white space, so many are
    encoded at once."""
    lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)] + whole
    found = [_tokens(side, lines, len(words)) for side in (a, b)]
    if None in found:
        found = [_tokens(side, words + whole, 0) for side in (a, b)]
    texts = [f" {x}".encode() for x in chain(words, whole)]
    many, lengths = len(texts), np.fromiter(map(len, texts), np.int64, len(texts))
    valid = np.ones(many, bool)
    for side, (ids, own) in zip((a, b), found):
        valid &= np.bincount(own, side.lengths[ids], many) == lengths
    expected = np.frombuffer(b"".join(texts), np.uint8)[np.repeat(valid, lengths)]
    place = np.repeat(np.flatnonzero(valid), lengths[valid])
    differ = [place[side.bytes_of(ids[valid[own]]) != expected] for side, (ids, own) in zip((a, b), found)]
    valid[np.concatenate(differ)] = False

    (ids_a, own_a), (ids_b, own_b) = ((ids[valid[own]], own[valid[own]]) for ids, own in found)
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    size_a, size_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
    owner = own_a[np.searchsorted(ends_a, common)]

    def text(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pc.binary_join(_lists(pa.array(ids).cast(pa.string()), sizes), ",")

    groups = pc.binary_join_element_wise(text(ids_a, size_a), text(ids_b, size_b), "|")
    per_text = np.bincount(owner, minlength=many)
    groups = pc.binary_join(_lists(groups, per_text), ";")

    # Different ids of each group with their counts, then each of one side with each of the other.
    single = (size_a == 1) & (size_b == 1)
    one = [owner[single], ids_a[single[group_a]], ids_b[single[group_b]], np.ones(single.sum(), np.int64)]
    (at_a, id_a, times_a), (at_b, id_b, times_b) = (
        _distinct(group[~single[group]], ids[~single[group]], len(side.lengths))
        for side, group, ids in ((a, group_a, ids_a), (b, group_b, ids_b)))
    partners = np.bincount(at_b, minlength=len(common))
    starts = np.cumsum(partners) - partners
    left = np.repeat(np.arange(len(at_a)), partners[at_a])
    right = np.arange(len(left)) + np.repeat(starts[at_a] - np.cumsum(partners[at_a]) + partners[at_a], partners[at_a])
    several = [owner[at_a[left]], id_a[left], id_b[right], times_a[left] * times_b[right]]
    links = np.column_stack([np.concatenate(x) for x in zip(one, several)])
    sizes = np.column_stack([np.bincount(own_a, minlength=many), np.bincount(own_b, minlength=many), per_text,
                             np.bincount(owner, size_a * size_b, many).astype(np.int64)])
    return Aligned(valid, sizes, groups, links[np.argsort(links[:, 0], kind="stable")])


def align_in_turn(a: Side, b: Side, words: list[str], whole: list[str]) -> Aligned:
    """:func:`align` for some words at a time and then for each of ``whole``, which may be long."""
    turns = [(words[i:i + ALIGNED_WORDS], []) for i in range(0, len(words), ALIGNED_WORDS)] + [([], [x]) for x in whole]
    found, links, before = [], [np.zeros((0, 4), np.int32)], 0
    for turn in turns:
        some = align(a, b, *turn)
        links.append((some.links + [before, 0, 0, 0]).astype(np.int32))
        found.append(some[:3])
        before += len(some.valid)
    valid, sizes, groups = zip(*found) if found else ([np.zeros(0, bool)], [np.zeros((0, 4), np.int64)], [pa.array([], pa.string())])
    return Aligned(np.concatenate(valid), np.concatenate(sizes), pa.concat_arrays(groups), np.concatenate(links))


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values)


def _distinct(group: np.ndarray, ids: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    code, times = np.unique(group * many + ids, return_counts=True)
    return code // many, code % many, times


def _expand(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the entries of ``rows``, which lie from ``starts[row]`` to ``starts[row + 1]``,
    and for each the place of its row in ``rows``."""
    sizes = starts[rows + 1] - starts[rows]
    return (np.arange(sizes.sum()) + np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes),
            np.repeat(np.arange(len(rows)), sizes))


# Rows of documents, and one row for each chunk, which has a null ``words`` and holds its
# vector of one-to-one counts, its other pairs with their counts, and the links of its words.
CHUNK_SCHEMA = ("chunk long, doc_id {0}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "words binary, one_to_one binary, pairs binary, documents binary, starts binary, links binary, times binary")


def _align_chunk(a: Side, b: Side, same: np.ndarray, chunk: int, ids: list, texts: list[str]) -> Iterator[pd.DataFrame]:
    texts = pa.array(["" if x is None else x for x in texts], pa.string())
    parts = pc.split_pattern(texts, " ")
    found = parts.flatten().dictionary_encode()
    different = found.dictionary.to_pylist()
    apart = np.fromiter((bool(x) and not (x[0].isspace() or x[-1].isspace() or "▁" in x) for x in different),
                        bool, len(different))
    codes, starts = found.indices.to_numpy(), parts.offsets.to_numpy().astype(np.int64)
    # Texts with other parts are encoded whole, each as one word; empty ones are no word at all.
    fits = np.logical_and.reduceat(apart[codes], starts[:-1])
    filled = pc.binary_length(texts).to_numpy() > 0
    words, others = np.unique(codes[np.repeat(fits, np.diff(starts))]), np.flatnonzero(~fits & filled)
    number = np.zeros(len(different), np.int64)
    number[words] = np.arange(len(words))
    aligned = align_in_turn(a, b, [different[i] for i in words], texts.take(pa.array(others)).to_pylist())
    own = np.zeros(len(texts), np.int64)
    own[others] = len(words) + np.arange(len(others))
    many = np.where(fits, np.diff(starts), filled).astype(np.int64)
    of_text = np.empty(many.sum(), np.int64)
    in_words = np.repeat(fits, many)
    of_text[in_words] = number[codes[np.repeat(fits, np.diff(starts))]]
    of_text[~in_words] = own[others]
    starts = np.append(0, np.cumsum(many))

    # A text with a part that a tokenizer changes has no tokens.
    owner = np.repeat(np.arange(len(texts)), many)
    broken = np.bincount(owner, ~aligned.valid[of_text], len(texts)) > 0
    of_text, owner, many = of_text[~broken[owner]], owner[~broken[owner]], np.where(broken, 0, many)
    starts = np.append(0, np.cumsum(many))
    running = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(aligned.sizes[of_text], axis=0)])
    sizes = running[starts[1:]] - running[starts[:-1]]

    # Links name a one-to-one pair by the first side's id, and others by their place behind these.
    place, id_a, id_b, times = aligned.links.T
    regular = same[id_a] == id_b
    pairs, named = np.unique((id_a.astype(np.int64) << 32 | id_b)[~regular], return_inverse=True)
    links = id_a.copy()
    links[~regular] = named + len(same)
    link_starts = np.searchsorted(place, np.arange(len(aligned.valid) + 1))
    documents = np.zeros(len(same) + len(pairs), np.int64)
    bytes_before = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    digests = []
    for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(bytes_before // SLICE_BYTES)) + 1):
        here = slice(starts[some[0]], starts[some[-1] + 1])
        joined = pc.binary_join(_lists(aligned.groups.take(pa.array(of_text[here])), many[some]), ";")
        digests += [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in joined.to_pylist()]
        text_word = np.unique((owner[here] - some[0]) * len(aligned.valid) + of_text[here])
        at, row = _expand(link_starts, text_word % len(aligned.valid))
        linked = np.unique(text_word[row] // len(aligned.valid) * len(documents) + links[at])
        documents += np.bincount(linked % len(documents), minlength=len(documents))

    yield pd.DataFrame({"chunk": chunk, "doc_id": ids, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T)),
                        "groups_sha256": digests, "words": [_packed(of_text[i:j]) for i, j in zip(starts, starts[1:])]})
    yield pd.DataFrame({"chunk": [chunk], "groups_sha256": [None], "one_to_one": [_packed(documents[:len(same)])],
                        "pairs": [_packed(pairs, "<i8")], "documents": [_packed(documents[len(same):])],
                        "starts": [_packed(link_starts)], "links": [_packed(links)], "times": [_packed(times)]})


def _packed(numbers: np.ndarray, kind: str = "<i4") -> bytes:
    return zstandard.compress(numbers.astype(kind).tobytes(), 1)


def _read(data: bytes, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind).astype(np.int64)


def align_tokenizers(spark: SparkSession, docs: DataFrame, path_a: str, path_b: str,
                     chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Links between the tokens of two tokenizers in each text, and how common they are.

    ``path_a`` is a byte-level file for tokenizers, which encodes a blank and the text;
    ``path_b`` is a sentencepiece model that adds this blank itself.  No special tokens
    are used.  One row for each row of ``docs``:

    - ``n_a, n_b, n_groups, n_links``: tokens, groups, and links between tokens.
    - ``count_sum``: over all links, the number of documents in which their two ids are linked.
    - ``n_best``: links whose number is the highest of any pair with the same first id.
    - ``groups_sha256``: digest of the groups, written like ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte for byte,
    have no tokens: all numbers are 0 and the digest is empty.  Repeated rows count as
    documents of their own.  An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = CHUNK_SCHEMA.format(kind).replace(",", "").split()[::2]

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        a, b, same = sides(path_a, path_b)
        chunk, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                texts.append(text)
                size += len(text or "")
                if size >= chunk_bytes:
                    for rows in _align_chunk(a, b, same, chunk, ids, texts):
                        yield rows.reindex(columns=names)
                    chunk, ids, texts, size = chunk + 1, [], [], 0
        if ids:
            for rows in _align_chunk(a, b, same, chunk, ids, texts):
                yield rows.reindex(columns=names)

    aligned = materialize(spark, docs.select("doc_id", "text").mapInPandas(chunks, CHUNK_SCHEMA.format(kind)), "aligned")
    whole = aligned.where("words is null")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            total = sum((_read(x) for x in batch["one_to_one"]), total)
        if not np.isscalar(total):
            yield pd.DataFrame({"a": np.flatnonzero(total), "n": total[total > 0]})

    def other_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, pairs, documents in zip(batch["chunk"], batch["pairs"], batch["documents"]):
                pairs = _read(pairs, "<i8")
                yield pd.DataFrame({"chunk": chunk, "at": np.arange(len(pairs)), "pair": pairs, "n": _read(documents)})

    # Neither has more rows than the first vocabulary has ids.
    regular = (whole.select("one_to_one").mapInPandas(vectors, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))
               .toPandas())
    pairs = materialize(spark, whole.select("chunk", "pairs", "documents").mapInPandas(
        other_pairs, "chunk long, at long, pair long, n long"), "irregular_pairs")
    counts = materialize(spark, pairs.groupBy("pair").agg(F.sum("n").alias("n")), "pair_counts")
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("n")).toPandas()
    returned = pairs.select("chunk", "at", "pair").join(counts, "pair").select("chunk", "at", "n")

    def score(rows: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        same = sides(path_a, path_b)[2]
        one_to_one, best = np.zeros(len(same), np.int64), np.zeros(len(same), np.int64)
        one_to_one[regular["a"]] = regular["n"]
        best[highest["a"]] = highest["n"]
        best = np.maximum(best, one_to_one)
        chunk, rows = rows[rows["words"].isna()].iloc[0], rows[rows["words"].notna()]
        n = np.zeros(len(same) + len(counted), np.int64)
        n[:len(same)] = one_to_one
        n[len(same) + counted["at"].to_numpy()] = counted["n"]
        first = np.concatenate([np.arange(len(same)), _read(chunk["pairs"], "<i8") >> 32])
        links, times = _read(chunk["links"]), _read(chunk["times"])
        per_link = np.column_stack([times * (n[links] == best[first[links]]), times * n[links]])
        running = np.vstack([np.zeros((1, 2), np.int64), np.cumsum(per_link, axis=0)])
        starts = _read(chunk["starts"])
        per_word = running[starts[1:]] - running[starts[:-1]]
        sums = np.array([per_word[_read(x)].sum(axis=0) for x in rows["words"]]).reshape(-1, 2)
        return rows[out[:-2]].assign(n_best=sums[:, 0], count_sum=sums[:, 1])

    out = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    needed = aligned.select("chunk", *out[:-2], "words", "pairs", "starts", "links", "times")
    scored = needed.groupBy("chunk").cogroup(returned.groupBy("chunk")).applyInPandas(
        score, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "n_best long, count_sum long")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
