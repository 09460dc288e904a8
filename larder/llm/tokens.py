"""Token counts and token ids of whole texts.

Counts are kept in a cache table keyed by the digests of the content and of
the tokenizer, so only texts that no earlier run has seen are encoded.  Within
a task, words are encoded once and remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import fresh_output_dir, materialize

# Words that a worker process remembers before it starts anew.
REMEMBERED_WORDS = 300_000
# Lower-case words whose token ids a worker process keeps before it starts anew.
KNOWN_WORDS = 750_000
# Characters of texts whose words are looked up at once.
ENCODED_TOGETHER = 8_000_000
COUNTS_SCHEMA = "content string, tokenizer string, n_tokens long"


class Remembered(dict):
    """Results of ``encode`` for single words; missing ones are encoded together."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = REMEMBERED_WORDS):
        super().__init__()
        self.encode, self.most = encode, most

    def learn(self, words: set[str]) -> None:
        missing = [word for word in words if word not in self]
        if len(self) + len(missing) > self.most:
            self.clear()
            missing = list(words)
        if missing:
            self.update(zip(missing, self.encode(missing)))


@lru_cache(maxsize=4)
def piece_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts by the sentencepiece model at ``path``, as encoding the whole text gives them.

    A vocabulary whose pieces hold the word mark only in front never merges
    across a single blank, so the counts of the words between blanks add up to
    the count of the text.  Texts with leading, ending or double blanks or with
    the mark itself, and all texts of other vocabularies, are encoded whole.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    by_words = not any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size()))
    by_words = by_words and len(model.encode("a b")) == 2 * len(model.encode("a"))
    count = lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    words = Remembered(count)

    def counts(texts: list[str]) -> list[int]:
        found = []
        for text in texts:
            parts = text.split(" ")
            if by_words and all(parts) and "▁" not in text:
                words.learn(set(parts))
                found.append(sum(map(words.__getitem__, parts)))
            else:
                found.append(count([text])[0])
        return found

    return counts


class KnownIds:
    """Token ids of words met before, in Arrow arrays; the missing ones of a call are encoded together."""

    def __init__(self, encode: Callable[[np.ndarray], pa.Array], most: int):
        self.encode, self.most = encode, most
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def of(self, words: pa.Array) -> pa.Array:
        """Ids of each of ``words``, null for nulls."""
        place = pc.index_in(words, value_set=self.words)
        missing = words.filter(place.is_null()).drop_null().unique()
        if len(missing):
            if len(self.words) + len(missing) > self.most:
                self.words, self.ids = self.words[:0], self.ids[:0]
                missing = words.drop_null().unique()
            self.ids = pa.concat_arrays([self.ids, self.encode(missing.to_numpy(zero_copy_only=False))])
            self.words = pa.concat_arrays([self.words, missing])
            place = pc.index_in(words, value_set=self.words)
        return self.ids.take(place)


@lru_cache(maxsize=4)
def word_ids(path: str, remembered: int = KNOWN_WORDS) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Ids of each text by the tokenizers file at ``path``, as little-endian 32-bit numbers.

    The worker keeps the ids of up to ``remembered`` lower-case words, about 40 bytes
    each, for later texts and tasks.

    For files that drop white space and split words from punctuation before
    they merge: the ids of a text are then those of its parts between blanks
    and line feeds, and each part is looked up once for many texts.  Other
    files encode whole texts.
    """
    from tokenizers import Tokenizer

    # A task encodes on its own core; more threads would only hold more memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = Tokenizer.from_file(path)
    # One text at a time: the library's results take far more memory than the ids.
    encode = lambda text: np.array(model.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
    plain = lambda texts: [encode(text).tobytes() for text in texts]
    whole, comma, word, mark = plain(["Word", "word,", "word", ","])
    if not (whole == word and comma == word + mark and plain(["word\n, word"]) == [word + mark + word]):
        return lambda texts: (encode(text).tobytes() for text in texts)

    last = np.array([(model.id_to_token(i) or "").endswith("</w>") for i in range(model.get_vocab_size())])

    def encode_letters(words: np.ndarray) -> pa.Array:
        # Many as one text, told apart by the tokens that end a word.
        ids = np.concatenate([encode(" ".join(words[i:i + 100])) for i in range(0, len(words), 100)])
        ends = 4 * (np.flatnonzero(last[ids]) + 1)
        if len(ends) != len(words):
            return pa.array(plain(words), pa.large_binary())
        bounds = np.append(0, ends).astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])

    letters = KnownIds(encode_letters, remembered)
    others = KnownIds(lambda words: pa.array(plain(words), pa.large_binary()), remembered)
    nothing = pa.scalar(b"", pa.large_binary())

    def ids_together(texts: list[str]) -> np.ndarray:
        parts = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        # Latin letters, then marks that form one run: two halves that merge apart.
        halves = pc.extract_regex(words.dictionary, "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?|#$%&*]*)$")
        known = pc.binary_join_element_wise(
            letters.of(pc.utf8_lower(pc.struct_field(halves, "letters"))),
            others.of(pc.coalesce(pc.struct_field(halves, "marks"), words.dictionary)), nothing, null_handling="skip")
        joined = pc.binary_join(pa.ListArray.from_arrays(parts.offsets, known.take(words.indices)), nothing)
        return joined.to_numpy(zero_copy_only=False)

    def ids(texts: Iterable[str]) -> Iterator[bytes]:
        together, size = [], 0
        for text in texts:
            together.append(text)
            size += len(text)
            if size >= ENCODED_TOGETHER:
                yield from ids_together(together)
                together, size = [], 0
        yield from ids_together(together)

    return ids


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer file's content: a new version never reuses old counts."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, cache: str | None = None,
                 limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every whole text.

    ``tokenizer`` is the path of a sentencepiece model that all executors can
    read.  ``cache`` is a shared folder with the counts of earlier runs; new
    counts are appended to it.  Without one, a new cache is begun under the
    shared checkpoint folder.  Null texts count as empty.  Repeated rows get a
    row each but are encoded once.  An interrupted run may leave counts that
    the next one uses; counts that two runs append at once are the same.
    """
    cache = cache or fresh_output_dir(spark, "token_counts")
    version = tokenizer_digest(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.sha2("text", 256))
    if not _exists(spark, cache):
        spark.createDataFrame([], COUNTS_SCHEMA).write.mode("append").parquet(cache)
    known = spark.read.schema(COUNTS_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = piece_counter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"content": batch["content"], "tokenizer": version,
                                "n_tokens": counts(list(batch["text"]))})

    # Copies are dropped by digest alone, before the texts are needed again.
    missing = texts.join(known, "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    missing.mapInPandas(encode, COUNTS_SCHEMA).write.mode("append").parquet(cache)

    counted = (spark.read.schema(COUNTS_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
               .groupBy("content").agg(F.first("n_tokens").alias("n_tokens")))
    # Written apart from the join below, so that a text with very many copies can be split there.
    counted = materialize(spark, counted, "counted")
    return (texts.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counted, "content").select("doc_id", "n_bytes", "n_tokens",
                                             (F.col("n_tokens") > limit).alias("over_limit")))


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
