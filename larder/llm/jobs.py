"""The operators applied to the tables of a folder, with the parameters used in production.

Each function takes ``(spark, root)``, reads the tables ``<root>/<name>.parquet`` that it
needs whole, and returns one row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    alignment, language, mixing, near_copies, neighbours, packing, phrases, quality, sharding, tokens, toxicity,
    vectors)

COUNT_MODEL = "piece_bpe_32k.model"
PACK_MODEL = "word_bpe_49k.json"
SHARDS = 16


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def held_out(parts: int, part: int):
    """True for ids whose checksum leaves ``part``; such documents are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of one label and their components."""
    return vectors.link_vectors(spark, read(spark, root, "embeddings"))


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements, failed rules and the current policy's verdict."""
    rows = quality.ledger(quality.measure(read(spark, root, "documents").select("doc_id", "text")))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rows.select("doc_id", *(F.col(f"measured.{n}") for n in names),
                       (~quality.passes(quality.POLICIES[1])).alias("base_failed"),
                       quality.passes(quality.POLICIES[max(quality.POLICIES)]).alias("kept"),
                       F.col("failed").alias("failed_rules"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces in sequences of 4,096."""
    return packing.pack_documents(spark, read(spark, root, "documents"), tokens.tokenizer_path(PACK_MODEL),
                                  with_ids=False)


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(spark, docs, read(spark, root, "labels"), ~held_out(3, 1))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted", "evidence")


def identified_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    network = language.fit_languages(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"),
                        language.predict_language(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def counted_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokens.count_tokens(spark, read(spark, root, "documents"), tokens.tokenizer_path(COUNT_MODEL))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The production mix: weights 5, 2 and 1, one and a half times all words.

    Documents full of symbols are drawn less often."""
    words = F.size(quality.words_of(F.col("text")))
    symbols = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[#*$%&|<>]"))
    clean = 1 / (1 + symbols / F.greatest(words, F.lit(1)))
    docs = docs.withColumn("_text_hash", F.xxhash64("text"))
    return mixing.mix(docs, words, clean, ["doc_id", "_text_hash"]).drop("_text_hash")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How much the mix takes of every document."""
    docs = read(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def linked_texts(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate documents and their components."""
    linked = near_copies.link_texts(spark, read(spark, root, "documents"), words=2)
    return linked.select("doc_id", "n_shingles", "component_id", "kept")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 16 shards along a curve through language, source and length."""
    docs = read(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(spark, docs, ["lang", "source", "size"], SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mined_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return phrases.mine_phrases(spark, read(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_vectors(spark, read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Links between the tokens of a byte-level and a sentencepiece tokenizer in every document."""
    paths = map(tokens.tokenizer_path, ("byte_bpe_50k.json", COUNT_MODEL))
    return alignment.align_tokenizers(spark, read(spark, root, "documents"), *paths)
