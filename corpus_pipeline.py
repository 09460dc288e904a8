"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept and writes its own result to shared
storage.  With a folder for its progress, a run that failed goes on at the stage that failed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import jobs, language, mixing, near_copies, packing, tokens, toxicity
from larder.session import materialize
from larder.sources.releases import Run, input_state

# Fewer than packing alone remembers: workers of the earlier stages take memory too.
REMEMBERED_WORDS = 60_000
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers ``BATCH_ROWS`` at a time, unless the session sets a number.

    A worker and its executor each hold a whole batch, and texts can be long."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_ROWS))


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be predicted; only those without a letter or text go."""
    small_batches(spark)
    network = language.fit_languages(docs.where(~jobs.held_out(4, 2)))
    found = docs.withColumn("_language", language.predict_language(F.col("text"), network))
    return found.where(F.col("_language.lang_pred") != language.UNKNOWN).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    small_batches(spark)
    labels = jobs.read(spark, root, "labels")
    scored = toxicity.score_toxicity(spark, docs, labels, ~jobs.held_out(3, 1))
    return scored.where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, which share most runs of five words.

    Shorter runs would also join different documents that use the same phrases."""
    small_batches(spark)
    return near_copies.drop_near_copies(spark, docs, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(jobs.mix_sources(docs)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 4,096."""
    small_batches(spark)
    return packing.pack_documents(spark, docs, tokens.tokenizer_path(jobs.PACK_MODEL), remembered=REMEMBERED_WORDS)


STAGES = [
    ("language", keep_identified),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, root: str, progress: str | None = None) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``root``.

    ``progress`` names a folder that keeps the result of each stage: started again with
    the same folder and unchanged tables, a run only computes the stages it lacks.
    """
    docs = jobs.read(spark, root, "documents")
    kept = progress and Run(spark, progress, input_state(spark, [f"{root}/{t}.parquet" for t in ("documents", "labels")]))
    for name, stage in STAGES:
        build, name = partial(stage, spark, docs, root), name.replace(" ", "_")
        docs = kept.keep(name, build) if kept else materialize(spark, build(), name)
    return docs
