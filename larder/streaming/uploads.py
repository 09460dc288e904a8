"""Keeping the inactive-ingredient sheet current as SKU uploads arrive.

SKU detail lists are uploaded as files into a folder over time.  Instead of
re-reading the whole folder for every sheet refresh, :func:`start_inactive_sku_sheet`
runs the same plan as :func:`larder.plans.skus.inactive_skus` as a Structured
Streaming query: each new upload file is read once, its exactly-``Inactive``
rows are deduplicated against everything seen before, and only newly seen
rows are appended to the sheet folder.  The status filter runs before the
deduplication, so streaming state holds one entry per distinct inactive code,
name and status: it grows with the inactive part of the catalogue, not with
the number of uploads or with active SKUs.  Progress and state live in a
checkpoint folder on shared storage, so a restarted query resumes where it
stopped, and the sheet is written by Spark's file sink, whose commit log lists
each batch's files once: a batch replayed after a failure does not append its
rows twice, and readers of the folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.plans.skus import inactive_skus
from larder.sources import sinks
from larder.sources.schemas import SKU_DETAILS


def inactive_sku_stream(spark: SparkSession, upload_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of newly seen inactive SKUs from Parquet uploads."""
    reader = spark.readStream.schema(SKU_DETAILS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return inactive_skus(reader.parquet(upload_dir))


def start_inactive_sku_sheet(spark: SparkSession, upload_dir: str, sheet_dir: str,
                             checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Start appending newly seen inactive SKUs to ``sheet_dir`` as CSV parts.

    With ``available_now`` the query processes every upload present and stops,
    which suits a scheduled refresh; otherwise it keeps running.
    """
    writer = (sinks.escape_text(inactive_sku_stream(spark, upload_dir)).writeStream
              .format("csv").options(**sinks.CSV_OPTIONS)
              .outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .option("path", sheet_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
