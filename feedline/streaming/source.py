from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.sources.landing import LANDING_SCHEMA


def landing_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream of landing rows from Parquet files appearing under ``source``."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )


def run(writer, available_now: bool = True, processing_time: str | None = None):
    """Start a configured ``DataStreamWriter``.

    With ``available_now`` the query processes everything present, in as
    many micro-batches as the source allows, waits and returns; otherwise it
    keeps running on ``processing_time`` and the caller owns the handle.
    """
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
