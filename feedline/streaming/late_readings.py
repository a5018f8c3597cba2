"""Yearly minimum temperature over a stream, with late readings counted.

A reading is late when its date is more than ``late_after_days`` before the
greatest date seen among readings that arrived strictly earlier. Readings have to
land in order of arrival, as files do when they are read as they come; then that
mark is exact however they fall into micro-batches. Each batch takes over the last
arrival time so far, the greatest date of that arrival and the greatest date before
it, so an arrival may go on in the next batch. A reading that arrived before that
time stops the stream. Late readings are counted, not silently dropped.

Each batch writes statistics for each year, which the report sums up, and one row
with its mark. A batch that is repeated after a stop replaces both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.operators.joins import join_small
from feedline.plans import temperatures
from feedline.sources.batches import create_table, read_batch, read_batches, write_batch
from feedline.streaming.source import landing_stream, run

STATS_SCHEMA = "year STRING, min_temperature INT, n_used BIGINT, n_late BIGINT"
MARK_SCHEMA = "arrived_at TIMESTAMP_NTZ, arrival_max DATE, mark DATE"


def dated_readings(lines: DataFrame) -> DataFrame:
    """Usable readings whose date field is an ISO ``dddd-dd-dd`` calendar date."""
    readings = temperatures.usable_readings(lines).where(F.col("date").rlike(temperatures.ISO_DATE))
    return readings.withColumn("event_date", F.try_to_date("date", "yyyy-MM-dd")).where(
        F.col("event_date").isNotNull()
    )


def arrival_marks(readings: DataFrame, previous: DataFrame) -> DataFrame:
    """``arrived_at, arrival_max, mark`` for each arrival time of a batch and the
    last one before it: its greatest date, and the greatest of all earlier ones."""
    arrivals = readings.select("arrived_at", F.col("event_date").alias("arrival_max"))
    per_arrival = arrivals.unionByName(previous.drop("mark")).groupBy("arrived_at").agg(F.max("arrival_max").alias("arrival_max"))
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.lit(previous.agg(F.max("mark")).first()[0]).cast("date")
    return per_arrival.select(
        "arrived_at", "arrival_max", F.greatest(before, F.max("arrival_max").over(earlier)).alias("mark")
    )


def flag_late(readings: DataFrame, marks: DataFrame, late_after_days: int) -> DataFrame:
    """Add ``late`` to one batch of readings given the marks of its arrival times."""
    late = F.coalesce(F.datediff("mark", "event_date") > late_after_days, F.lit(False))
    return join_small(readings, marks.select("arrived_at", "mark"), "arrived_at").withColumn("late", late)


def _process(stats: str, marks: str, late_after_days: int):
    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        readings = dated_readings(batch.where(F.col("arrived_at").isNotNull())).persist()
        try:
            before = read_batch(spark, marks, MARK_SCHEMA, number - 1) if number else spark.createDataFrame([], MARK_SCHEMA)
            reached = before.agg(F.max("arrived_at")).first()[0]
            earliest = readings.agg(F.min("arrived_at")).first()[0]
            if reached and earliest and earliest < reached:
                raise ValueError(f"a reading that arrived at {earliest} came after one of {reached}")
            found = arrival_marks(readings, before)
            per_year = flag_late(readings, found, late_after_days).groupBy("year").agg(
                F.min(F.when(~F.col("late"), F.col("temperature"))).alias("min_temperature"),
                F.count(F.when(~F.col("late"), 1)).alias("n_used"),
                F.count(F.when(F.col("late"), 1)).alias("n_late"),
            )
            write_batch(per_year, stats, number)
            last = F.max(F.struct("arrived_at", "arrival_max", "mark")).alias("last")
            write_batch(found.agg(last).select(*(F.col("last")[name].alias(name) for name in found.columns)), marks, number)
        finally:
            readings.unpersist()

    return process


def run_min_temperature_watermarked(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    late_after_days: int = 30,
    max_files_per_trigger: int = 100,
    **trigger,
):
    """Run the late-reading yearly minimum over a landing folder."""
    create_table(spark, f"{table}/stats", STATS_SCHEMA)
    writer = (
        landing_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_process(f"{table}/stats", f"{table}/marks", late_after_days))
    )
    return run(writer, **trigger)


def current_min_temperature(spark: SparkSession, table: str) -> DataFrame:
    """``year, min_temperature, n_used, n_late`` over all batches."""
    return read_batches(spark, f"{table}/stats", STATS_SCHEMA).groupBy("year").agg(
        F.min("min_temperature").alias("min_temperature"),
        F.sum("n_used").cast("bigint").alias("n_used"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )
