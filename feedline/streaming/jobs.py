"""Streaming jobs over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.aggregates import count_by_key
from feedline.plans import reviews, temperatures, text, voters
from feedline.sources.batches import create_table, latest_values, read_batches, write_batch
from feedline.streaming.source import landing_stream, run

TOKEN_SCHEMA = "token STRING, n BIGINT"
USER_SCHEMA = "user_id STRING, n BIGINT"
DAY_SCHEMA = "window_start TIMESTAMP_NTZ, user_id STRING, n BIGINT"
FIRST_SCHEMA = "review_id STRING, user_id STRING, arrived_at TIMESTAMP_NTZ, path STRING, offset BIGINT"
ROLL_SCHEMA = "voter_id STRING, name STRING, gender STRING, age STRING, arrived_at TIMESTAMP_NTZ"


def _keep_current(totals: DataFrame, table: str, schema: str, checkpoint: str, **trigger):
    """Run an aggregate in update mode: each batch writes the new totals of the keys it changed."""
    create_table(totals.sparkSession, table, schema)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, number: write_batch(batch, table, number))
    )
    return run(writer, **trigger)


# Token counts -----------------------------------------------------------------


def run_token_count(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Keep ``token, n`` current as prose files land."""
    counts = text.count_tokens(landing_stream(spark, source, max_files_per_trigger))
    return _keep_current(counts, table, TOKEN_SCHEMA, checkpoint, **trigger)


def current_token_counts(spark: SparkSession, table: str) -> DataFrame:
    """``token, n``: the latest count of each token."""
    return latest_values(read_batches(spark, table, TOKEN_SCHEMA), ["token"])


# Reviews per user -------------------------------------------------------------


def run_reviews_per_user(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Keep ``user_id, n`` current as review files land."""
    counts = reviews.count_per_user(landing_stream(spark, source, max_files_per_trigger))
    return _keep_current(counts, table, USER_SCHEMA, checkpoint, **trigger)


def current_reviews_per_user(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, n``: the latest count of each user."""
    return latest_values(read_batches(spark, table, USER_SCHEMA), ["user_id"])


def run_reviews_per_arrival_day(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Well-formed reviews per user and day of arrival.

    Each batch writes the counts of its own rows, and readers add them up. No
    state is kept between batches, so a file that arrives late by any span of
    time still counts. Rows without an arrival time are skipped.
    """
    stream = landing_stream(spark, source, max_files_per_trigger).where(F.col("arrived_at").isNotNull())
    events = reviews.well_formed_reviews(stream).select(
        F.to_date("arrived_at").cast("timestamp_ntz").alias("window_start"), "user_id"
    )
    create_table(spark, table, DAY_SCHEMA)
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: write_batch(count_by_key(batch, "window_start", "user_id"), table, number)
    )
    return run(writer, **trigger)


def current_reviews_per_arrival_day(spark: SparkSession, table: str) -> DataFrame:
    """``window_start, user_id, n``: the reviews of all batches per day and user."""
    counts = read_batches(spark, table, DAY_SCHEMA)
    return counts.groupBy("window_start", "user_id").agg(F.sum("n").cast("bigint").alias("n"))


# Bursts of reviews --------------------------------------------------------------


def run_review_bursts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Keep the first arrival of every review, from which the bursts follow.

    The state holds one row for each review id, so repeats and re-deliveries change
    nothing, and a review that arrives late can still join two bursts.
    """
    firsts = reviews.first_records(landing_stream(spark, source, max_files_per_trigger))
    return _keep_current(firsts, table, FIRST_SCHEMA, checkpoint, **trigger)


def current_review_bursts(spark: SparkSession, table: str) -> DataFrame:
    """``user_id, first_at, last_at, n``: each user's reviews, parted by a week of silence."""
    return reviews.bursts_of_reviews(latest_values(read_batches(spark, table, FIRST_SCHEMA), ["review_id"]))


# Voter roll -------------------------------------------------------------------


def run_voter_roll(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Keep the current voter roll: the state holds each voter's newest record."""
    roll = voters.current_roll(landing_stream(spark, source, max_files_per_trigger))
    return _keep_current(roll, table, ROLL_SCHEMA, checkpoint, **trigger)


def current_voter_roll(spark: SparkSession, table: str) -> DataFrame:
    """``voter_id, name, gender, age, arrived_at``: the current roll."""
    return latest_values(read_batches(spark, table, ROLL_SCHEMA), ["voter_id"])


# Append-only outputs ------------------------------------------------------------


def run_file_ingest(spark: SparkSession, source: str, history: str, checkpoint: str, max_files_per_trigger: int = 100, **trigger):
    """Append every landed row to a Parquet history table, exactly once."""
    writer = (
        landing_stream(spark, source, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", history)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run(writer, **trigger)


def run_cold_alerts(
    spark: SparkSession,
    source: str,
    alerts: str,
    checkpoint: str,
    threshold: int = -20,
    max_files_per_trigger: int = 100,
    **trigger,
):
    """Append one alert per usable reading at or below ``threshold``."""
    readings = temperatures.typed_readings(landing_stream(spark, source, max_files_per_trigger))
    cold = readings.where(F.col("temperature") <= threshold).select(
        "path", "offset", "arrived_at", "date", "station", "temperature"
    )
    writer = (
        cold.writeStream.format("parquet")
        .option("path", alerts)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run(writer, **trigger)
