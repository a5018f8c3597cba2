"""Clean tables that are brought up to date as files land.

Each run finds the deliveries that a table has not taken in yet, by path, arrival and
number of rows, so that late files and those without an arrival time are found like
any other. Their rows are written as one batch, and then the deliveries themselves,
which ends the run: one that was stopped before writes the same batch again. Nothing
that was written earlier is read for that, however large the table has become.

Readers take the newest record of each key, or the rows of each path's newest
delivery. The order in which files landed therefore makes no difference.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.deliveries import newest_arrival_per_path, newest_delivery, newest_record_per_key
from feedline.operators.joins import join_small, null_safe_keys
from feedline.plans import movies, reviews, temperatures, voters
from feedline.session import checkpoint_root, scratch_path
from feedline.sources.batches import create_table, read_batches, write_batch
from feedline.sources.landing import LANDING_SCHEMA, read_landing

DELIVERY_SCHEMA = "path STRING, arrived_at TIMESTAMP_NTZ, n_rows BIGINT"
ORIGIN = "path STRING, offset BIGINT, arrived_at TIMESTAMP_NTZ"


@dataclass(frozen=True)
class CleanTable:
    """A table made from the landing table ``source``: ``rows`` turns lines into records.
    Without a ``key`` the table holds the records of each path's newest delivery."""

    source: str
    schema: str
    rows: Callable[[DataFrame], DataFrame]
    key: str | None = None


def landed_lines(lines: DataFrame) -> DataFrame:
    return lines.select("path", "offset", "line", "arrived_at")


DELIVERED_READINGS = CleanTable("raw_temperatures", LANDING_SCHEMA, landed_lines)
CLEAN_TABLES = {
    "readings": CleanTable(
        "raw_temperatures", f"{ORIGIN}, date STRING, year STRING, station STRING, temperature INT", temperatures.typed_readings
    ),
    "voters": CleanTable(
        "raw_voters", f"voter_id STRING, name STRING, gender STRING, age STRING, {ORIGIN}", voters.well_formed_voters, "voter_id"
    ),
    "reviews": CleanTable("raw_reviews", f"review_id STRING, user_id STRING, review STRING, {ORIGIN}", reviews.whole_reviews, "review_id"),
    "movies": CleanTable(
        "raw_movies", f"movie_id STRING, title STRING, genres ARRAY<STRING>, year INT, {ORIGIN}", movies.whole_movies, "movie_id"
    ),
}


def refresh(lines: DataFrame, folder: str, table: CleanTable) -> bool:
    """Take the deliveries that the table in ``folder`` lacks into it; False if there are none."""
    spark = lines.sparkSession
    checkpoint_root(spark)
    create_table(spark, f"{folder}/rows", table.schema)
    create_table(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)
    known = read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)
    landed = lines.groupBy("path", "arrived_at").agg(F.count(F.lit(1)).alias("n_rows"))
    new = landed.join(known, null_safe_keys(landed, known, ["path", "arrived_at", "n_rows"]), "left_anti").checkpoint()
    if new.isEmpty():
        return False
    last = known.agg(F.max("batch")).first()[0]
    records = table.rows(join_small(lines, new, null_safe_keys(lines, new, ["path", "arrived_at"]), "left_semi"))
    names = spark.createDataFrame([], table.schema).columns
    if table.key:
        records = newest_record_per_key(records, table.key, [name for name in names if name != table.key])
    batch = 0 if last is None else last + 1
    write_batch(records.select(names), f"{folder}/rows", batch)
    write_batch(new, f"{folder}/deliveries", batch)
    return True


def current_rows(spark: SparkSession, folder: str, table: CleanTable) -> DataFrame:
    """What the table in ``folder`` holds now."""
    rows = read_batches(spark, f"{folder}/rows", table.schema).drop("batch")
    if table.key:
        return newest_record_per_key(rows, table.key, [name for name in rows.columns if name != table.key])
    # A newest delivery without a usable row replaces the earlier ones all the same.
    return newest_delivery(rows, newest_arrival_per_path(read_batches(spark, f"{folder}/deliveries", DELIVERY_SCHEMA)))


def _refreshed(spark: SparkSession, root: str, folder: str | None, table: CleanTable) -> DataFrame:
    folder = folder or scratch_path(spark, "clean-table")
    refresh(read_landing(spark, root, table.source), folder, table)
    return current_rows(spark, folder, table)


# Jobs over the landing tables --------------------------------------------------


def refresh_clean_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """``table_name, n_rows`` of the four clean tables after taking in all that has landed."""
    folder = folder or scratch_path(spark, "clean-tables")
    tables = [
        _refreshed(spark, root, f"{folder}/{name}", table).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, table in CLEAN_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def voter_roll_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current voter roll from a table that takes in new deliveries."""
    return _refreshed(spark, root, folder, CLEAN_TABLES["voters"]).select(*voters.ROLL_COLUMNS)


def review_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Whole reviews, the newest record of each review id, from a table that takes in new deliveries."""
    return _refreshed(spark, root, folder, CLEAN_TABLES["reviews"]).select("review_id", "user_id", "review", "arrived_at")


def latest_deliveries_table(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The newest delivery of each temperature file from a table that takes in new ones."""
    return _refreshed(spark, root, folder, DELIVERED_READINGS)
