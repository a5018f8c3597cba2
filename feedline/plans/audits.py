"""Checks across a feed: missing days, people and films entered twice, frost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.functions.tokens import ASCII_WHITESPACE, WHITESPACE_RUN
from feedline.operators.records import compute_once
from feedline.plans import climate, voters
from feedline.plans.landing import batch_date
from feedline.sources.landing import LANDING_TABLES, read_landing

DATED_TABLES = (*LANDING_TABLES, "raw_listings")


def missing_days(rows: DataFrame) -> DataFrame:
    """``table_name, first_day, last_day, n_days``: runs of days without a file.

    ``rows`` has ``table_name`` and ``path``. Each table has one row per calendar
    day when neighbours are compared, however many files it has.
    """
    days = rows.select("table_name", batch_date().alias("day")).where(F.col("day").isNotNull()).distinct()
    before = F.lag("day").over(Window.partitionBy("table_name").orderBy("day"))
    gaps = days.withColumn("before", before).where(F.datediff("day", "before") > 1)
    return gaps.select(
        "table_name",
        F.date_add("before", 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.datediff("day", "before") - 1).cast("int").alias("n_days"),
    )


def frost_runs(lines: DataFrame) -> DataFrame:
    """``station, first_day, last_day, n_days, min_temperature``: unbroken frost days.

    Over the newest delivery of each file. A day minus its place among the
    station's frost days is the same throughout a run.
    """
    daily = climate.dated_readings(lines).groupBy("station", "day").agg(F.min("temperature").alias("lowest")).where(F.col("lowest") < 0)
    place = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    return (
        daily.withColumn("run", F.date_sub("day", place))
        .groupBy("station", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("n_days"),
            F.min("lowest").alias("min_temperature"),
        )
        .drop("run")
    )


def voters_sharing_names(lines: DataFrame) -> DataFrame:
    """Voters of the current roll whose name, apart from case and spacing, another has too.

    ``n_same_name`` counts the voters with the name, ``n_same_age`` those of them
    with the same age as written, or 0 where the age is not a number.
    """
    trimmed = F.btrim("name", F.lit(ASCII_WHITESPACE))
    roll = voters.current_roll(lines).select(
        "voter_id", "name", "gender", "age", F.lower(F.regexp_replace(trimmed, WHITESPACE_RUN, " ")).alias("match_name")
    )
    same_age = roll.where(F.col("match_name") != "").groupBy("match_name", "age").agg(F.count(F.lit(1)).alias("n_age"))
    same_name = same_age.groupBy("match_name").agg(F.sum("n_age").alias("n_same_name")).where("n_same_name > 1")
    found = roll.join(same_name, "match_name").join(same_age, ["match_name", "age"])
    is_number = F.col("age").rlike(r"\A[0-9]+\z")
    return found.select(
        "voter_id", "name", "gender", "age", "match_name", "n_same_name",
        F.when(is_number, F.col("n_age")).otherwise(F.lit(0)).cast("bigint").alias("n_same_age"),
    )


def records_typed_alike(lines: DataFrame) -> DataFrame:
    """``entry, record, n``: distinct records that are equal but for case and the
    spacing around their fields. Repeats of one spelling are counted, not listed."""
    fields = compute_once(lines.where(F.col("line").isNotNull()).select("line"), fields=fx.split_fields("line"))
    plain = F.transform("fields", lambda field: F.lower(F.btrim(field, F.lit(fx.CONTROL_AND_SPACE))))
    records = (
        fields.select(F.rtrim(F.array_join(plain, ","), F.lit(",")).alias("entry"), fx.joined_fields("fields").alias("record"))
        .groupBy("entry", "record")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    shared = records.groupBy("entry").count().where("count > 1").select("entry")
    return records.join(shared, "entry").select("entry", "record", "n")


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days without any file, for each landing table."""
    paths = [read_landing(spark, root, name).select(F.lit(name).alias("table_name"), "path") for name in DATED_TABLES]
    return missing_days(reduce(DataFrame.unionByName, paths))


def frost_spells(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of frost days per weather station."""
    return frost_runs(read_landing(spark, root, "raw_temperatures"))


def shared_name_voters(spark: SparkSession, root: str) -> DataFrame:
    """Voters on the current roll who share their name with another id."""
    return voters_sharing_names(read_landing(spark, root, "raw_voters"))


def near_duplicate_movie_records(spark: SparkSession, root: str) -> DataFrame:
    """Movie entries of catalogue and listings that differ in case or spacing only."""
    both = [read_landing(spark, root, name).select("line") for name in ("raw_movies", "raw_listings")]
    return records_typed_alike(both[0].unionByName(both[1]))
