"""Reports over the temperature feed: ``date,station,temp`` lines.

A line is usable when it is non-NULL, splits into exactly 3 fields, its date
has at least 4 characters and its temperature is an optional sign followed
by ASCII digits inside the signed 32-bit range. ``year`` is the first four
characters of the date, taken as text. Repeated rows and re-deliveries count
unless a job uses the newest-delivery snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.operators.aggregates import min_by_key
from feedline.operators.deliveries import line_ordinals, newest_arrival_per_path, newest_delivery
from feedline.operators.joins import join_small
from feedline.operators.records import guard_aborts, project_fields, split_records, with_parsed_int, with_year_prefix
from feedline.sources.landing import read_landing

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_readings(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``n_fields``, ``date``, ``station``, ``temperature``,
    ``year`` and the ``usable`` flag to landing rows."""
    named = project_fields(split_records(lines), date=0, station=1, reading=2)
    parsed = with_parsed_int(named, "reading", "temperature", on_error="null").drop("reading")
    dated = with_year_prefix(parsed, "date", on_error="null")
    usable = (
        F.col("line").isNotNull() & (F.col("n_fields") == 3) & F.col("year").isNotNull() & F.col("temperature").isNotNull()
    )
    return dated.withColumn("usable", F.coalesce(usable, F.lit(False)))


def usable_readings(lines: DataFrame, on_error: str = "drop", job: str = "min_temperature_by_year") -> DataFrame:
    """Usable readings only. With ``on_error='fail'`` a 3-field line that is
    not usable raises instead of being skipped."""
    parsed = parse_readings(lines)
    aborts = F.col("line").isNotNull() & (F.col("n_fields") == 3) & ~F.col("usable")
    return guard_aborts(parsed, aborts, on_error, job).where("usable")


def yearly_minimum(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``year, min_temperature`` over usable readings."""
    return min_by_key(usable_readings(lines, on_error), "year", "temperature")


def typed_readings(lines: DataFrame) -> DataFrame:
    """``path, offset, arrived_at, date, year, station, temperature`` for usable rows."""
    return usable_readings(lines).select(
        "path", "offset", "arrived_at", "date", "year", "station", "temperature"
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every unusable row with the first reason it cannot be used."""
    parsed = parse_readings(lines)
    reason = (
        F.when(F.col("line").isNull(), "null_line")
        .when(F.col("n_fields") != 3, "field_count")
        .when(F.char_length("date") < 4, "short_date")
        .otherwise("bad_temperature")
    )
    return parsed.where(~F.col("usable")).select("path", "offset", "line", "arrived_at", reason.alias("reason"))


def station_minimum(lines: DataFrame) -> DataFrame:
    """``station, min_temperature, n`` over usable readings."""
    return usable_readings(lines).groupBy("station").agg(
        F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("n")
    )


def station_year_minimum(lines: DataFrame) -> DataFrame:
    """``station, year, min_temperature`` over usable readings."""
    return usable_readings(lines).groupBy("station", "year").agg(F.min("temperature").alias("min_temperature"))


def yearly_stats(lines: DataFrame) -> DataFrame:
    """``year, n, min_temperature, max_temperature, mean_temperature`` over usable readings."""
    return usable_readings(lines).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
    )


def coldest_per_year(lines: DataFrame) -> DataFrame:
    """Distinct (year, date, station, temperature) reaching the year's minimum.

    The yearly minima are one row per year; they are joined back through
    ``join_small`` so the readings are not shuffled by year (few keys, large
    groups) when the minima fit in a broadcast.
    """
    readings = usable_readings(lines).select("year", "date", "station", "temperature")
    minima = readings.groupBy("year").agg(F.min("temperature").alias("temperature"))
    coldest = join_small(readings, minima, ["year", "temperature"], how="left_semi")
    return coldest.select("year", "date", "station", "temperature").distinct()


def monthly_minimum(lines: DataFrame) -> DataFrame:
    """``month, min_temperature, n`` over usable readings with a ``dddd-dd-dd`` date."""
    readings = usable_readings(lines).where(F.col("date").rlike(ISO_DATE))
    return readings.groupBy(F.substring("date", 1, 7).alias("month")).agg(
        F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("n")
    )


def stations_in_three_field_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``station`` fields of 3-field lines, whatever their date and temperature."""
    recs = split_records(lines)
    return recs.where(F.col("line").isNotNull() & (F.col("n_fields") == 3)).select(
        fx.field("fields", 1).alias("station")
    ).distinct()


def yearly_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``year, p10, p50, p90`` from ``percentile_approx`` (rank error 1/accuracy).

    The aggregate keeps a bounded Greenwald-Khanna summary per year and
    merges summaries across tasks, so a year with billions of readings still
    uses fixed memory.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (
        usable_readings(lines)
        .groupBy("year")
        .agg(q.alias("q"))
        .select("year", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def corrected_readings(lines: DataFrame) -> DataFrame:
    """``path, ordinal, old_line, old_arrived_at, new_line, new_arrived_at``.

    Lines that the newest delivery of a file changed. A re-delivery repeats
    all lines of the file in order, so lines are matched by their ordinal
    within each delivery (offsets shift when a corrected value changes
    length). The join key (path, ordinal) has one row per delivery.
    """
    numbered = line_ordinals(lines)
    newest = newest_arrival_per_path(lines).select(F.col("path").alias("_path"), "newest")
    flagged = join_small(
        numbered, newest, (numbered["path"] == F.col("_path")) & numbered["arrived_at"].eqNullSafe(F.col("newest"))
        , how="left"
    ).withColumn("is_newest", F.col("_path").isNotNull()).drop("_path", "newest")
    new = flagged.where("is_newest").select(
        "path", "ordinal", F.col("line").alias("new_line"), F.col("arrived_at").alias("new_arrived_at")
    )
    old = flagged.where(~F.col("is_newest")).select(
        "path", "ordinal", F.col("line").alias("old_line"), F.col("arrived_at").alias("old_arrived_at")
    )
    changed = old.join(new, ["path", "ordinal"]).where(~F.col("old_line").eqNullSafe(F.col("new_line")))
    return changed.select("path", "ordinal", "old_line", "old_arrived_at", "new_line", "new_arrived_at")


def daily_station_minimum_corrected(lines: DataFrame) -> DataFrame:
    """``station, date, min_temperature, n, n_corrected`` per station and day.

    Usable readings of the newest delivery of each file, grouped by station
    and date field (as written); ``n_corrected`` counts the day's readings
    whose line a re-delivery changed. Both sides are aggregates keyed by
    (station, date) before they meet.
    """
    daily = usable_readings(newest_delivery(lines)).groupBy("station", "date").agg(
        F.min("temperature").alias("min_temperature"), F.count(F.lit(1)).alias("n")
    )
    changed = corrected_readings(lines).select(F.col("new_line").alias("line"))
    fixes = usable_readings(changed).groupBy("station", "date").agg(F.count(F.lit(1)).alias("n_corrected"))
    joined = daily.join(fixes, ["station", "date"], "left")
    return joined.select(
        "station", "date", "min_temperature", "n", F.coalesce("n_corrected", F.lit(0)).cast("bigint").alias("n_corrected")
    )


def write_readings_table(readings: DataFrame, path: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write typed readings as a Parquet table partitioned by year.

    Each task writes its own rows into the year folders it sees, so no year
    is gathered into one task; queries filtering on year read only that
    folder.
    """
    (
        readings.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("year")
        .parquet(path)
    )


def quarantine_then_report(lines: DataFrame, quarantine_path: str, report_path: str) -> None:
    """Write unusable lines (with reasons) to a quarantine table, then the
    yearly-minimum report of the usable rest as ``year TAB min`` text."""
    from feedline.sources.key_value import write_key_value

    quarantined_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    write_key_value(yearly_minimum(lines), report_path, "year", "min_temperature")


# Jobs over the landing table -------------------------------------------------


def _temps(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_landing(spark, root, "raw_temperatures")
    return df.select(*cols) if cols else df


def min_temperature_by_year(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """``year, min_temperature``: the lowest usable reading per year prefix."""
    return yearly_minimum(_temps(spark, root, "line"), on_error)


def min_temperature_by_year_corrected(spark: SparkSession, root: str) -> DataFrame:
    """``year, min_temperature`` over the newest delivery of each file, so re-delivered corrections replace the originals."""
    return yearly_minimum(newest_delivery(_temps(spark, root)))


def typed_temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    """Usable temperature lines as typed readings (repeats and re-deliveries kept)."""
    return typed_readings(_temps(spark, root))


def temperature_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``path, offset, line, arrived_at, reason`` for every row the yearly report cannot use."""
    return quarantined_lines(_temps(spark, root))


def min_temperature_by_station(spark: SparkSession, root: str) -> DataFrame:
    """``station, min_temperature, n`` per station field as written."""
    return station_minimum(_temps(spark, root, "line"))


def min_temperature_by_station_year(spark: SparkSession, root: str) -> DataFrame:
    """``station, year, min_temperature``."""
    return station_year_minimum(_temps(spark, root, "line"))


def temperature_stats_by_year(spark: SparkSession, root: str) -> DataFrame:
    """``year, n, min_temperature, max_temperature, mean_temperature``."""
    return yearly_stats(_temps(spark, root, "line"))


def coldest_readings_by_year(spark: SparkSession, root: str) -> DataFrame:
    """``year, date, station, temperature``: distinct readings that reach their year's minimum."""
    return coldest_per_year(_temps(spark, root, "line"))


def monthly_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    """``month, min_temperature, n`` from well-formed ISO dates."""
    return monthly_minimum(_temps(spark, root, "line"))


def distinct_stations(spark: SparkSession, root: str) -> DataFrame:
    """``station``: every distinct station field of 3-field lines."""
    return stations_in_three_field_lines(_temps(spark, root, "line"))


def station_daily_minimum_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum per station over the newest deliveries, with corrected readings counted."""
    return daily_station_minimum_corrected(_temps(spark, root))


def temperature_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Lines that a re-delivery of a temperature file changed, old and new."""
    return corrected_readings(_temps(spark, root))


def approx_temperature_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    """``year, p10, p50, p90``: approximate percentiles with 1/10000 rank error."""
    return yearly_quantiles(_temps(spark, root, "line"))
