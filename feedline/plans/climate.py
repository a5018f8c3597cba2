"""Questions about the weather readings of each file's newest delivery, and about how
the published yearly minimum changed as files landed.

Hot stations never gather in one task: readings are first counted or reduced for each
station and day, month or temperature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.operators.aggregates import count_by_key
from feedline.operators.deliveries import newest_delivery
from feedline.operators.joins import join_small
from feedline.plans import temperatures
from feedline.session import checkpoint_root
from feedline.sources.landing import read_landing

#: A temperature that stands for a missing measurement.
NOT_MEASURED = 9999
#: Stands before every arrival, where rows without an arrival time belong.
BEFORE_ALL = "0001-01-01 00:00:00"
#: Days before and after a date, in any year, that tell what is usual on it.
SEASON_DAYS = 12


def dated_readings(lines: DataFrame) -> DataFrame:
    """``path, offset, day, station, temperature`` of readings with a calendar date
    and a station, from the newest delivery of each file."""
    usable = temperatures.usable_readings(newest_delivery(lines)).where(
        F.col("date").rlike(temperatures.ISO_DATE) & (F.col("station") != "")
    )
    return usable.select(
        "path", "offset", F.try_to_date("date", "yyyy-MM-dd").alias("day"), "station", "temperature"
    ).where(F.col("day").isNotNull())


def medians(counts: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """``keys, out``: the exact median of each group from its counted values ``value, n``.
    Of an even number, it is the mean of the middle two."""
    group = Window.partitionBy(*keys)
    so_far = counts.select("*", F.sum("n").over(group.orderBy(value)).alias("_upto"), F.sum("n").over(group).alias("_all"))
    middle = lambda place: F.min(F.when(F.col("_upto") > place, F.col(value)))
    lower, upper = middle(F.floor((F.col("_all") - 1) / 2)), middle(F.floor(F.col("_all") / 2))
    return so_far.groupBy(*keys).agg(((lower.cast("double") + upper) / 2).alias(out))


def anomalies(lines: DataFrame, factor: int = 5) -> DataFrame:
    """``path, offset, date, station, temperature, usual, spread``: readings that differ from
    the median of their station and calendar month by more than ``factor`` times the
    median difference.

    Medians are read off the counts of each temperature, and so are the temperatures
    that stand out. Only these few are joined to the readings.
    """
    checkpoint_root(lines.sparkSession)
    readings = dated_readings(lines).withColumn("month", F.month("day")).checkpoint()
    keys = ["station", "month"]
    counts = count_by_key(readings, *keys, "temperature")
    differing = counts.join(medians(counts, keys, "temperature", "usual"), keys).withColumn(
        "difference", F.abs(F.col("temperature") - F.col("usual"))
    )
    by_difference = differing.groupBy(*keys, "difference").agg(F.sum("n").alias("n"))
    judged = differing.join(medians(by_difference, keys, "difference", "spread"), keys)
    odd = judged.where(F.col("difference") > factor * F.col("spread")).select(*keys, "temperature", "usual", "spread")
    return join_small(readings, odd, [*keys, "temperature"]).select(
        "path", "offset", F.col("day").alias("date"), "station", "temperature", "usual", "spread"
    )


def shared_frost_runs(lines: DataFrame) -> DataFrame:
    """``first_day, last_day, n_days, n_stations, min_temperature``: unbroken runs of days on
    which more than half of the stations that reported had frost."""
    checkpoint_root(lines.sparkSession)
    daily = dated_readings(lines).groupBy("station", "day").agg(F.min("temperature").alias("lowest")).checkpoint()
    frost = F.count(F.when(F.col("lowest") < 0, 1))
    shared = daily.groupBy("day").agg(F.count(F.lit(1)).alias("n"), frost.alias("n_frost")).where("2 * n_frost > n")
    # One row for each calendar day, however many stations there are.
    runs = shared.select("day", F.date_sub("day", F.row_number().over(Window.orderBy("day"))).alias("run"))
    in_runs = join_small(daily.where("lowest < 0"), runs, "day")
    by_station = in_runs.groupBy("run", "station").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.min("lowest").alias("lowest")
    )
    return by_station.groupBy("run").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        (F.datediff(F.max("last_day"), F.min("first_day")) + 1).cast("int").alias("n_days"),
        F.count(F.lit(1)).alias("n_stations"),
        F.min("lowest").alias("min_temperature"),
    ).drop("run")


def known_minima(lines: DataFrame) -> DataFrame:
    """``year, version, min_temperature, known_from, known_until``: which yearly minimum was known when.

    A delivery counts from its arrival until the next one of its file. For each year and
    each of the minima that files ever gave it, a running count tells when some current
    delivery was at most as cold. The minimum known at a time is the lowest of these
    levels that was reached, so the number of levels reached gives it away. The work
    grows with the number of files, not of readings, times that of levels.
    """
    checkpoint_root(lines.sparkSession)
    arrival = F.coalesce("arrived_at", F.lit(BEFORE_ALL).cast("timestamp_ntz"))
    timed = lines.select("path", "line", arrival.alias("since"))
    following = F.lead("since").over(Window.partitionBy("path").orderBy("since"))
    deliveries = timed.select("path", "since").distinct().withColumn("until", following)
    coldest = temperatures.usable_readings(timed).groupBy("path", "since", "year").agg(F.min("temperature").alias("coldest"))
    spans = coldest.join(deliveries, ["path", "since"]).groupBy("year", "coldest", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    spans = spans.checkpoint()

    levels = spans.select("year", F.col("coldest").alias("level")).distinct()
    ends = F.array(F.struct(F.col("since").alias("at"), F.col("n")), F.struct(F.col("until").alias("at"), (-F.col("n")).alias("n")))
    events = spans.select("year", "coldest", F.inline(ends)).where("at is not null").groupBy("year", "coldest", "at").agg(F.sum("n").alias("n"))
    changes = join_small(events, levels, "year").where("coldest <= level").groupBy("year", "level", "at").agg(F.sum("n").alias("n"))
    of_level = Window.partitionBy("year", "level").orderBy("at")
    count = F.sum("n").over(of_level)
    steps = changes.withColumn("reached", (count > 0).cast("int")).withColumn(
        "step", F.col("reached") - F.coalesce(F.lag("reached").over(of_level), F.lit(0))
    )
    of_year = Window.partitionBy("year").orderBy("at")
    known = (
        steps.where("step != 0").groupBy("year", "at").agg(F.sum("step").alias("step")).where("step != 0")
        .select("year", "at", F.sum("step").over(of_year).cast("int").alias("n_levels"), F.lead("at").over(of_year).alias("until"))
    )
    ranked = levels.withColumn("n_levels", F.row_number().over(Window.partitionBy("year").orderBy(F.desc("level"))))
    return known.join(ranked, ["year", "n_levels"]).select(
        "year",
        F.row_number().over(of_year).alias("version"),
        F.col("level").alias("min_temperature"),
        F.when(F.col("at") > F.lit(BEFORE_ALL).cast("timestamp_ntz"), F.col("at")).alias("known_from"),
        F.col("until").alias("known_until"),
    )


def station_trends(lines: DataFrame) -> DataFrame:
    """``station, n, first_day, last_day, degrees_per_year``: the common slope over the years
    when each calendar month has a level of its own.

    The least squares follow from sums over each station and month. Years count from
    2000, which keeps the sums small and the slope as it is.
    """
    readings = dated_readings(lines).where(F.col("temperature") != NOT_MEASURED)
    year, degrees = (F.year("day") - 2000).cast("double"), F.col("temperature").cast("double")
    monthly = readings.groupBy("station", F.month("day").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.sum(year).alias("x"), F.sum(degrees).alias("y"), F.sum(year * degrees).alias("xy"), F.sum(year * year).alias("xx"),
    )
    together, apart = F.sum(F.expr("xy - x * y / n")), F.sum(F.expr("(n * xx - x * x) / n"))
    return monthly.groupBy("station").agg(
        F.sum("n").cast("bigint").alias("n"), F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"),
        F.when(F.max(F.expr("n * xx - x * x")) > 0, F.round(together / apart, 6)).alias("degrees_per_year"),
    )


def forecasts(readings: DataFrame, n_days: int = 14) -> DataFrame:
    """``station, date, forecast`` for the ``n_days`` after the latest of ``readings``
    (``station, day, temperature``).

    The forecast is the median of what the station measured at this time of the year,
    ``SEASON_DAYS`` days more or less, in all years, or at any time if it never measured
    then. Medians shrug off faulty readings and are read off counts, so a hot station
    costs no more than others.
    """
    checkpoint_root(readings.sparkSession)
    counts = count_by_key(readings, "station", "day", "temperature").checkpoint()
    last_day = F.lit(counts.agg(F.max("day")).first()[0]).cast("date")
    dates = F.transform(F.sequence(F.lit(1), F.lit(n_days)), lambda n: F.date_add(last_day, n))
    apart = lambda date: F.abs(F.pmod(F.dayofyear("day") - F.dayofyear(date) + 182, F.lit(365)) - 182)
    near = counts.select("station", "temperature", "n", F.explode(F.filter(dates, lambda date: apart(date) <= SEASON_DAYS)).alias("date"))
    total = lambda rows, *keys: rows.groupBy(*keys, "temperature").agg(F.sum("n").alias("n"))
    seasonal = medians(total(near, "station", "date"), ["station", "date"], "temperature", "seasonal")
    overall = medians(total(counts, "station"), ["station"], "temperature", "overall")
    wanted = overall.select("station", "overall", F.explode(dates).alias("date"))
    return wanted.join(seasonal, ["station", "date"], "left").select("station", "date", F.coalesce("seasonal", "overall").alias("forecast"))


# Jobs over the landing table -------------------------------------------------


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings far from what their station usually measures in that calendar month."""
    return anomalies(read_landing(spark, root, "raw_temperatures"))


def shared_frost(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which most weather stations had frost at once."""
    return shared_frost_runs(read_landing(spark, root, "raw_temperatures"))


def minimum_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each year's minimum temperature, and when it held."""
    return known_minima(read_landing(spark, root, "raw_temperatures"))


def temperature_trends(spark: SparkSession, root: str) -> DataFrame:
    """How many degrees a year each weather station is warming, the seasons taken out."""
    return station_trends(read_landing(spark, root, "raw_temperatures"))


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each weather station's expected temperature on the fourteen days after the latest reading."""
    readings = dated_readings(read_landing(spark, root, "raw_temperatures"))
    return forecasts(readings.where(F.col("temperature") != NOT_MEASURED))
