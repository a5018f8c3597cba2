"""Forecasts against what stations measured afterwards."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from feedline.plans import climate
from feedline.sources.landing import read_landing

SCHEMA = "station string, day date, temperature int"


def test_forecast_is_the_usual_temperature_of_the_season(spark):
    day = datetime.date.fromisoformat
    rows = [("A", day("2021-12-30"), -4), ("A", day("2022-01-05"), -2), ("A", day("2022-07-01"), 30), ("A", day("2022-12-28"), -9), ("B", day("2022-06-01"), 21)]
    found = climate.forecasts(spark.createDataFrame(rows, SCHEMA), 3).orderBy("station", "date").collect()
    assert [(r["station"], str(r["date"]), r["forecast"]) for r in found] == [
        (station, date, forecast) for station, forecast in (("A", -4.0), ("B", 21.0)) for date in ("2022-12-29", "2022-12-30", "2022-12-31")
    ]
    assert climate.forecasts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_forecasts_are_closer_than_monthly_medians(spark, data_dir):
    lines = read_landing(spark, f"{data_dir}/sf0.1", "raw_temperatures")
    readings = climate.dated_readings(lines).where(F.col("temperature") != climate.NOT_MEASURED).select("station", "day", "temperature").persist()
    known = readings.toPandas().astype({"day": "datetime64[ns]"})
    errors = []
    # The end of every month from two years after the first reading on.
    for end in pd.date_range(known.day.min() + pd.DateOffset(years=2), known.day.max(), freq="ME"):
        past, later = known[known.day <= end], known[known.day > end]
        if later.day.min() > past.day.max() + pd.Timedelta(days=14):
            continue
        forecasts = climate.forecasts(readings.where(F.col("day") <= end.date())).toPandas().astype({"date": "datetime64[ns]"})
        compared = later.merge(forecasts, left_on=["station", "day"], right_on=["station", "date"])
        monthly = past.groupby(["station", past.day.dt.month]).temperature.median().rename("monthly")
        compared = compared.join(monthly, on=["station", compared.day.dt.month]).dropna()
        errors.append(pd.DataFrame({name: (compared.temperature - compared[name]).abs() for name in ("forecast", "monthly")}))
    found = pd.concat(errors)
    assert len(found) > 1000 and found.forecast.mean() < found.monthly.mean()
