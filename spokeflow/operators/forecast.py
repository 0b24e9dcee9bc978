"""Hourly departure forecast per station for the final fourteen days.

Model: the median of the station's training departures in the same day of week and
hour of day (a seasonal median). Absolute error is minimised by a median, so on
sparse hourly counts it beats the seasonal mean, which is the baseline the report
sets beside it. Only hours before the test window are used for fitting. Medians are
per (station, day of week, hour) over about one value per week, so no group grows
with the trip volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.calendar import day_of_week

TEST_DAYS = 14


def _windows(dense: DataFrame) -> tuple:
    last_day = dense.select(F.max(F.col("activity_hour").cast("date"))).scalar()
    test_start = F.date_sub(last_day, TEST_DAYS - 1).cast("timestamp_ntz")
    test_end = F.date_add(last_day, 1).cast("timestamp_ntz")
    return test_start, test_end


def _seasonal(df: DataFrame) -> DataFrame:
    return df.withColumns({"dow": day_of_week(F.col("activity_hour")), "hod": F.hour("activity_hour")})


def forecast_departures(dense: DataFrame) -> DataFrame:
    """One row per station with training hours and per test hour (336 hours)."""
    test_start, test_end = _windows(dense)
    train = _seasonal(dense.where(F.col("activity_hour") < test_start))
    model = train.groupBy("station", "dow", "hod").agg(F.median("departures").alias("predicted_departures"))
    hours = train.select("station").distinct().select(
        "station",
        F.explode(F.sequence(test_start, test_end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))).alias("activity_hour"),
    )
    return _seasonal(hours).join(model, ["station", "dow", "hod"], "left").select(
        "station", "activity_hour",
        F.greatest(F.coalesce(F.col("predicted_departures").cast("double"), F.lit(0.0)), F.lit(0.0)).alias("predicted_departures"),
    )


def forecast_report(dense: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the seasonal-mean baseline over the test hours."""
    test_start, _ = _windows(dense)
    train = _seasonal(dense.where(F.col("activity_hour") < test_start))
    baseline = train.groupBy("station", "dow", "hod").agg(F.avg("departures").alias("baseline"))
    actual = dense.select("station", "activity_hour", "departures")
    scored = (
        _seasonal(predictions)
        .join(actual, ["station", "activity_hour"], "left")
        .join(baseline, ["station", "dow", "hod"], "left")
        .select(
            F.abs(F.col("predicted_departures") - F.coalesce("departures", F.lit(0))).alias("err"),
            F.abs(F.coalesce("baseline", F.lit(0.0)) - F.coalesce("departures", F.lit(0))).alias("base_err"),
        )
    )
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("err").alias("model_mae"),
        F.avg("base_err").alias("baseline_mae"),
    )
