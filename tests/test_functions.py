"""Edge cases of the column expressions, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from spokeflow.functions import calendar, coerce, text
from spokeflow.operators.trips import demand_by_temperature
from spokeflow.sources import exports


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_station_code(spark):
    got = _one(spark, text.strip_station_code, ["0001 X", "00012 X", "0001 0002 X", "0001\tY", "X", None])
    assert got == ["X", "00012 X", "0002 X", "Y", "X", None]


def test_timestamps_in_several_layouts(spark):
    got = _one(spark, coerce.parse_timestamp, [
        "2018-01-01 0:00", "1/31/2018 23:00", "2024-01-05T07:42:10", "2024-01-05 07:42:10",
        "2024-02-30 10:00", "garbage", None, "2024-01-05 10:00:60",
    ])
    assert got == [
        dt.datetime(2018, 1, 1, 0, 0), dt.datetime(2018, 1, 31, 23, 0), dt.datetime(2024, 1, 5, 7, 42, 10),
        dt.datetime(2024, 1, 5, 7, 42, 10), None, None, None, None,
    ]


def test_numbers_and_flags(spark):
    assert _one(spark, coerce.parse_whole_number, ["12", "12.0", "12.5", "abc", None]) == [12, 12, None, None, None]
    tiny = ["1e-20", "5.00000000000000000001", "1.2e1", "0e5", "9007199254740993"]
    assert _one(spark, coerce.parse_whole_number, tiny) == [None, None, 12, 0, 9007199254740993]
    assert _one(spark, coerce.parse_float, ["60.5", "812d", "-3", "1e2"]) == [60.5, None, -3.0, 100.0]
    assert _one(spark, coerce.parse_flag, ["True", "No", "1.0", "", None, "yes", "0", "maybe"]) == [
        True, False, True, False, False, True, False, False,
    ]


def test_calendar_is_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),), (dt.datetime(2024, 1, 7, 9, 5),)], "t timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        rows = df.select(calendar.hour_start(F.col("t")), calendar.day_of_week(F.col("t"))).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert rows[0][0] == dt.datetime(2024, 3, 10, 2, 0)
    assert rows[1][1] == 0


def test_file_period(spark):
    got = _one(spark, text.file_period, ["Trip Export r003b01_2023.csv", "tripdata_2024-01.xlsx", "plain.csv"])
    assert got == ["2023", "2024-01", "plain"]


def test_odd_workbook_dates_keep_their_text(spark):
    got = _one(spark, exports._excel_serial_text, ["45296.25", "1704067200", "-1e30", "text", None])
    assert got == ["2024-01-05 06:00:00", "1704067200", "-1e30", "text", None]


def test_extreme_temperatures_have_no_degree(spark):
    rows = [(t, False, 1.0, 1.0) for t in (float("inf"), float("nan"), 1e30, None, -0.5)]
    core = spark.createDataFrame(rows, "departure_temp_c double, is_electric boolean, duration_sec double, distance_m double")
    assert {r.temp_c: r.trips for r in demand_by_temperature(core).collect()} == {None: 4, -1: 1}
