"""Bikes in use against counting instant by instant, and matches of unknown station names."""

import random
from datetime import datetime, timedelta

from spokeflow.operators.staging import staged_trips_core
from spokeflow.operators.stations import match_renamed_stations
from spokeflow.operators.trips import bikes_in_use_hourly
from spokeflow.schemas import TRIPS_SCHEMA

HOUR = timedelta(hours=1)


def trips_table(spark, rows):
    """Made-up trips of (departure, return, from, to); other columns are null."""
    named = [{"departure": a, "return": b, "departure_station": c, "return_station": d} for a, b, c, d in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRIPS_SCHEMA.fields) for r in named], TRIPS_SCHEMA)


def test_bikes_in_use(spark):
    pick, start = random.Random(2), datetime(2024, 3, 31, 0, 0)
    rows = []
    for _ in range(150):
        begin = start + timedelta(minutes=pick.choice([0, 30, 60, 61, 119, 120, 600, 601, pick.randint(0, 900)]), microseconds=pick.choice([0, 0, 500_000]))
        rows.append((begin, begin + timedelta(minutes=pick.choice([-5, 0, 1, 30, 60, 300, 1500])), "A", "B"))
    rows += [(start, None, "A", "B"), (None, start, "A", "B"), rows[3]]
    used = [(a, b) for a, b, *_ in rows if a and b and b > a]
    expected = {}
    for hour in {t.replace(minute=0, second=0, microsecond=0) for trip in used for t in trip}:
        instants = sorted({hour} | {t for trip in used for t in trip if hour <= t < hour + HOUR})
        level = {t: sum(a <= t < b for a, b in used) for t in instants}
        peak = max(level.values())
        mean = sum(level[t] * (until - t).total_seconds() for t, until in zip(instants, [*instants[1:], hour + HOUR])) / 3600
        expected[hour] = (level[hour], peak, next(t for t in instants if level[t] == peak), round(mean, 9))
    found = bikes_in_use_hourly(staged_trips_core(trips_table(spark, rows))).collect()
    assert {r.activity_hour: (r.in_use_at_start, r.peak_in_use, r.peak_at, round(r.avg_in_use, 9)) for r in found} == expected


def test_unknown_names_take_the_place_of_a_known_one(spark):
    day = datetime(2024, 1, 1)
    ends = [("0001 Elm", "0001 Elm St"), ("0001 Elm", "0001 Elm st"), ("0001 Oak", "0001 Elm st"), ("0001 Oak", "0002 New"), ("Elm st", "00011 Elm"),
            ("0003 Ash", "0003 Bay"), ("0003 Old", "0003 Old"), ("nan", "0004 X"), ("0001  Elm", "0003 Old")]
    trips = trips_table(spark, [(day, None, a, b) for a, b in ends] + [(None, day, "0002 New", "0002 New")])
    stations = spark.createDataFrame([("Elm", 2.0, 5.0), ("Elm", 1.0, 9.0), ("Oak", 3.0, 3.0), ("Bay", None, None), ("Ash", 4.0, 4.0), (None, 1.0, 1.0)],
                                     "station string, longitude float, latitude float")
    found = {(r.station_code, r.station): tuple(r)[2:] for r in match_renamed_stations(trips, stations).collect()}
    assert found == {
        ("0001", "Elm St"): ("Elm", 1.0, 9.0, 0, 1), ("0001", "Elm st"): ("Elm", 1.0, 9.0, 0, 2), ("0001", " Elm"): ("Elm", 1.0, 9.0, 1, 0),
        ("0002", "New"): (None, None, None, 0, 1), ("0003", "Old"): ("Ash", 4.0, 4.0, 1, 2),
    }
