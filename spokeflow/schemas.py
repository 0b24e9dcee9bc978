"""Table layouts, header spellings and missing-value tokens of trip exports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 canonical trip columns, in stored order.
CORE_COLUMNS = [
    "departure",
    "return",
    "bike",
    "electric_bike",
    "departure_station",
    "return_station",
    "membership_type",
    "covered_distance_m",
    "duration_sec",
    "departure_temperature_c",
    "return_temperature_c",
    "stopover_duration_sec",
    "number_of_stopovers",
]

MEASURE_COLUMNS = CORE_COLUMNS[7:]

# Header spellings (stripped, lower-cased) mapped to canonical columns.
# Canonical names also map to themselves.
HEADER_ALIASES = {
    "electric": "electric_bike",
    "electric bike": "electric_bike",
    "departure station": "departure_station",
    "return station": "return_station",
    "membership type": "membership_type",
    "formula": "membership_type",
    "covered distance (m)": "covered_distance_m",
    "duration (sec.)": "duration_sec",
    "departure temperature (c)": "departure_temperature_c",
    "departure temperature (°c)": "departure_temperature_c",
    "return temperature (c)": "return_temperature_c",
    "return temperature (°c)": "return_temperature_c",
    "stopover duration": "stopover_duration_sec",
    "stopover duration (sec.)": "stopover_duration_sec",
    "number of stopovers": "number_of_stopovers",
    "number of bike stopovers": "number_of_stopovers",
}


def header_lookup() -> dict[str, str]:
    """Every accepted header spelling, canonical names included."""
    lookup = {c: c for c in CORE_COLUMNS}
    lookup.update(HEADER_ALIASES)
    return lookup


# Field values read as missing, exactly as written (the common CSV reader defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Extensions of trip exports, in the order files of one period are taken.
EXPORT_EXTENSIONS = [".csv", ".xlsx", ".xls"]

# The stored trips table (raw_trips).
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("departure", T.TimestampNTZType()),
        T.StructField("return", T.TimestampNTZType()),
        T.StructField("bike", T.LongType()),
        T.StructField("electric_bike", T.BooleanType()),
        T.StructField("departure_station", T.StringType()),
        T.StructField("return_station", T.StringType()),
        T.StructField("membership_type", T.StringType()),
    ]
    + [T.StructField(c, T.FloatType()) for c in MEASURE_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

TRIP_COLUMNS = TRIPS_SCHEMA.names

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("latitude", T.FloatType()),
    ]
)
