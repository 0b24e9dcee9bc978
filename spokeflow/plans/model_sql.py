"""Reference SQL (DuckDB dialect) stating what the core models return, over the
stored tables registered as views under their own names. Tests run these beside the
Spark jobs and compare the rows."""

STATION_DIMENSION_CTE = """
dim AS (
    SELECT station, longitude, latitude FROM (
        SELECT station, longitude, latitude,
               row_number() OVER (PARTITION BY station
                                  ORDER BY longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
        FROM stations WHERE station IS NOT NULL) WHERE rn = 1
)"""

STAGED_CORE_CTE = r"""
core AS (
    SELECT
        departure AS departed_at, "return" AS returned_at, bike AS bike_id,
        coalesce(electric_bike, false) AS is_electric,
        regexp_replace(departure_station, '^[0-9]{4}[ \t\n\r\f\x0B]', '') AS departure_station,
        regexp_replace(return_station, '^[0-9]{4}[ \t\n\r\f\x0B]', '') AS return_station,
        membership_type,
        CAST(covered_distance_m AS DOUBLE) AS distance_m, CAST(duration_sec AS DOUBLE) AS duration_sec,
        CAST(departure_temperature_c AS DOUBLE) AS departure_temp_c,
        CAST(return_temperature_c AS DOUBLE) AS return_temp_c,
        CAST(stopover_duration_sec AS DOUBLE) AS stopover_duration_sec,
        CAST(number_of_stopovers AS DOUBLE) AS number_of_stopovers,
        date_trunc('hour', departure) AS departed_hour, date_trunc('day', departure) AS departed_date,
        CAST(dayofweek(departure) AS INTEGER) AS departed_day_of_week,
        CAST(hour(departure) AS INTEGER) AS departure_hour,
        CAST(month(departure) AS INTEGER) AS departure_month, CAST(year(departure) AS INTEGER) AS departure_year,
        date_trunc('hour', "return") AS returned_hour_trun, date_trunc('day', "return") AS returned_day_trun,
        CAST(dayofweek("return") AS INTEGER) AS returned_day_of_week, CAST(hour("return") AS INTEGER) AS return_hour,
        CAST(month("return") AS INTEGER) AS return_month, CAST(year("return") AS INTEGER) AS return_year,
        source_file
    FROM raw_trips
    WHERE departure IS NOT NULL
      AND departure_station IS NOT NULL AND departure_station NOT IN ('', 'nan')
      AND return_station IS NOT NULL AND return_station NOT IN ('', 'nan')
)"""

STG_BIKE_TRIPS_SQL = f"""
WITH {STATION_DIMENSION_CTE.strip()}, {STAGED_CORE_CTE.strip()}
SELECT core.*, d1.longitude AS departure_longitude, d1.latitude AS departure_latitude,
       d2.longitude AS return_longitude, d2.latitude AS return_latitude
FROM core
LEFT JOIN dim d1 ON d1.station = core.departure_station
LEFT JOIN dim d2 ON d2.station = core.return_station
"""

INT_DEPARTURES_SQL = f"""
WITH {STATION_DIMENSION_CTE.strip()}, {STAGED_CORE_CTE.strip()}
SELECT departure_station AS station, d.longitude AS departure_longitude, d.latitude AS departure_latitude,
       departed_hour, departed_date, departure_hour, departed_day_of_week, departure_month, departure_year,
       count(*) AS departures, avg(duration_sec) AS avg_departure_duration_sec,
       avg(distance_m) AS avg_departure_distance_m,
       CAST(sum(CASE WHEN is_electric THEN 1 ELSE 0 END) AS BIGINT) AS electric_departures
FROM core LEFT JOIN dim d ON d.station = core.departure_station
GROUP BY ALL
"""

INT_ARRIVALS_SQL = f"""
WITH {STATION_DIMENSION_CTE.strip()}, {STAGED_CORE_CTE.strip()}
SELECT return_station AS station, d.longitude AS arrival_longitude, d.latitude AS arrival_latitude,
       returned_hour_trun AS arrived_hour, returned_day_trun AS arrived_date, return_hour AS arrival_hour,
       returned_day_of_week AS arrived_day_of_week, return_month AS arrival_month, return_year AS arrival_year,
       count(*) AS arrivals, avg(duration_sec) AS avg_arrival_duration_sec, avg(distance_m) AS avg_arrival_distance_m
FROM core LEFT JOIN dim d ON d.station = core.return_station
GROUP BY ALL
"""

STATION_HOURLY_CTE = f"""
{STAGED_CORE_CTE.strip()},
dep AS (
    SELECT departure_station AS station, departed_hour AS h, count(*) AS departures,
           avg(duration_sec) AS dd, avg(distance_m) AS dm,
           sum(CASE WHEN is_electric THEN 1 ELSE 0 END) AS el
    FROM core GROUP BY 1, 2),
arr AS (
    SELECT return_station AS station, returned_hour_trun AS h, count(*) AS arrivals,
           avg(duration_sec) AS ad, avg(distance_m) AS am
    FROM core WHERE returned_hour_trun IS NOT NULL GROUP BY 1, 2),
sh AS (
    SELECT coalesce(dep.station, arr.station) AS station, coalesce(dep.h, arr.h) AS activity_hour,
           date_trunc('day', coalesce(dep.h, arr.h)) AS activity_date,
           CAST(hour(coalesce(dep.h, arr.h)) AS INTEGER) AS hour_of_day,
           CAST(dayofweek(coalesce(dep.h, arr.h)) AS INTEGER) AS day_of_week,
           CAST(month(coalesce(dep.h, arr.h)) AS INTEGER) AS month_of_year,
           CAST(year(coalesce(dep.h, arr.h)) AS INTEGER) AS year,
           CAST(coalesce(departures, 0) AS BIGINT) AS departures, CAST(coalesce(arrivals, 0) AS BIGINT) AS arrivals,
           CAST(coalesce(departures, 0) + coalesce(arrivals, 0) AS BIGINT) AS total_activity,
           dd AS avg_departure_duration_sec, dm AS avg_departure_distance_m,
           ad AS avg_arrival_duration_sec, am AS avg_arrival_distance_m,
           CAST(coalesce(el, 0) AS BIGINT) AS electric_departures
    FROM dep FULL OUTER JOIN arr ON dep.station = arr.station AND dep.h = arr.h)"""

STATION_HOURLY_SQL = f"WITH {STATION_HOURLY_CTE.strip()} SELECT * FROM sh"

ROUTE_FLOWS_CTE = f"""
{STAGED_CORE_CTE.strip()},
rf AS (
    SELECT least(departure_station, return_station) AS station_a,
           greatest(departure_station, return_station) AS station_b,
           least(departure_station, return_station) || ' <-> ' || greatest(departure_station, return_station) AS route_key,
           departed_hour, departed_date, departure_hour AS hour_of_day, departed_day_of_week AS day_of_week,
           departure_month AS month_of_year, departure_year AS year,
           count(*) AS trip_count, avg(duration_sec) AS avg_duration_sec, avg(distance_m) AS avg_distance_m,
           CAST(sum(CASE WHEN is_electric THEN 1 ELSE 0 END) AS BIGINT) AS electric_trips
    FROM core GROUP BY ALL)"""

ROUTE_FLOWS_SQL = f"WITH {ROUTE_FLOWS_CTE.strip()} SELECT * FROM rf"

HOURLY_PATTERNS_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT activity_hour AS departed_hour, date_trunc('day', activity_hour) AS departed_date,
       CAST(hour(activity_hour) AS INTEGER) AS hour_of_day, CAST(dayofweek(activity_hour) AS INTEGER) AS day_of_week,
       CAST(month(activity_hour) AS INTEGER) AS month_of_year, CAST(year(activity_hour) AS INTEGER) AS year,
       CAST(sum(departures) AS BIGINT) AS total_departures, CAST(sum(arrivals) AS BIGINT) AS total_arrivals,
       CAST(sum(total_activity) AS BIGINT) AS total_activity,
       avg(avg_departure_duration_sec) AS avg_duration_sec, avg(avg_departure_distance_m) AS avg_distance_m,
       CAST(sum(electric_departures) AS BIGINT) AS electric_departures,
       count(DISTINCT station) AS active_stations,
       floor((20000 * sum(electric_departures) + sum(departures)) / nullif(2 * sum(departures), 0)) / 100 AS electric_pct
FROM sh GROUP BY activity_hour
"""

POPULAR_ROUTES_SQL = f"""
WITH {ROUTE_FLOWS_CTE.strip()}
SELECT *, rank() OVER (PARTITION BY departed_hour ORDER BY trip_count DESC) AS hourly_rank,
          rank() OVER (PARTITION BY departed_date ORDER BY trip_count DESC) AS daily_rank
FROM rf
"""

STATION_ACTIVITY_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()},
profile AS (SELECT station, hour_of_day, sum(total_activity) AS tot FROM sh GROUP BY 1, 2),
peaks AS (SELECT station, hour_of_day AS peak_hour, CAST(tot AS BIGINT) AS peak_hour_activity FROM (
    SELECT *, rank() OVER (PARTITION BY station ORDER BY tot DESC) AS rk FROM profile) WHERE rk = 1)
SELECT sh.*, sh.total_activity AS trips_per_hour, p.peak_hour, p.peak_hour_activity,
       avg(sh.total_activity) OVER (PARTITION BY sh.station, sh.hour_of_day ORDER BY sh.activity_hour, p.peak_hour
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_activity,
       avg(sh.total_activity) OVER (PARTITION BY sh.station ORDER BY sh.activity_hour, p.peak_hour
                                    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_avg_activity
FROM sh LEFT JOIN peaks p ON p.station = sh.station
"""

RAW_TRIP_QUALITY_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE departure IS NULL) AS null_departure,
       count(*) FILTER (WHERE departure_station IS NULL OR departure_station IN ('', 'nan', 'None')) AS bad_departure_station,
       count(*) FILTER (WHERE return_station IS NULL OR return_station IN ('', 'nan', 'None')) AS bad_return_station,
       count(*) FILTER (WHERE "return" IS NULL) AS null_return,
       count(*) FILTER (WHERE duration_sec < 0) AS negative_duration,
       count(*) FILTER (WHERE covered_distance_m <= 0) AS nonpositive_distance
FROM raw_trips GROUP BY source_file
"""

OD_MATRIX_MONTHLY_SQL = f"""
WITH {STAGED_CORE_CTE.strip()}
SELECT departure_year, departure_month, departure_station AS from_station, return_station AS to_station,
       count(*) AS trips, count(*) FILTER (WHERE is_electric) AS electric_trips, avg(duration_sec) AS avg_duration_sec
FROM core GROUP BY ALL
"""

STATION_DAILY_ACTIVITY_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT station, activity_date, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(sum(total_activity) AS BIGINT) AS total_activity, CAST(sum(electric_departures) AS BIGINT) AS electric_departures
FROM sh GROUP BY 1, 2
"""

STATION_NET_FLOW_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT station, activity_hour, departures, arrivals, arrivals - departures AS net_flow,
       CAST(sum(arrivals - departures) OVER (PARTITION BY station, activity_date ORDER BY activity_hour) AS BIGINT)
           AS cumulative_net_flow
FROM sh
"""

STATION_ROLLING_ACTIVITY_DAYS_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT station, activity_hour, total_activity,
       avg(total_activity) OVER (PARTITION BY station, hour_of_day ORDER BY activity_date
                                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS rolling_7d_avg_activity,
       avg(total_activity) OVER (PARTITION BY station ORDER BY activity_date
                                 RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_30d_avg_activity
FROM sh
"""

BIKE_RELOCATIONS_SQL = f"""
WITH {STAGED_CORE_CTE.strip()},
seq AS (
    SELECT bike_id, departure_station, departed_at,
           lag(return_station) OVER w AS from_station, lag(returned_at) OVER w AS prev_returned_at
    FROM core WHERE bike_id IS NOT NULL
    WINDOW w AS (PARTITION BY bike_id ORDER BY departed_at, returned_at NULLS LAST, departure_station, return_station))
SELECT bike_id, from_station, departure_station AS to_station, prev_returned_at AS returned_at, departed_at
FROM seq WHERE from_station IS NOT NULL AND from_station <> departure_station
"""

LATE_TRIP_ROWS_SQL = r"""
WITH p AS (
    SELECT *, regexp_replace(regexp_replace(source_file, '\.[^.]*$', ''), '^.*_', '') AS period FROM raw_trips)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE departure < CASE
            WHEN regexp_matches(period, '^\d{4}$') THEN make_timestamp(CAST(period AS INTEGER), 1, 1, 0, 0, 0)
            WHEN regexp_matches(period, '^\d{4}-(0[1-9]|1[0-2])$')
                THEN make_timestamp(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 6, 2) AS INTEGER), 1, 0, 0, 0)
            END) AS late_rows,
       min(departure) AS earliest_departure
FROM p GROUP BY source_file
"""

STATION_HOUR_PROFILE_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT station, hour_of_day, CAST(sum(total_activity) AS BIGINT) AS total_hourly_activity FROM sh GROUP BY 1, 2
"""

STATION_PEAK_HOURS_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()},
profile AS (SELECT station, hour_of_day, sum(total_activity) AS tot FROM sh GROUP BY 1, 2)
SELECT station, hour_of_day AS peak_hour, CAST(tot AS BIGINT) AS peak_hour_activity FROM (
    SELECT *, rank() OVER (PARTITION BY station ORDER BY tot DESC) AS rk FROM profile) WHERE rk = 1
"""

STATION_ACTIVITY_FIRST_PEAK_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()},
profile AS (SELECT station, hour_of_day, sum(total_activity) AS tot FROM sh GROUP BY 1, 2),
peaks AS (SELECT station, min(hour_of_day) AS peak_hour, CAST(max(tot) AS BIGINT) AS peak_hour_activity FROM (
    SELECT *, rank() OVER (PARTITION BY station ORDER BY tot DESC) AS rk FROM profile) WHERE rk = 1 GROUP BY station)
SELECT sh.station, sh.activity_hour, sh.total_activity, p.peak_hour, p.peak_hour_activity,
       avg(sh.total_activity) OVER (PARTITION BY sh.station, sh.hour_of_day ORDER BY sh.activity_hour
                                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_activity,
       avg(sh.total_activity) OVER (PARTITION BY sh.station ORDER BY sh.activity_hour
                                    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_avg_activity
FROM sh LEFT JOIN peaks p ON p.station = sh.station
"""

ACTIVE_STATIONS_HOURLY_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT activity_hour, count(DISTINCT station) AS active_stations FROM sh GROUP BY 1
"""

DAILY_PATTERNS_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT activity_date, CAST(sum(departures) AS BIGINT) AS total_departures,
       CAST(sum(arrivals) AS BIGINT) AS total_arrivals, CAST(sum(total_activity) AS BIGINT) AS total_activity,
       CAST(sum(electric_departures) AS BIGINT) AS electric_departures, count(DISTINCT station) AS active_stations,
       floor((20000 * sum(electric_departures) + sum(departures)) / nullif(2 * sum(departures), 0)) / 100 AS electric_pct
FROM sh GROUP BY 1
"""

STATION_WEEKDAY_PROFILE_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()}
SELECT station, day_of_week, hour_of_day, count(*) AS active_hours,
       avg(departures) AS avg_departures, avg(arrivals) AS avg_arrivals
FROM sh GROUP BY 1, 2, 3
"""

STATION_HOURLY_DENSE_SQL = f"""
WITH {STATION_HOURLY_CTE.strip()},
hours AS (SELECT unnest(generate_series(min(activity_hour), max(activity_hour), INTERVAL 1 HOUR)) AS activity_hour FROM sh),
grid AS (SELECT s.station, h.activity_hour FROM (SELECT DISTINCT station FROM sh) s, hours h)
SELECT g.station, g.activity_hour, coalesce(sh.departures, 0) AS departures, coalesce(sh.arrivals, 0) AS arrivals,
       coalesce(sh.total_activity, 0) AS total_activity
FROM grid g LEFT JOIN sh ON sh.station = g.station AND sh.activity_hour = g.activity_hour
"""

ROUTE_DAILY_TOTALS_SQL = f"""
WITH {ROUTE_FLOWS_CTE.strip()},
daily AS (SELECT station_a, station_b, departed_date, CAST(sum(trip_count) AS BIGINT) AS trip_count,
                 CAST(sum(electric_trips) AS BIGINT) AS electric_trips FROM rf GROUP BY 1, 2, 3)
SELECT *, rank() OVER (PARTITION BY departed_date ORDER BY trip_count DESC) AS daily_rank FROM daily
"""

DEMAND_BY_TEMPERATURE_SQL = f"""
WITH {STAGED_CORE_CTE.strip()}
SELECT CAST(floor(departure_temp_c) AS INTEGER) AS temp_c, is_electric, count(*) AS trips,
       avg(duration_sec) AS avg_duration_sec, avg(distance_m) AS avg_distance_m
FROM core GROUP BY 1, 2
"""

MEMBERSHIP_MIX_MONTHLY_SQL = f"""
WITH {STAGED_CORE_CTE.strip()}
SELECT departure_year, departure_month, membership_type, count(*) AS trips,
       count(*) FILTER (WHERE is_electric) AS electric_trips, avg(duration_sec) AS avg_duration_sec
FROM core GROUP BY 1, 2, 3
"""

BIKE_DAILY_USAGE_SQL = f"""
WITH {STAGED_CORE_CTE.strip()}
SELECT bike_id, departed_date, count(*) AS trips, sum(duration_sec) AS total_duration_sec,
       sum(distance_m) AS total_distance_m
FROM core WHERE bike_id IS NOT NULL GROUP BY 1, 2
"""

REPEATED_RAW_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL HAVING count(*) > 1
"""

STRIP_STATION_CODES_SQL = r"""
WITH t AS (
    SELECT departure_station AS raw_station, 1 AS d, 0 AS r FROM raw_trips WHERE departure_station IS NOT NULL
    UNION ALL
    SELECT return_station, 0, 1 FROM raw_trips WHERE return_station IS NOT NULL)
SELECT raw_station, regexp_replace(raw_station, '^[0-9]{4}[ \t\n\r\f\x0B]', '') AS station,
       CAST(sum(d) AS BIGINT) AS as_departure, CAST(sum(r) AS BIGINT) AS as_return
FROM t GROUP BY raw_station
"""

UNMATCHED_TRIP_STATIONS_SQL = f"""
WITH {STAGED_CORE_CTE.strip()},
names AS (
    SELECT departure_station AS station, 1 AS d, 0 AS r FROM core
    UNION ALL SELECT return_station, 0, 1 FROM core)
SELECT station, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(r) AS BIGINT) AS arrivals
FROM names WHERE station NOT IN (SELECT station FROM stations WHERE station IS NOT NULL)
GROUP BY station
"""

LIST_TRIP_FILES_SQL = r"""
WITH l AS (
    SELECT file_id, path,
           regexp_replace(regexp_replace(path, '\.[^.]*$', ''), '^.*_', '') AS period,
           CAST(CASE WHEN suffix(path, '.csv') THEN 0 WHEN suffix(path, '.xlsx') THEN 1 ELSE 2 END AS INTEGER) AS ext_rank
    FROM export_files
    WHERE NOT contains(path, '/') AND (suffix(path, '.csv') OR suffix(path, '.xlsx') OR suffix(path, '.xls')))
SELECT *, CAST(row_number() OVER (ORDER BY period, ext_rank, path) AS INTEGER) AS ingest_order FROM l
"""

READ_STATION_SNAPSHOTS_SQL = """
WITH ok AS (
    SELECT snapshot_id, fetched_at, json_extract(body, '$.data.stations') AS arr FROM station_snapshots
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.data.stations') = 'ARRAY'),
el AS (
    SELECT snapshot_id, fetched_at, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i, arr FROM ok)
SELECT snapshot_id, fetched_at, CAST(i AS INTEGER) AS position,
       json_extract_string(arr, '$[' || i || '].label') AS station,
       CAST(coalesce(json_array_length(json_extract(arr, '$[' || i || '].coordinates')), 0) AS INTEGER) AS n_coordinates,
       CAST(json_extract(arr, '$[' || i || '].coordinates[0]') AS DOUBLE) AS longitude,
       CAST(json_extract(arr, '$[' || i || '].coordinates[1]') AS DOUBLE) AS latitude
FROM el
"""

INGEST_STATIONS_SQL = """
WITH ok AS (
    SELECT snapshot_id, fetched_at, json_extract(body, '$.data.stations') AS arr FROM station_snapshots
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(body, '$.data.stations') = 'ARRAY'),
latest AS (SELECT arr FROM ok ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1),
el AS (SELECT unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i, arr FROM latest),
lab AS (
    SELECT i, json_extract_string(arr, '$[' || i || '].label') AS station,
           json_extract(arr, '$[' || i || '].coordinates') AS c FROM el)
SELECT station, CAST(CAST(json_extract(c, '$[0]') AS DOUBLE) AS FLOAT) AS longitude,
       CAST(CAST(json_extract(c, '$[1]') AS DOUBLE) AS FLOAT) AS latitude
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY i) AS rn FROM lab WHERE station IS NOT NULL)
WHERE rn = 1
"""

STATION_FEED_QUALITY_SQL = """
WITH s AS (
    SELECT snapshot_id, fetched_at, http_status,
           CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body)
                     AND json_type(body, '$.data.stations') = 'ARRAY'
                THEN json_extract(body, '$.data.stations') END AS arr
    FROM station_snapshots),
el AS (SELECT snapshot_id, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i, arr FROM s WHERE arr IS NOT NULL),
e AS (
    SELECT snapshot_id, i, json_extract_string(arr, '$[' || i || '].label') AS label,
           json_extract(arr, '$[' || i || '].coordinates') AS c FROM el),
f AS (
    SELECT snapshot_id,
           count(*) FILTER (WHERE label IS NOT NULL AND rn > 1) AS repeated,
           count(*) FILTER (WHERE c IS NULL OR json_type(c) <> 'ARRAY' OR json_array_length(c) <> 2
                               OR json_type(c, '$[0]') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                               OR json_type(c, '$[1]') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS bad
    FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id, label ORDER BY i) AS rn FROM e)
    GROUP BY snapshot_id)
SELECT s.snapshot_id, s.fetched_at, s.http_status, s.arr IS NOT NULL AS usable,
       CAST(coalesce(json_array_length(s.arr), 0) AS BIGINT) AS elements,
       CAST(coalesce(f.repeated, 0) AS BIGINT) AS repeated_labels,
       CAST(coalesce(f.bad, 0) AS BIGINT) AS bad_coordinates
FROM s LEFT JOIN f ON f.snapshot_id = s.snapshot_id
"""


ROUTE_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE {STAGED_CORE_CTE.strip()},
links AS (
    SELECT DISTINCT a, b FROM (
        SELECT departure_station AS a, return_station AS b FROM core
        UNION ALL SELECT return_station, departure_station FROM core)),
nodes AS (SELECT DISTINCT a AS station FROM links),
reach(station, other) AS (
    SELECT station, station FROM nodes
    UNION
    SELECT r.station, l.b FROM reach r JOIN links l ON l.a = r.other),
comp AS (SELECT station, min(other) AS component FROM reach GROUP BY station)
SELECT station, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""


# Query name -> reference SQL.
MODEL_SQL = {
    "stg_bike_trips": STG_BIKE_TRIPS_SQL,
    "int_departures": INT_DEPARTURES_SQL,
    "int_arrivals": INT_ARRIVALS_SQL,
    "station_hourly": STATION_HOURLY_SQL,
    "route_flows": ROUTE_FLOWS_SQL,
    "hourly_patterns": HOURLY_PATTERNS_SQL,
    "popular_routes": POPULAR_ROUTES_SQL,
    "station_activity": STATION_ACTIVITY_SQL,
    "raw_trip_quality": RAW_TRIP_QUALITY_SQL,
    "od_matrix_monthly": OD_MATRIX_MONTHLY_SQL,
    "station_daily_activity": STATION_DAILY_ACTIVITY_SQL,
    "station_net_flow": STATION_NET_FLOW_SQL,
    "station_rolling_activity_days": STATION_ROLLING_ACTIVITY_DAYS_SQL,
    "bike_relocations": BIKE_RELOCATIONS_SQL,
    "late_trip_rows": LATE_TRIP_ROWS_SQL,
    "station_hour_profile": STATION_HOUR_PROFILE_SQL,
    "station_peak_hours": STATION_PEAK_HOURS_SQL,
    "station_activity_first_peak": STATION_ACTIVITY_FIRST_PEAK_SQL,
    "active_stations_hourly": ACTIVE_STATIONS_HOURLY_SQL,
    "daily_patterns": DAILY_PATTERNS_SQL,
    "station_weekday_profile": STATION_WEEKDAY_PROFILE_SQL,
    "station_hourly_dense": STATION_HOURLY_DENSE_SQL,
    "route_daily_totals": ROUTE_DAILY_TOTALS_SQL,
    "demand_by_temperature": DEMAND_BY_TEMPERATURE_SQL,
    "membership_mix_monthly": MEMBERSHIP_MIX_MONTHLY_SQL,
    "bike_daily_usage": BIKE_DAILY_USAGE_SQL,
    "repeated_raw_trips": REPEATED_RAW_TRIPS_SQL,
    "strip_station_codes": STRIP_STATION_CODES_SQL,
    "unmatched_trip_stations": UNMATCHED_TRIP_STATIONS_SQL,
    "route_graph_components": ROUTE_GRAPH_COMPONENTS_SQL,
}

# Queries over the landing and feed tables -> reference SQL.
SOURCE_SQL = {
    "list_trip_files": LIST_TRIP_FILES_SQL,
}
