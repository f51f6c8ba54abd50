"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant computes one job's result from the landed tables, registered
as views under their table names. They are written independently of the
Spark plans, straight from what each job promises, and the tests compare
the two. Money is summed in exact integer units here as well, so both sides
round the same exact values.
"""

# Trips with positive distance and fare, renamed.
CLEANED_TAXI_TRIPS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, fare_amount, tip_amount, total_amount, payment_type
FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount > 0
"""


def _half_away(units: str, count: str, from_scale: int, to_scale: int) -> str:
    d = 10 ** (from_scale - to_scale)
    return (
        f"CAST(sign({units}) * ((2 * abs({units}) + {d} * {count}) // (2 * {d} * {count})) AS DOUBLE)"
        f" / {10 ** to_scale}"
    )


def _micro(col: str) -> str:
    return f"CAST(CAST({col} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"


# Daily trip fact per pickup day, pickup zone and dropoff zone.
FACT_TAXI_DAILY_SQL = f"""
WITH c AS ({CLEANED_TAXI_TRIPS_SQL}),
g AS (
  SELECT CAST(strftime(pickup_datetime, '%Y%m%d') AS INTEGER) AS date_key,
         pickup_location_id AS pickup_zone_id, dropoff_location_id AS dropoff_zone_id,
         count(*) AS total_trips, CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
         sum({_micro('trip_distance')}) AS du, count(trip_distance) AS dn,
         sum({_micro('fare_amount')}) AS fu, count(fare_amount) AS fn,
         sum({_micro('tip_amount')}) AS tu
  FROM c GROUP BY 1, 2, 3)
SELECT date_key, pickup_zone_id, dropoff_zone_id, total_trips, total_passengers,
       {_half_away('du', '1', 6, 2)} AS total_distance,
       {_half_away('fu', '1', 6, 2)} AS total_fare,
       {_half_away('tu', '1', 6, 2)} AS total_tips,
       {_half_away('du', 'dn', 6, 2)} AS avg_trip_distance,
       {_half_away('fu', 'fn', 6, 2)} AS avg_fare
FROM g
"""

_FACT = f"fact AS ({FACT_TAXI_DAILY_SQL})"

# Trips per day.
DAILY_TRIPS_SQL = f"WITH {_FACT} SELECT date_key, CAST(sum(total_trips) AS BIGINT) AS total_trips FROM fact GROUP BY 1"

# Trips and unweighted mean fare per pickup zone.
FARE_BY_ZONE_SQL = f"""
WITH {_FACT},
z AS (SELECT pickup_zone_id, CAST(sum(total_trips) AS BIGINT) AS trips,
             sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS fu, count(avg_fare) AS fn
      FROM fact GROUP BY 1)
SELECT pickup_zone_id, trips, {_half_away('fu', 'fn', 2, 2)} AS avg_fare FROM z
"""

# The 20 busiest pickup zones.
TOP_ZONES_BY_TRIPS_SQL = f"""
WITH z AS ({FARE_BY_ZONE_SQL})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone_id) AS INTEGER) AS rank,
         pickup_zone_id, trips, avg_fare FROM z)
WHERE rank <= 20
"""

# Days with more than 10,000 trips and their unweighted mean fare.
DAILY_FARE_COMPLETE_DAYS_SQL = f"""
WITH {_FACT},
d AS (SELECT date_key, CAST(sum(total_trips) AS BIGINT) AS total_trips,
             sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS fu, count(avg_fare) AS fn
      FROM fact GROUP BY 1)
SELECT date_key, {_half_away('fu', 'fn', 2, 2)} AS avg_fare_usd, total_trips FROM d WHERE total_trips > 10000
"""

# Trips and revenue per year.
YEARLY_MOBILITY_SQL = f"""
WITH {_FACT}
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(sum(total_trips) AS BIGINT) AS total_trips,
       CAST(sum(CAST(round(total_fare * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_revenue
FROM fact GROUP BY 1
"""

# Distinct date keys of the trip fact.
DISTINCT_DATE_KEYS_SQL = f"WITH {_FACT} SELECT DISTINCT date_key FROM fact WHERE date_key IS NOT NULL"

# Date keys decoded for labels.
DATE_KEY_LABELS_SQL = f"""
WITH {_FACT}, k AS (SELECT DISTINCT date_key FROM fact)
SELECT date_key,
       CASE WHEN date_key IS NULL THEN 'N/A'
            ELSE printf('%04d-%02d-%02d', date_key // 10000, (date_key // 100) % 100, date_key % 100) END
         AS date_text,
       CAST(try_strptime(lpad(CAST(date_key AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS full_date,
       CAST(date_key // 10000 AS INTEGER) AS year
FROM k
"""

# Headline KPIs of the trip fact.
KPI_SUMMARY_SQL = f"""
WITH {_FACT},
a AS (SELECT CAST(sum(total_trips) AS BIGINT) AS total_trips,
             sum(CAST(round(total_fare * 100) AS HUGEINT)) AS ru,
             CAST(sum(total_passengers) AS BIGINT) AS total_passengers,
             sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS fu, count(avg_fare) AS fn,
             sum(CAST(round(avg_trip_distance * 100) AS HUGEINT)) AS du, count(avg_trip_distance) AS dn,
             count(DISTINCT pickup_zone_id) AS pickup_zones, count(DISTINCT dropoff_zone_id) AS dropoff_zones,
             min(date_key) AS first_date_key, max(date_key) AS last_date_key
      FROM fact)
SELECT total_trips, CAST(ru AS DOUBLE) / 100 AS total_revenue, total_passengers,
       {_half_away('fu', 'fn', 2, 2)} AS avg_fare, {_half_away('du', 'dn', 2, 2)} AS avg_distance,
       pickup_zones, dropoff_zones, first_date_key, last_date_key
FROM a
"""

# The fact row with the largest fare revenue.
TOP_REVENUE_RECORD_SQL = f"""
WITH {_FACT}
SELECT date_key, pickup_zone_id, dropoff_zone_id, total_trips, total_fare FROM fact
WHERE total_fare IS NOT NULL
ORDER BY total_fare DESC, date_key, pickup_zone_id, dropoff_zone_id LIMIT 1
"""

# Silver GDP: latest landed record per country and year.
CLEANED_GDP_SQL = """
WITH r AS (
  SELECT payload_id, landed_at,
         unnest(from_json(json_extract(body, '$[1]'),
                '[{"country":{"id":"VARCHAR"},"date":"VARCHAR","value":"DOUBLE"}]')) AS rec
  FROM gdp_payloads WHERE json_valid(body)),
f AS (SELECT rec.country.id AS country_code, TRY_CAST(rec.date AS INTEGER) AS year,
             rec.value AS gdp_usd, landed_at, payload_id FROM r)
SELECT country_code, year, gdp_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, year ORDER BY landed_at DESC, payload_id DESC) AS k FROM f)
WHERE k = 1
"""

# Silver rates: one row per date, latest landed file winning. Fields before
# the quoted title column are split on plain commas.
CLEANED_FX_RATES_SQL = """
WITH l AS (
  SELECT file_id, landed_at, string_split(replace(body, chr(13), ''), chr(10)) AS lines FROM fx_rate_files),
e AS (SELECT file_id, landed_at, lines, generate_subscripts(lines, 1) AS pos FROM l),
h AS (SELECT file_id, min(pos) AS hpos FROM e WHERE starts_with(lines[pos], 'KEY,') GROUP BY 1),
x AS (
  SELECT e.file_id, e.landed_at, string_split(e.lines[h.hpos], ',') AS hdr, string_split(e.lines[e.pos], ',') AS f
  FROM e JOIN h ON e.file_id = h.file_id
  WHERE e.pos > h.hpos AND trim(e.lines[e.pos]) <> ''),
v AS (
  SELECT file_id, landed_at, trim(f[list_position(hdr, 'TIME_PERIOD')]) AS period,
         trim(f[list_position(hdr, 'OBS_VALUE')]) AS obs FROM x),
r AS (
  SELECT TRY_CAST(period AS DATE) AS date,
         CASE WHEN isfinite(TRY_CAST(obs AS DOUBLE)) THEN TRY_CAST(obs AS DOUBLE) END AS usd_eur_rate,
         landed_at, file_id
  FROM v WHERE obs IS NOT NULL AND obs <> '')
SELECT date, usd_eur_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY date ORDER BY landed_at DESC, file_id DESC) AS k FROM r)
WHERE k = 1
"""

# Rate dimension.
DIM_FX_SQL = f"""
WITH s AS ({CLEANED_FX_RATES_SQL})
SELECT CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS fx_key, date AS fx_date,
       CAST(usd_eur_rate AS DECIMAL(10,6)) AS usd_eur_rate
FROM s WHERE usd_eur_rate IS NOT NULL
"""

# GDP dimension.
DIM_GDP_SQL = f"""
WITH s AS ({CLEANED_GDP_SQL})
SELECT CAST(row_number() OVER (ORDER BY country_code, year) AS INTEGER) AS gdp_key, year, country_code,
       CAST(gdp_usd AS DECIMAL(20,2)) AS gdp_usd
FROM s WHERE gdp_usd IS NOT NULL
"""

# Busy days' fares in dollars and euros.
FARE_USD_EUR_SQL = f"""
WITH d AS ({DAILY_FARE_COMPLETE_DAYS_SQL}), fx AS ({DIM_FX_SQL})
SELECT d.date_key, d.avg_fare_usd, d.total_trips, CAST(fx.usd_eur_rate AS DOUBLE) AS usd_eur_rate,
       CASE WHEN fx.usd_eur_rate <> 0 THEN d.avg_fare_usd / CAST(fx.usd_eur_rate AS DOUBLE) END AS avg_fare_eur
FROM d JOIN fx ON d.date_key = CAST(strftime(fx.fx_date, '%Y%m%d') AS INTEGER)
"""

# Means over the busy days with a rate.
CURRENCY_SUMMARY_SQL = f"""
WITH q AS ({FARE_USD_EUR_SQL})
SELECT count(*) AS days, avg(avg_fare_usd) AS mean_fare_usd, avg(avg_fare_eur) AS mean_fare_eur,
       avg(usd_eur_rate) AS mean_rate FROM q
"""

# The latest 20 years of US GDP in trillions.
GDP_TREND_SQL = f"""
WITH g AS ({DIM_GDP_SQL})
SELECT year, CAST(gdp_usd AS DOUBLE) / 1e12 AS gdp_trillions FROM (
  SELECT * FROM g WHERE country_code = 'US' ORDER BY year DESC LIMIT 20)
"""

_LOCATIONS = """
loc AS (
  SELECT page_id, landed_at, page, generate_subscripts(p.results, 1) - 1 AS location_index,
         unnest(p.results) AS l
  FROM (SELECT DISTINCT ON (page_id) page_id, landed_at, page,
               from_json(body, '{"results":[{"id":"BIGINT","name":"VARCHAR",
                 "coordinates":{"latitude":"DOUBLE","longitude":"DOUBLE"},
                 "sensors":[{"id":"BIGINT","parameter":{"name":"VARCHAR"}}]}]}') AS p
        FROM aq_locations))
"""

# One row per station occurrence and sensor.
STATION_SENSORS_SQL = f"""
WITH {_LOCATIONS},
s AS (SELECT page_id, landed_at, page, location_index, l,
             generate_subscripts(l.sensors, 1) - 1 AS sensor_index, unnest(l.sensors) AS s FROM loc)
SELECT page_id, CAST(location_index AS INTEGER) AS location_index, CAST(sensor_index AS INTEGER) AS sensor_index,
       l.id AS location_id, coalesce(l.name, 'Unknown') AS location_name, s.id AS sensor_id,
       coalesce(s.parameter.name, 'unknown') AS parameter,
       l.coordinates.latitude AS latitude, l.coordinates.longitude AS longitude
FROM s
"""

_HAVERSINE = (
    "2 * 6371.0 * asin(least(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * "
    "cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)), 1.0))"
)

_STATIONS = f"""
{_LOCATIONS},
st AS (SELECT l.id AS location_id, coalesce(l.name, 'Unknown') AS location_name,
              l.coordinates.latitude AS latitude, l.coordinates.longitude AS longitude,
              row_number() OVER (PARTITION BY l.id ORDER BY landed_at, page, location_index) AS k
       FROM loc)
"""

# Distinct stations within 25 km of the search centre.
STATIONS_WITHIN_RADIUS_SQL = f"""
WITH {_STATIONS},
d AS (SELECT location_id, location_name, latitude, longitude,
             {_HAVERSINE.format(lat1='40.7128', lon1='-74.0060', lat2='latitude', lon2='longitude')} AS distance_km
      FROM st WHERE k = 1 AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 25
"""

# Every station with its nearest centroid.
NEAREST_ZONE_SQL = f"""
WITH {_STATIONS},
s1 AS (SELECT * FROM st WHERE k = 1),
c AS (SELECT s1.location_id, z.zone_id, z.zone_name, z.borough, z.list_position,
             {_HAVERSINE.format(lat1='s1.latitude', lon1='s1.longitude', lat2='z.lat', lon2='z.lon')} AS d
      FROM s1 JOIN taxi_zones z ON s1.latitude IS NOT NULL AND s1.longitude IS NOT NULL),
b AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY round(d, 9), list_position) AS r FROM c)
SELECT s1.location_id, b.zone_id AS taxi_zone_id, coalesce(b.zone_name, 'Unknown') AS taxi_zone_name,
       coalesce(b.borough, 'Unknown') AS borough, b.d AS distance_km
FROM s1 LEFT JOIN (SELECT * FROM b WHERE r = 1) b ON s1.location_id = b.location_id
"""

# PM2.5, NO2 and ozone sensors from their first occurrence.
TARGET_SENSORS_SQL = f"""
WITH {_LOCATIONS},
s AS (SELECT page_id, landed_at, page, location_index, l,
             generate_subscripts(l.sensors, 1) - 1 AS sensor_index, unnest(l.sensors) AS s FROM loc),
t AS (SELECT s.id AS sensor_id, l.id AS location_id, lower(coalesce(s.parameter.name, 'unknown')) AS p,
             row_number() OVER (PARTITION BY s.id ORDER BY landed_at, page, location_index, sensor_index) AS k
      FROM s)
SELECT sensor_id, location_id, CASE WHEN p = 'pm2.5' THEN 'pm25' ELSE p END AS parameter
FROM t WHERE k = 1 AND p IN ('pm25', 'pm2.5', 'no2', 'o3')
"""

_READINGS = f"""
c AS (
  SELECT sensor_id, fetched_at, fetch_id,
         unnest(from_json(body, '{{"results":[{{"value":"VARCHAR","period":{{"datetimeFrom":{{"local":"VARCHAR"}}}}}}]}}').results) AS r
  FROM aq_sensor_days WHERE http_status = 200 AND json_valid(body)),
v AS (SELECT sensor_id, fetched_at, fetch_id, substr(r.period.datetimeFrom.local, 1, 10) AS day,
             TRY_CAST(r.value AS DECIMAL(38,12)) AS x FROM c),
w AS (SELECT *, floor(x * 100) AS f, x * 100 - floor(x * 100) AS rem FROM v
      WHERE x IS NOT NULL AND day IS NOT NULL AND day <> ''),
n AS (SELECT sensor_id, day, fetched_at, fetch_id,
             CAST(CASE WHEN rem > 0.5 THEN f + 1 WHEN rem = 0.5 AND f % 2 <> 0 THEN f + 1 ELSE f END AS DOUBLE) / 100
               AS value FROM w),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY fetched_at DESC,
                                                     fetch_id DESC) AS k FROM n) WHERE k = 1),
ts AS ({TARGET_SENSORS_SQL}),
nz AS ({NEAREST_ZONE_SQL}),
readings AS (
  SELECT best.day AS date, ts.location_id, best.sensor_id, nz.taxi_zone_id, ts.parameter, best.value
  FROM best JOIN ts ON best.sensor_id = ts.sensor_id LEFT JOIN nz ON ts.location_id = nz.location_id)
"""

# Daily readings per sensor with station, zone and pollutant. The zone comes
# from the station's first occurrence; stations with sensors take it from
# their first sensor row, which is the same occurrence.
SENSOR_DAY_READINGS_SQL = f"WITH {_READINGS} SELECT * FROM readings"

# Readings of the 90 days up to 2025-10-31.
READINGS_LOOKBACK_SQL = f"""
WITH {_READINGS}
SELECT * FROM readings
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2025-10-31' - INTERVAL 90 DAY AND DATE '2025-10-31'
"""

# Long readings as one row per day and station with the pollutant means.
PIVOT_POLLUTANTS_SQL = f"""
WITH lb AS ({READINGS_LOOKBACK_SQL}),
u AS (SELECT date, location_id, taxi_zone_id, parameter, CAST(round(value * 100) AS HUGEINT) AS cu FROM lb),
g AS (SELECT date, location_id, taxi_zone_id,
             sum(cu) FILTER (WHERE parameter = 'pm25') AS pu, count(cu) FILTER (WHERE parameter = 'pm25') AS pn,
             sum(cu) FILTER (WHERE parameter = 'no2') AS nu, count(cu) FILTER (WHERE parameter = 'no2') AS nn,
             sum(cu) FILTER (WHERE parameter = 'o3') AS ou, count(cu) FILTER (WHERE parameter = 'o3') AS on_
      FROM u GROUP BY 1, 2, 3)
SELECT date, location_id, taxi_zone_id,
       CASE WHEN pn > 0 THEN {_half_away('pu', 'pn', 2, 1)} END AS pm25,
       CASE WHEN nn > 0 THEN {_half_away('nu', 'nn', 2, 1)} END AS no2,
       CASE WHEN on_ > 0 THEN {_half_away('ou', 'on_', 2, 1)} END AS o3
FROM g
"""

# Daily air-quality fact per station.
FACT_AIR_QUALITY_DAILY_SQL = f"""
WITH p AS ({PIVOT_POLLUTANTS_SQL}),
q AS (SELECT *, CASE WHEN pm25 >= 0 THEN pm25 END AS pm FROM p)
SELECT CAST(strftime(CAST(date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, location_id, taxi_zone_id,
       CAST(pm AS DECIMAL(5,1)) AS pm25, CAST(no2 AS DECIMAL(5,1)) AS no2, CAST(o3 AS DECIMAL(5,1)) AS o3,
       CAST(CASE WHEN pm IS NULL THEN NULL
                 WHEN pm <= 12 THEN floor(pm / 12 * 50)
                 WHEN pm <= 35.4 THEN floor(50 + (pm - 12) / 23.4 * 50)
                 ELSE 100 END AS INTEGER) AS aqi
FROM q
"""

_AIR = f"air AS ({FACT_AIR_QUALITY_DAILY_SQL})"

# Mean PM2.5 per day with the day of week (Sunday = 1).
DAILY_PM25_SQL = f"""
WITH {_AIR}
SELECT date_key, avg(CAST(pm25 AS DOUBLE)) AS avg_pm25,
       CAST(dayofweek(CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) + 1 AS INTEGER) AS day_of_week
FROM air WHERE pm25 IS NOT NULL GROUP BY 1
"""

# Mean PM2.5 per taxi zone.
ZONE_PM25_SQL = f"WITH {_AIR} SELECT taxi_zone_id, avg(CAST(pm25 AS DOUBLE)) AS avg_pm25 FROM air WHERE pm25 IS NOT NULL GROUP BY 1"

# Rows of the air-quality fact, with PM2.5 and with a zone.
FACT_COMPLETENESS_SQL = f"""
WITH {_AIR} SELECT count(*) AS total_rows, count(pm25) AS rows_with_pm25, count(taxi_zone_id) AS rows_with_zone FROM air
"""

# Mean PM2.5 and AQI over station-days with PM2.5.
AIR_QUALITY_MEANS_SQL = f"""
WITH {_AIR} SELECT avg(CAST(pm25 AS DOUBLE)) AS avg_pm25, avg(CAST(aqi AS DOUBLE)) AS avg_aqi FROM air WHERE pm25 IS NOT NULL
"""

# First and last date key and distinct days of both facts.
PERIOD_PROFILE_SQL = f"""
WITH {_FACT}, {_AIR}
SELECT 'FactTaxiDaily' AS fact, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       count(DISTINCT date_key) AS distinct_days FROM fact
UNION ALL
SELECT 'FactAirQualityDaily', min(date_key), max(date_key), count(DISTINCT date_key) FROM air
"""

# Days in both facts.
PERIOD_OVERLAP_SQL = f"WITH {_FACT}, {_AIR} SELECT date_key FROM fact INTERSECT SELECT date_key FROM air"

# Daily trips and PM2.5 on one axis.
DAILY_TRIPS_VS_PM25_SQL = f"""
WITH t AS ({DAILY_TRIPS_SQL}), p AS ({DAILY_PM25_SQL})
SELECT coalesce(t.date_key, p.date_key) AS date_key, t.total_trips, p.avg_pm25
FROM t FULL OUTER JOIN p ON t.date_key = p.date_key
"""

_WEATHER = """
b AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, location, fetched_at,
         from_json(body, '{"utc_offset_seconds":"BIGINT","hourly":{"time":["VARCHAR"],"temperature_2m":["VARCHAR"],
           "relative_humidity_2m":["VARCHAR"],"precipitation":["VARCHAR"],"wind_speed_10m":["VARCHAR"],
           "pressure_msl":["VARCHAR"],"cloud_cover":["VARCHAR"]}}') AS j
  FROM weather_fetches WHERE json_valid(body)),
e AS (SELECT fetch_id, location, fetched_at, j, generate_subscripts(j.hourly.time, 1) AS i FROM b
      WHERE j.hourly.time IS NOT NULL),
r AS (SELECT fetch_id, location, fetched_at, j.utc_offset_seconds AS off, j.hourly.time[i] AS t, i,
             j.hourly.temperature_2m AS a1, j.hourly.relative_humidity_2m AS a2, j.hourly.precipitation AS a3,
             j.hourly.wind_speed_10m AS a4, j.hourly.pressure_msl AS a5, j.hourly.cloud_cover AS a6
      FROM e),
ok AS (SELECT * FROM r
       WHERE regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}')
         AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL
         AND (a1 IS NULL OR (i <= len(a1) AND (a1[i] IS NULL OR TRY_CAST(a1[i] AS DOUBLE) IS NOT NULL)))
         AND (a2 IS NULL OR (i <= len(a2) AND (a2[i] IS NULL OR TRY_CAST(a2[i] AS DOUBLE) IS NOT NULL)))
         AND (a3 IS NULL OR (i <= len(a3) AND (a3[i] IS NULL OR TRY_CAST(a3[i] AS DOUBLE) IS NOT NULL)))
         AND (a4 IS NULL OR (i <= len(a4) AND (a4[i] IS NULL OR TRY_CAST(a4[i] AS DOUBLE) IS NOT NULL)))
         AND (a5 IS NULL OR (i <= len(a5) AND (a5[i] IS NULL OR TRY_CAST(a5[i] AS DOUBLE) IS NOT NULL)))
         AND (a6 IS NULL OR (i <= len(a6) AND (a6[i] IS NULL OR TRY_CAST(a6[i] AS DOUBLE) IS NOT NULL)))),
sparse AS (
  SELECT fetch_id, location, fetched_at,
         strptime(t, '%Y-%m-%dT%H:%M') - to_seconds(coalesce(off, 0)) AS ts,
         TRY_CAST(a1[i] AS DOUBLE) AS temperature_c, TRY_CAST(a2[i] AS DOUBLE) AS humidity_pct,
         TRY_CAST(a3[i] AS DOUBLE) AS precipitation_mm, TRY_CAST(a4[i] AS DOUBLE) AS wind_speed_kmh,
         TRY_CAST(a5[i] AS DOUBLE) AS pressure_hpa, TRY_CAST(a6[i] AS DOUBLE) AS cloud_cover_pct
  FROM ok)
"""

# Hourly weather rows, six fields, missing values left out.
WEATHER_PARSE_SPARSE_SQL = f"""
WITH {_WEATHER}
SELECT fetch_id, location, ts, temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, pressure_hpa,
       cloud_cover_pct FROM sparse
"""

# The upserted hourly series: newest non-null value per field.
WEATHER_UPSERT_SQL = f"""
WITH {_WEATHER}
SELECT location, ts,
       max_by(temperature_c, (fetched_at, fetch_id)) FILTER (WHERE temperature_c IS NOT NULL) AS temperature_c,
       max_by(humidity_pct, (fetched_at, fetch_id)) FILTER (WHERE humidity_pct IS NOT NULL) AS humidity_pct,
       max_by(precipitation_mm, (fetched_at, fetch_id)) FILTER (WHERE precipitation_mm IS NOT NULL) AS precipitation_mm,
       max_by(wind_speed_kmh, (fetched_at, fetch_id)) FILTER (WHERE wind_speed_kmh IS NOT NULL) AS wind_speed_kmh,
       max_by(pressure_hpa, (fetched_at, fetch_id)) FILTER (WHERE pressure_hpa IS NOT NULL) AS pressure_hpa,
       max_by(cloud_cover_pct, (fetched_at, fetch_id)) FILTER (WHERE cloud_cover_pct IS NOT NULL) AS cloud_cover_pct
FROM sparse GROUP BY 1, 2
"""

# Hourly means per site.
WEATHER_HOURLY_MEAN_SQL = f"""
WITH s AS ({WEATHER_UPSERT_SQL})
SELECT location, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       avg(temperature_c) AS temperature_c, avg(humidity_pct) AS humidity_pct, avg(wind_speed_kmh) AS wind_speed_kmh
FROM s GROUP BY 1, 2, 3
"""

# Records and kept rows per distinct fetch.
WEATHER_INGEST_RUN_STATS_SQL = f"""
WITH {_WEATHER},
f AS (SELECT DISTINCT ON (fetch_id) fetch_id, location,
             CASE WHEN json_valid(body) THEN
               coalesce(len(from_json(body, '{{"hourly":{{"time":["VARCHAR"]}}}}').hourly.time), 0) ELSE 0 END AS n
      FROM weather_fetches),
k AS (SELECT fetch_id, count(*) AS kept FROM sparse GROUP BY 1)
SELECT f.fetch_id, f.location, CAST(f.n AS INTEGER) AS records_fetched,
       CAST(coalesce(k.kept, 0) AS INTEGER) AS points_written,
       CASE WHEN coalesce(k.kept, 0) > 0 THEN 'success' ELSE 'failed' END AS status
FROM f LEFT JOIN k ON f.fetch_id = k.fetch_id
"""

# The calendar dimension's keys for 2025-2026.
CALENDAR_KEYS_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
"""

# Fact date keys missing from the calendar.
ORPHAN_KEYS_SQL = f"""
WITH {_FACT}, {_AIR}, cal AS ({CALENDAR_KEYS_SQL})
SELECT 'FactTaxiDaily' AS fact, date_key FROM (SELECT date_key FROM fact EXCEPT SELECT date_key FROM cal)
UNION ALL
SELECT 'FactAirQualityDaily', date_key FROM (SELECT date_key FROM air EXCEPT SELECT date_key FROM cal)
"""

# Trips and PM2.5 on weekdays against weekends.
WEEKDAY_WEEKEND_SQL = f"""
WITH {_FACT}, {_AIR}, cal AS ({CALENDAR_KEYS_SQL}),
t AS (SELECT cal.is_weekend, count(DISTINCT fact.date_key) AS trip_days, CAST(sum(total_trips) AS BIGINT) AS total_trips
      FROM fact JOIN cal ON fact.date_key = cal.date_key GROUP BY 1),
a AS (SELECT cal.is_weekend, avg(CAST(pm25 AS DOUBLE)) AS avg_pm25
      FROM air JOIN cal ON air.date_key = cal.date_key WHERE pm25 IS NOT NULL GROUP BY 1)
SELECT coalesce(t.is_weekend, a.is_weekend) AS is_weekend, coalesce(t.trip_days, 0) AS trip_days, t.total_trips,
       CASE WHEN coalesce(t.trip_days, 0) > 0 THEN CAST(t.total_trips AS DOUBLE) / t.trip_days END AS avg_daily_trips,
       a.avg_pm25
FROM t FULL OUTER JOIN a ON t.is_weekend = a.is_weekend
"""

# Busiest zones joined to their PM2.5, each as a percentage of its maximum.
ZONE_DEMAND_VS_POLLUTION_SQL = f"""
WITH top AS ({TOP_ZONES_BY_TRIPS_SQL}), pm AS ({ZONE_PM25_SQL}),
j AS (SELECT top.pickup_zone_id, top.trips, top.avg_fare, pm.avg_pm25
      FROM top JOIN pm ON top.pickup_zone_id = pm.taxi_zone_id)
SELECT pickup_zone_id, trips, avg_fare, avg_pm25,
       CASE WHEN max(trips) OVER () <> 0 THEN 100.0 * trips / max(trips) OVER () END AS trips_pct,
       CASE WHEN max(avg_pm25) OVER () <> 0 THEN 100.0 * avg_pm25 / max(avg_pm25) OVER () END AS pm25_pct
FROM j
"""

# Summary of the daily trip series and the daily PM2.5 series.
SERIES_SUMMARY_SQL = f"""
WITH t AS ({DAILY_TRIPS_SQL}), p AS ({DAILY_PM25_SQL}),
s AS (SELECT 'trips' AS series, min(date_key) AS first_date_key, max(date_key) AS last_date_key, count(*) AS days,
             avg(CAST(total_trips AS DOUBLE)) AS mean_value, max(CAST(total_trips AS DOUBLE)) AS max_value FROM t
      UNION ALL
      SELECT 'pm25', min(date_key), max(date_key), count(*), avg(avg_pm25), max(avg_pm25) FROM p)
SELECT *, CASE WHEN max_value > 0 THEN mean_value * 100 / max_value ELSE 0.0 END AS mean_pct_of_max FROM s
"""

# Headline trips and revenue in millions with the air-quality means.
KEY_METRICS_SQL = f"""
WITH y AS ({YEARLY_MOBILITY_SQL}), q AS ({AIR_QUALITY_MEANS_SQL})
SELECT CAST(sum(y.total_trips) AS DOUBLE) / 1e6 AS trips_millions,
       CAST(sum(CAST(round(y.total_revenue * 100) AS HUGEINT)) AS DOUBLE) / 1e8 AS revenue_millions,
       any_value(q.avg_pm25) AS avg_pm25, any_value(q.avg_aqi) AS avg_aqi
FROM y, q
"""

# The five fact rows with the largest revenue, formatted.
TOP_REVENUE_RECORDS_SQL = f"""
WITH {_FACT},
r AS (SELECT *, row_number() OVER (ORDER BY total_fare DESC, date_key, pickup_zone_id, dropoff_zone_id) AS rk
      FROM fact WHERE total_fare IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS rank, date_key, pickup_zone_id, total_trips,
       '$' || format('{{:,.2f}}', total_fare) AS revenue, '$' || format('{{:,.2f}}', avg_fare) AS avg_fare
FROM r WHERE rk <= 5
"""

# The station dimension.
DIM_ZONE_SQL = f"""
WITH {_LOCATIONS},
s AS (SELECT landed_at, page, location_index, l, generate_subscripts(l.sensors, 1) - 1 AS sensor_index FROM loc),
f AS (SELECT l.id AS location_id, coalesce(l.name, 'Unknown') AS location_name,
             l.coordinates.latitude AS latitude, l.coordinates.longitude AS longitude,
             row_number() OVER (PARTITION BY l.id ORDER BY landed_at, page, location_index, sensor_index) AS k
      FROM s),
s1 AS (SELECT * FROM f WHERE k = 1),
c AS (SELECT s1.location_id, z.zone_id, z.zone_name, z.borough, z.list_position,
             {_HAVERSINE.format(lat1='s1.latitude', lon1='s1.longitude', lat2='z.lat', lon2='z.lon')} AS d
      FROM s1 JOIN taxi_zones z ON s1.latitude IS NOT NULL AND s1.longitude IS NOT NULL),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY round(d, 9), list_position) AS r
                     FROM c) WHERE r = 1)
SELECT s1.location_id AS zone_key, s1.location_id AS zone_id, s1.location_name AS zone_name,
       coalesce(b.borough, 'Unknown') AS borough, b.zone_id AS taxi_zone_id,
       coalesce(b.zone_name, 'Unknown') AS taxi_zone_name, s1.latitude, s1.longitude
FROM s1 LEFT JOIN b ON s1.location_id = b.location_id
"""

_SERIES = f"series AS ({WEATHER_UPSERT_SQL})"

# One site's temperatures over the seven days before 2025-11-01.
WEATHER_RANGE_SQL = f"""
WITH {_SERIES}
SELECT location, ts, temperature_c AS value FROM series
WHERE location = 'grid-central' AND ts >= TIMESTAMP '2025-10-25 00:00:00' AND ts < TIMESTAMP '2025-11-01 00:00:00'
  AND temperature_c IS NOT NULL
"""

# Legend statistics of the hourly series.
WEATHER_SERIES_STATS_SQL = f"""
WITH h AS ({WEATHER_HOURLY_MEAN_SQL}),
l AS (SELECT location, 'temperature_c' AS field, temperature_c AS v FROM h
      UNION ALL SELECT location, 'humidity_pct', humidity_pct FROM h
      UNION ALL SELECT location, 'wind_speed_kmh', wind_speed_kmh FROM h)
SELECT location, field, avg(v) AS mean_value, max(v) AS max_value,
       CASE WHEN field <> 'wind_speed_kmh' THEN min(v) END AS min_value
FROM l WHERE v IS NOT NULL GROUP BY 1, 2
"""

# Latest temperature and humidity in the hour before 2025-11-01.
WEATHER_LATEST_READING_SQL = f"""
WITH {_SERIES},
r AS (SELECT * FROM series WHERE ts >= TIMESTAMP '2025-10-31 23:00:00' AND ts < TIMESTAMP '2025-11-01 00:00:00'),
l AS (SELECT location, 'temperature_c' AS field, ts, temperature_c AS value FROM r WHERE temperature_c IS NOT NULL
      UNION ALL SELECT location, 'humidity_pct', ts, humidity_pct FROM r WHERE humidity_pct IS NOT NULL)
SELECT location, field, max(ts) AS ts, max_by(value, ts) AS value FROM l GROUP BY 1, 2
"""

_BAND = """CASE WHEN field = 'temperature_c' THEN
         CASE WHEN value >= 30 THEN 'red' WHEN value >= 20 THEN 'orange' WHEN value >= 10 THEN 'yellow'
              WHEN value >= 0 THEN 'green' ELSE 'blue' END
       ELSE CASE WHEN value >= 80 THEN 'blue' WHEN value >= 50 THEN 'green' WHEN value >= 30 THEN 'orange'
              ELSE 'red' END END"""

# The latest readings colour-banded.
WEATHER_THRESHOLD_BANDS_SQL = f"""
WITH l AS ({WEATHER_LATEST_READING_SQL})
SELECT location, field, value, {_BAND} AS band FROM l
"""

# All dashboard panels per site.
WEATHER_DASHBOARD_SQL = f"""
WITH h AS ({WEATHER_HOURLY_MEAN_SQL}),
r AS (SELECT * FROM h WHERE window_start >= TIMESTAMP '2025-10-25 00:00:00'
                        AND window_start < TIMESTAMP '2025-11-01 00:00:00'),
s AS (SELECT location, avg(temperature_c) AS temp_mean, max(temperature_c) AS temp_max, min(temperature_c) AS temp_min,
             avg(humidity_pct) AS humidity_mean, max(humidity_pct) AS humidity_max, min(humidity_pct) AS humidity_min,
             avg(wind_speed_kmh) AS wind_mean, max(wind_speed_kmh) AS wind_max
      FROM r GROUP BY 1),
b AS ({WEATHER_THRESHOLD_BANDS_SQL}),
p AS (SELECT location,
             max(value) FILTER (WHERE field = 'temperature_c') AS latest_temperature,
             max(band) FILTER (WHERE field = 'temperature_c') AS temperature_band,
             max(value) FILTER (WHERE field = 'humidity_pct') AS latest_humidity,
             max(band) FILTER (WHERE field = 'humidity_pct') AS humidity_band
      FROM b GROUP BY 1)
SELECT s.*, p.latest_temperature, p.temperature_band, p.latest_humidity, p.humidity_band
FROM s LEFT JOIN p ON s.location = p.location
"""

# Tagged points, one per present field.
WEATHER_POINTS_SQL = f"""
WITH {_WEATHER},
l AS (SELECT location, fetch_id, date_trunc('second', ts) AS ts, 'temperature_c' AS field, temperature_c AS value FROM sparse
      UNION ALL SELECT location, fetch_id, date_trunc('second', ts), 'humidity_pct', humidity_pct FROM sparse
      UNION ALL SELECT location, fetch_id, date_trunc('second', ts), 'precipitation_mm', precipitation_mm FROM sparse
      UNION ALL SELECT location, fetch_id, date_trunc('second', ts), 'wind_speed_kmh', wind_speed_kmh FROM sparse
      UNION ALL SELECT location, fetch_id, date_trunc('second', ts), 'pressure_hpa', pressure_hpa FROM sparse
      UNION ALL SELECT location, fetch_id, date_trunc('second', ts), 'cloud_cover_pct', cloud_cover_pct FROM sparse)
SELECT 'nyc_weather' AS measurement, 'New York' AS city, 'open-meteo' AS source, location, fetch_id, ts, field, value
FROM l WHERE value IS NOT NULL
"""

# The calendar dimension's checked columns for 2025-2026.
CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
"""

_GOLD = (f"cal AS ({CALENDAR_SQL}), fx AS ({DIM_FX_SQL}), gdp AS ({DIM_GDP_SQL}), zone AS ({DIM_ZONE_SQL}), "
         f"{_FACT}, {_AIR}")

# Row counts of the Gold tables against their bands.
CHECK_ROW_COUNTS_SQL = f"""
WITH {_GOLD},
c AS (SELECT 'DimDate' AS table_name, count(*) AS row_count, 365 AS min_rows, 1000 AS max_rows FROM cal
      UNION ALL SELECT 'DimFX', count(*), 1000, 10000 FROM fx
      UNION ALL SELECT 'DimGDP', count(*), 50, 100 FROM gdp
      UNION ALL SELECT 'DimZone', count(*), 10, 200 FROM zone
      UNION ALL SELECT 'FactTaxiDaily', count(*), 100000, 500000 FROM fact
      UNION ALL SELECT 'FactAirQualityDaily', count(*), 100, 5000 FROM air)
SELECT table_name, row_count, CAST(min_rows AS BIGINT) AS min_rows, CAST(max_rows AS BIGINT) AS max_rows,
       row_count BETWEEN min_rows AND max_rows AS passed, true AS gating FROM c
"""


def _null_counts(table: str, alias: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count "
        f"FROM {alias}" for c in columns)


# Nulls in the critical columns.
CHECK_CRITICAL_NULLS_SQL = f"""
WITH {_GOLD},
n AS ({_null_counts('FactTaxiDaily', 'fact', ('date_key', 'pickup_zone_id', 'total_trips', 'total_fare'))}
      UNION ALL {_null_counts('FactAirQualityDaily', 'air', ('date_key', 'location_id'))}
      UNION ALL {_null_counts('DimDate', 'cal', ('date_key', 'full_date', 'year', 'month'))}
      UNION ALL {_null_counts('DimFX', 'fx', ('fx_key', 'fx_date', 'usd_eur_rate'))}
      UNION ALL {_null_counts('DimGDP', 'gdp', ('gdp_key', 'year', 'gdp_usd'))}
      UNION ALL {_null_counts('DimZone', 'zone', ('zone_key', 'zone_id'))})
SELECT table_name, column_name, null_count, null_count = 0 AS passed, true AS gating FROM n
"""

# Minimum, maximum and mean of four columns against their bounds.
CHECK_VALUE_RANGES_SQL = f"""
WITH {_GOLD},
r AS (SELECT 'FactTaxiDaily' AS table_name, 'avg_fare' AS column_name, min(avg_fare) AS min_value,
             max(avg_fare) AS max_value, avg(avg_fare) AS mean_value, 0.0 AS lower, 1000.0 AS upper, true AS gating,
             false AS exclusive FROM fact
      UNION ALL SELECT 'FactTaxiDaily', 'total_trips', min(total_trips), max(total_trips), avg(total_trips), 0.0,
             NULL, false, true FROM fact
      UNION ALL SELECT 'DimFX', 'usd_eur_rate', min(CAST(usd_eur_rate AS DOUBLE)), max(CAST(usd_eur_rate AS DOUBLE)),
             avg(CAST(usd_eur_rate AS DOUBLE)), 0.5, 2.0, true, false FROM fx
      UNION ALL SELECT 'FactAirQualityDaily', 'pm25', min(CAST(pm25 AS DOUBLE)), max(CAST(pm25 AS DOUBLE)),
             avg(CAST(pm25 AS DOUBLE)), 0.0, 500.0, false, false FROM air)
SELECT table_name, column_name, CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value,
       CAST(mean_value AS DOUBLE) AS mean_value, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper,
       coalesce(min_value IS NOT NULL AND (CASE WHEN exclusive THEN min_value > lower ELSE min_value >= lower END)
                AND (upper IS NULL OR max_value <= upper), false) AS passed,
       gating
FROM r
"""

# Shared zones between the trip fact's pickups and the air-quality fact.
CHECK_KEY_OVERLAP_SQL = f"""
WITH {_FACT}, {_AIR},
p AS (SELECT DISTINCT pickup_zone_id AS z FROM fact WHERE pickup_zone_id IS NOT NULL),
a AS (SELECT DISTINCT taxi_zone_id AS z FROM air WHERE taxi_zone_id IS NOT NULL),
s AS (SELECT (SELECT count(*) FROM p) AS pickup_zones, (SELECT count(*) FROM a) AS aq_zones,
             (SELECT count(*) FROM p JOIN a ON p.z = a.z) AS shared_zones)
SELECT pickup_zones, aq_zones, shared_zones, shared_zones > 0 AS passed, true AS gating FROM s
"""

# Orphan date keys per fact.
CHECK_REFERENTIAL_INTEGRITY_SQL = f"""
WITH o AS ({ORPHAN_KEYS_SQL}),
f AS (SELECT 'FactTaxiDaily' AS fact, true AS gating UNION ALL SELECT 'FactAirQualityDaily', false)
SELECT f.fact, count(o.fact) AS orphan_keys, count(o.fact) = 0 AS passed, any_value(f.gating) AS gating
FROM f LEFT JOIN o ON f.fact = o.fact GROUP BY f.fact
"""

# The calendar's key range against the trip fact's.
CHECK_PERIOD_COVERAGE_SQL = f"""
WITH cal AS ({CALENDAR_SQL}), {_FACT},
r AS (SELECT (SELECT min(date_key) FROM cal) AS calendar_min, (SELECT max(date_key) FROM cal) AS calendar_max,
             (SELECT min(date_key) FROM fact) AS fact_min, (SELECT max(date_key) FROM fact) AS fact_max)
SELECT *, coalesce(calendar_min <= fact_min AND fact_max <= calendar_max, false) AS passed, false AS gating FROM r
"""

# Share of low-PM2.5 station-days with a low AQI.
CHECK_AQI_CONSISTENCY_SQL = f"""
WITH {_AIR},
c AS (SELECT count(*) FILTER (WHERE pm25 <= 12) AS eligible,
             count(*) FILTER (WHERE pm25 <= 12 AND aqi <= 50) AS consistent FROM air)
SELECT eligible, consistent, CASE WHEN eligible > 0 THEN CAST(consistent AS DOUBLE) / eligible END AS ratio,
       eligible = 0 AS skipped,
       eligible = 0 OR coalesce(CAST(consistent AS DOUBLE) / nullif(eligible, 0) >= 0.9, false) AS passed,
       false AS gating
FROM c
"""

# Five headline aggregates against plausible ranges.
CHECK_PLAUSIBILITY_SQL = f"""
WITH {_GOLD},
o AS (SELECT 'mean_fare' AS "check", (SELECT avg(avg_fare) FROM fact) AS observed, 15.0 AS lower, 50.0 AS upper,
             false AS warn_only
      UNION ALL SELECT 'mean_rate_2025_10', (SELECT avg(CAST(usd_eur_rate AS DOUBLE)) FROM fx
             WHERE year(fx_date) = 2025 AND month(fx_date) = 10), 1.0, 1.25, true
      UNION ALL SELECT 'mean_pm25', (SELECT avg(CAST(pm25 AS DOUBLE)) FROM air), 2.0, 25.0, false
      UNION ALL SELECT 'total_trips', (SELECT CAST(sum(total_trips) AS DOUBLE) FROM fact), 2000000.0, 6000000.0, false
      UNION ALL SELECT 'gdp_2023', (SELECT max(CAST(gdp_usd AS DOUBLE)) FROM gdp
             WHERE country_code = 'US' AND year = 2023), 25e12, 32e12, true)
SELECT "check", CAST(observed AS DOUBLE) AS observed, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper,
       CASE WHEN observed IS NULL THEN warn_only ELSE observed BETWEEN lower AND upper END AS passed, true AS gating
FROM o
"""

# The whole audit's verdict.
GOLD_AUDIT_SQL = f"""
WITH r AS (
  SELECT passed, gating FROM ({CHECK_ROW_COUNTS_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_CRITICAL_NULLS_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_VALUE_RANGES_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_KEY_OVERLAP_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_REFERENTIAL_INTEGRITY_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_PERIOD_COVERAGE_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_AQI_CONSISTENCY_SQL})
  UNION ALL SELECT passed, gating FROM ({CHECK_PLAUSIBILITY_SQL}))
SELECT count(*) AS checks, count(*) FILTER (WHERE passed) AS passed_checks,
       count(*) FILTER (WHERE NOT passed) AS failed_checks,
       count(*) FILTER (WHERE NOT passed AND gating) AS failed_gating,
       count(*) FILTER (WHERE NOT passed AND gating) = 0 AS verdict
FROM r
"""


def _rule_sql(suite: str, ordinal: int, kind: str, column: str, lo=None, hi=None, nulls: str = "fail") -> str:
    """One expectation's result row over the trip fact, as SQL."""
    n = "count(*)"
    missing = f"({column} IS NULL OR isnan(CAST({column} AS DOUBLE)))"
    if kind == "exists":
        return (f"SELECT '{suite}' AS suite, {ordinal} AS ordinal, 'exists' AS rule, '{column}' AS column_name, "
                f"true AS passed, {n} AS element_count, CAST(0 AS BIGINT) AS unexpected_count, 0.0 AS unexpected_pct, "
                f"CAST(NULL AS DOUBLE) AS observed_min, CAST(NULL AS DOUBLE) AS observed_max FROM fact")
    if kind == "not_null":
        bad = missing
    elif kind == "between":
        inside = " AND ".join([f"{column} >= {lo}"] * (lo is not None) + [f"{column} <= {hi}"] * (hi is not None))
        bad = f"(CASE WHEN {missing} THEN {'true' if nulls == 'fail' else 'false'} ELSE NOT ({inside}) END)"
    elif kind == "positive":
        bad = f"(CASE WHEN {missing} THEN true ELSE NOT ({column} > 0) END)"
    else:
        bad = f"(CASE WHEN {missing} THEN false ELSE {column} <= {lo} END)"
    cnt = f"count(*) FILTER (WHERE {bad})"
    mm = (f"CAST(min({column}) FILTER (WHERE NOT {missing}) AS DOUBLE), "
          f"CAST(max({column}) FILTER (WHERE NOT {missing}) AS DOUBLE)") if kind == "between" else \
        "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
    passed = f"CASE WHEN {n} = 0 THEN true ELSE {cnt} = 0 END" if kind == "not_null" else f"{cnt} = 0"
    return (f"SELECT '{suite}', {ordinal}, '{kind}', '{column}', {passed}, {n}, {cnt}, "
            f"CASE WHEN {n} = 0 THEN 0.0 ELSE 100.0 * {cnt} / {n} END, {mm} FROM fact")


def _suite_rules(suite: str) -> list[tuple]:
    six = ["date_key", "pickup_zone_id", "dropoff_zone_id", "total_trips", "total_fare", "avg_fare"]
    nulls = "ignore" if suite == "validator" else "fail"
    common = [("not_null", "date_key"), ("not_null", "pickup_zone_id"), ("not_null", "total_trips"),
              ("between", "total_trips", 1, 1000000, nulls), ("between", "avg_fare", 1, 500, nulls),
              ("between", "pickup_zone_id", 1, 265, nulls)]
    if suite == "service":
        return [("exists", c) for c in six] + common + [("positive", "total_fare")]
    if suite == "validator":
        return [("exists", c) for c in six] + common + [("between", "date_key", 20250101, 20261231, "ignore"),
                                                         ("greater_than", "total_distance", 0)]
    return [("exists", c) for c in ("date_key", "pickup_zone_id", "total_trips", "total_fare")] + common + [
        ("positive", "total_distance"), ("positive", "total_fare")]


def _suite_sql(suite: str) -> str:
    return " UNION ALL ".join(_rule_sql(suite, i, *r) for i, r in enumerate(_suite_rules(suite), start=1))


# The three preset suites on the trip fact.
TAXI_QUALITY_SUITES_SQL = f"""
WITH {_FACT}
SELECT suite, CAST(ordinal AS INTEGER) AS ordinal, rule, column_name, passed, CAST(element_count AS BIGINT) AS element_count,
       CAST(unexpected_count AS BIGINT) AS unexpected_count, CAST(unexpected_pct AS DOUBLE) AS unexpected_pct,
       observed_min, observed_max
FROM ({_suite_sql('service')} UNION ALL {_suite_sql('validator')} UNION ALL {_suite_sql('bot')})
"""

# The 'service' suite alone.
RUN_EXPECTATION_SUITE_SQL = f"""
SELECT ordinal, rule, column_name, passed, element_count, unexpected_count, unexpected_pct, observed_min, observed_max
FROM ({TAXI_QUALITY_SUITES_SQL}) WHERE suite = 'service'
"""

# Per-suite totals.
SUITE_SUMMARY_SQL = f"""
WITH r AS ({TAXI_QUALITY_SUITES_SQL})
SELECT suite, max(element_count) AS rows_checked, count(*) AS evaluated, count(*) FILTER (WHERE passed) AS passed_rules,
       count(*) FILTER (WHERE NOT passed) AS failed_rules,
       100.0 * count(*) FILTER (WHERE passed) / count(*) AS success_pct,
       count(*) FILTER (WHERE NOT passed) = 0 AS success
FROM r GROUP BY 1
"""

# Failed rules in suite order.
FAILED_CHECKS_SQL = f"""
SELECT suite, ordinal, rule, column_name, unexpected_count FROM ({TAXI_QUALITY_SUITES_SQL}) WHERE NOT passed
"""

# The full calendar dimension for 2025-2026 (Sunday = 1, ISO weeks).
DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS week, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS d)
"""

# Rows written by the Silver refresh.
BRONZE_TO_SILVER_REFRESH_SQL = f"""
SELECT 'cleaned_taxi_trips' AS table_name, count(*) AS rows_written FROM ({CLEANED_TAXI_TRIPS_SQL})
UNION ALL SELECT 'cleaned_gdp', count(*) FROM ({CLEANED_GDP_SQL})
UNION ALL SELECT 'cleaned_fx_rates', count(*) FROM ({CLEANED_FX_RATES_SQL})
"""

# Rows written by the Gold refresh.
SILVER_TO_GOLD_REFRESH_SQL = f"""
SELECT 'DimDate' AS table_name, count(*) AS rows_written FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'DimFX', count(*) FROM ({DIM_FX_SQL})
UNION ALL SELECT 'DimGDP', count(*) FROM ({DIM_GDP_SQL})
UNION ALL SELECT 'FactTaxiDaily', count(*) FROM ({FACT_TAXI_DAILY_SQL})
"""

# Rows written by the air-quality refresh; nothing when no station has a sensor.
AIR_QUALITY_TO_GOLD_REFRESH_SQL = f"""
WITH z AS ({DIM_ZONE_SQL}), a AS ({FACT_AIR_QUALITY_DAILY_SQL})
SELECT 'DimZone' AS table_name, (SELECT count(*) FROM z) AS rows_written WHERE (SELECT count(*) FROM z) > 0
UNION ALL SELECT 'FactAirQualityDaily', (SELECT count(*) FROM a) WHERE (SELECT count(*) FROM z) > 0
"""

# Rows written to every layer table.
MEDALLION_REFRESH_SQL = f"""
SELECT 'silver' AS layer, table_name, rows_written FROM ({BRONZE_TO_SILVER_REFRESH_SQL})
UNION ALL SELECT 'gold', table_name, rows_written FROM ({SILVER_TO_GOLD_REFRESH_SQL})
UNION ALL SELECT 'gold', table_name, rows_written FROM ({AIR_QUALITY_TO_GOLD_REFRESH_SQL})
"""

# Gold metrics as (metric, value) rows.
GOLD_SUMMARY_SQL = f"""
WITH cal AS ({DIM_DATE_SQL}), fx AS ({DIM_FX_SQL}), gdp AS ({DIM_GDP_SQL}), zone AS ({DIM_ZONE_SQL}), {_FACT}, {_AIR}
SELECT 'rows_DimDate' AS metric, CAST(count(*) AS DOUBLE) AS value FROM cal
UNION ALL SELECT 'rows_DimFX', count(*) FROM fx
UNION ALL SELECT 'avg_usd_eur_rate', avg(CAST(usd_eur_rate AS DOUBLE)) FROM fx
UNION ALL SELECT 'rows_DimGDP', count(*) FROM gdp
UNION ALL SELECT 'rows_DimZone', count(*) FROM zone
UNION ALL SELECT 'rows_FactTaxiDaily', count(*) FROM fact
UNION ALL SELECT 'total_trips', sum(total_trips) FROM fact
UNION ALL SELECT 'total_revenue', CAST(sum(CAST(round(total_fare * 100) AS HUGEINT)) AS DOUBLE) / 100 FROM fact
UNION ALL SELECT 'rows_FactAirQualityDaily', count(*) FROM air
UNION ALL SELECT 'avg_pm25', avg(CAST(pm25 AS DOUBLE)) FROM air WHERE pm25 IS NOT NULL
UNION ALL SELECT 'avg_aqi', avg(CAST(aqi AS DOUBLE)) FROM air WHERE pm25 IS NOT NULL
"""

# Hourly weather rows, four fields, missing positions as 0.0.
WEATHER_PARSE_PADDED_SQL = """
WITH b AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, location,
         from_json(body, '{"utc_offset_seconds":"BIGINT","hourly":{"time":["VARCHAR"],"temperature_2m":["VARCHAR"],
           "relative_humidity_2m":["VARCHAR"],"precipitation":["VARCHAR"],"wind_speed_10m":["VARCHAR"]}}') AS j
  FROM weather_fetches WHERE json_valid(body)),
e AS (SELECT fetch_id, location, j, generate_subscripts(j.hourly.time, 1) AS i FROM b WHERE j.hourly.time IS NOT NULL),
r AS (SELECT fetch_id, location, j.utc_offset_seconds AS off, j.hourly.time[i] AS t, i,
             j.hourly.temperature_2m AS a1, j.hourly.relative_humidity_2m AS a2, j.hourly.precipitation AS a3,
             j.hourly.wind_speed_10m AS a4 FROM e),
ok AS (SELECT * FROM r
       WHERE regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}') AND try_strptime(t, '%Y-%m-%dT%H:%M') IS NOT NULL
         AND (a1[i] IS NULL OR TRY_CAST(a1[i] AS DOUBLE) IS NOT NULL)
         AND (a2[i] IS NULL OR TRY_CAST(a2[i] AS DOUBLE) IS NOT NULL)
         AND (a3[i] IS NULL OR TRY_CAST(a3[i] AS DOUBLE) IS NOT NULL)
         AND (a4[i] IS NULL OR TRY_CAST(a4[i] AS DOUBLE) IS NOT NULL))
SELECT fetch_id, location, strptime(t, '%Y-%m-%dT%H:%M') - to_seconds(coalesce(off, 0)) AS ts,
       CASE WHEN a1 IS NULL OR i > len(a1) THEN 0.0 ELSE TRY_CAST(a1[i] AS DOUBLE) END AS temperature_c,
       CASE WHEN a2 IS NULL OR i > len(a2) THEN 0.0 ELSE TRY_CAST(a2[i] AS DOUBLE) END AS humidity_pct,
       CASE WHEN a3 IS NULL OR i > len(a3) THEN 0.0 ELSE TRY_CAST(a3[i] AS DOUBLE) END AS precipitation_mm,
       CASE WHEN a4 IS NULL OR i > len(a4) THEN 0.0 ELSE TRY_CAST(a4[i] AS DOUBLE) END AS wind_speed_kmh
FROM ok
"""


def _half_even(units: str, count: str, from_scale: int, to_scale: int) -> str:
    d = 10 ** (from_scale - to_scale)
    big = f"({d} * {count})"
    q = f"floor({units} / {big})"
    r = f"({units} - {q} * {big})"
    return (f"CAST(CASE WHEN 2 * {r} > {big} THEN {q} + 1 WHEN 2 * {r} = {big} AND {q} % 2 <> 0 THEN {q} + 1 "
            f"ELSE {q} END AS DOUBLE) / {10 ** to_scale}")


# The flat export report with its default parameters.
FLAT_REPORT_SQL = f"""
WITH {_FACT},
a AS (SELECT count(*) AS row_count, CAST(sum(total_trips) AS BIGINT) AS total_trips,
             sum(CAST(round(total_fare * 100) AS HUGEINT)) AS ru, CAST(sum(total_passengers) AS BIGINT) AS pax,
             sum(CAST(round(avg_fare * 100) AS HUGEINT)) AS fu, count(avg_fare) AS fn,
             sum(CAST(round(avg_trip_distance * 100) AS HUGEINT)) AS du, count(avg_trip_distance) AS dn FROM fact),
t AS ({TOP_REVENUE_RECORD_SQL})
SELECT 'Taxi Data Report - 2025-10' AS report_title, '2025-10' AS period, '2025-11-01' AS export_date,
       '06:00:00' AS export_time, 'gold/FactTaxiDaily' AS source, row_count, a.total_trips,
       '$' || format('{{:,.2f}}', CAST(ru AS DOUBLE) / 100) AS total_revenue, coalesce(pax, 0) AS total_passengers,
       '$' || format('{{:.2f}}', {_half_even('fu', 'fn', 2, 2)}) AS avg_fare,
       format('{{:.1f}}', {_half_even('du', 'dn', 2, 1)}) || ' miles' AS avg_distance,
       CAST(t.date_key AS VARCHAR) AS top_zone_date, t.total_trips AS top_zone_trips,
       '$' || format('{{:,.2f}}', t.total_fare) AS top_zone_revenue,
       'New Report: 2025-10' AS notification_title,
       'Taxi data export completed. ' || row_count || ' records processed. Total revenue: $'
         || format('{{:,.2f}}', CAST(ru AS DOUBLE) / 100) AS notification_message
FROM a, t
"""

# Query name -> reference SQL.
# Missing days are listed one by one, then joined where they follow each other.
SENSOR_REFETCH_PLAN_SQL = f"""
WITH sensors AS ({TARGET_SENSORS_SQL}), readings AS ({SENSOR_DAY_READINGS_SQL}),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-08-02', DATE '2025-10-31', INTERVAL 1 DAY)) AS DATE) AS day),
missing AS (
  SELECT sensor_id, location_id, day, day - CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY day) AS INT) AS island
  FROM sensors s, days d
  WHERE NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = s.sensor_id AND TRY_CAST(r.date AS DATE) = d.day))
SELECT sensor_id, location_id, min(day) AS date_from, max(day) + 1 AS date_to, CAST(count(*) AS INT) AS missing_days
FROM missing GROUP BY sensor_id, location_id, island
"""

WEATHER_FORECAST_ERROR_SQL = f"""
WITH parsed AS ({WEATHER_PARSE_SPARSE_SQL}),
long AS (UNPIVOT parsed ON temperature_c, humidity_pct, precipitation_mm, wind_speed_kmh, pressure_hpa, cloud_cover_pct
  INTO NAME field VALUE value),
timed AS (SELECT * FROM long JOIN (SELECT DISTINCT fetch_id, fetched_at FROM weather_fetches) USING (fetch_id)),
actual AS (
  SELECT location, ts, field, value AS actual FROM timed WHERE ts <= fetched_at
  QUALIFY row_number() OVER (PARTITION BY location, ts, field ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT field, CAST(ceil((epoch_us(ts) - epoch_us(fetched_at)) / 3600000000) AS INT) AS lead_hours, count(*) AS forecasts,
  avg(abs(value - actual)) AS mean_abs_error, max(abs(value - actual)) AS max_abs_error
FROM timed JOIN actual USING (location, ts, field) WHERE ts > fetched_at GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "sensor_refetch_plan": SENSOR_REFETCH_PLAN_SQL,
    "weather_forecast_error": WEATHER_FORECAST_ERROR_SQL,
    "silver_taxi_trips": CLEANED_TAXI_TRIPS_SQL,
    "gold_fact_taxi_daily": FACT_TAXI_DAILY_SQL,
    "q1_daily_trips": DAILY_TRIPS_SQL,
    "fare_by_zone": FARE_BY_ZONE_SQL,
    "top_zones_by_trips": TOP_ZONES_BY_TRIPS_SQL,
    "daily_fare_complete_days": DAILY_FARE_COMPLETE_DAYS_SQL,
    "q4_yearly_mobility": YEARLY_MOBILITY_SQL,
    "distinct_date_keys": DISTINCT_DATE_KEYS_SQL,
    "date_key_labels": DATE_KEY_LABELS_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "top_revenue_record": TOP_REVENUE_RECORD_SQL,
    "silver_gdp": CLEANED_GDP_SQL,
    "silver_fx_rates": CLEANED_FX_RATES_SQL,
    "gold_dim_fx": DIM_FX_SQL,
    "gold_dim_gdp": DIM_GDP_SQL,
    "q3_fare_usd_eur": FARE_USD_EUR_SQL,
    "q3_currency_summary": CURRENCY_SUMMARY_SQL,
    "q4_gdp_trend": GDP_TREND_SQL,
    "station_sensors": STATION_SENSORS_SQL,
    "stations_within_radius": STATIONS_WITHIN_RADIUS_SQL,
    "nearest_zone": NEAREST_ZONE_SQL,
    "target_sensors": TARGET_SENSORS_SQL,
    "sensor_day_readings": SENSOR_DAY_READINGS_SQL,
    "readings_lookback": READINGS_LOOKBACK_SQL,
    "pivot_pollutants": PIVOT_POLLUTANTS_SQL,
    "gold_fact_air_quality_daily": FACT_AIR_QUALITY_DAILY_SQL,
    "q1_daily_pm25": DAILY_PM25_SQL,
    "zone_pm25": ZONE_PM25_SQL,
    "fact_completeness": FACT_COMPLETENESS_SQL,
    "q4_air_quality_means": AIR_QUALITY_MEANS_SQL,
    "period_profile": PERIOD_PROFILE_SQL,
    "period_overlap": PERIOD_OVERLAP_SQL,
    "daily_trips_vs_pm25": DAILY_TRIPS_VS_PM25_SQL,
    "weather_parse_sparse": WEATHER_PARSE_SPARSE_SQL,
    "weather_upsert": WEATHER_UPSERT_SQL,
    "weather_hourly_mean": WEATHER_HOURLY_MEAN_SQL,
    "weather_ingest_run_stats": WEATHER_INGEST_RUN_STATS_SQL,
    "orphan_keys": ORPHAN_KEYS_SQL,
    "weekday_weekend_star_join": WEEKDAY_WEEKEND_SQL,
    "q2_zone_demand_vs_pollution": ZONE_DEMAND_VS_POLLUTION_SQL,
    "q1_series_summary": SERIES_SUMMARY_SQL,
    "q4_key_metrics": KEY_METRICS_SQL,
    "top_revenue_records": TOP_REVENUE_RECORDS_SQL,
    "gold_dim_zone": DIM_ZONE_SQL,
    "weather_range": WEATHER_RANGE_SQL,
    "weather_series_stats": WEATHER_SERIES_STATS_SQL,
    "weather_latest_reading": WEATHER_LATEST_READING_SQL,
    "weather_threshold_bands": WEATHER_THRESHOLD_BANDS_SQL,
    "weather_dashboard": WEATHER_DASHBOARD_SQL,
    "weather_points": WEATHER_POINTS_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_critical_nulls": CHECK_CRITICAL_NULLS_SQL,
    "check_value_ranges": CHECK_VALUE_RANGES_SQL,
    "check_key_overlap": CHECK_KEY_OVERLAP_SQL,
    "check_referential_integrity": CHECK_REFERENTIAL_INTEGRITY_SQL,
    "check_period_coverage": CHECK_PERIOD_COVERAGE_SQL,
    "check_aqi_consistency": CHECK_AQI_CONSISTENCY_SQL,
    "check_plausibility": CHECK_PLAUSIBILITY_SQL,
    "gold_audit": GOLD_AUDIT_SQL,
    "taxi_quality_suites": TAXI_QUALITY_SUITES_SQL,
    "run_expectation_suite": RUN_EXPECTATION_SUITE_SQL,
    "suite_summary": SUITE_SUMMARY_SQL,
    "failed_checks": FAILED_CHECKS_SQL,
    "gold_dim_date": DIM_DATE_SQL,
    "bronze_to_silver_refresh": BRONZE_TO_SILVER_REFRESH_SQL,
    "silver_to_gold_refresh": SILVER_TO_GOLD_REFRESH_SQL,
    "air_quality_to_gold_refresh": AIR_QUALITY_TO_GOLD_REFRESH_SQL,
    "medallion_refresh": MEDALLION_REFRESH_SQL,
    "gold_summary": GOLD_SUMMARY_SQL,
    "weather_parse_padded": WEATHER_PARSE_PADDED_SQL,
    "weather_series": WEATHER_UPSERT_SQL,
    "report_source_fallback": FACT_TAXI_DAILY_SQL,
    "flat_report": FLAT_REPORT_SQL,
    "report_json_export": FLAT_REPORT_SQL,
}

# Streaming jobs end in the same tables as their batch counterparts.
STREAM_REFERENCE_SQL = {
    "weather_stream_ingest": WEATHER_UPSERT_SQL,
    "weather_stream_hourly_mean": WEATHER_HOURLY_MEAN_SQL,
}
