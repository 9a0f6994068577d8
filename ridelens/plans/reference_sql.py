"""Reference SQL (DuckDB dialect) stating what each query returns.

Each constant is a complete statement over the input tables registered as
views under their own names (fhvhv_trips, taxi_zones, zone_shapes,
weather_archive, search_trends, holiday_dates). They are written directly
from the query definitions, independently of the DataFrame code, and the test
suite compares the two. DuckDB specifics: integer sums are cast back to
BIGINT, ``isodow(d) - 1`` is the Monday-0 weekday and ``date_trunc`` results
are cast to DATE.
"""

from __future__ import annotations

# ---- shared building blocks ---------------------------------------------------

_DOUBLES = (
    "trip_miles",
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
)

_NAN_FREE = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)

CTE_TRIPS = f"""trips AS (
  SELECT hvfhs_license_num, request_datetime, pickup_datetime, PULocationID, trip_time,
    shared_match_flag, source_file,
    {_NAN_FREE}
  FROM fhvhv_trips
)"""

CTE_ZONES = r"""zones AS (
  SELECT LocationID,
    NULLIF(regexp_replace(Borough, '^\s+|\s+$', '', 'g'), 'N/A') AS Borough,
    NULLIF(Zone, 'N/A') AS Zone,
    NULLIF(service_zone, 'N/A') AS service_zone
  FROM taxi_zones
)"""

CTE_KEPT = """kept AS (
  SELECT *,
    CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' ELSE 'Lyft' END AS provider
  FROM trips
  WHERE hvfhs_license_num IN ('HV0003', 'HV0005')
)"""

_WAIT = """CASE WHEN (epoch_us(pickup_datetime) - epoch_us(request_datetime)) < 0 THEN 0.0
      ELSE (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 END"""

CTE_CUBE = f"""cube AS (
  SELECT CAST(k.request_datetime AS DATE) AS request_date,
    coalesce(z.Borough, 'Unknown') AS Borough,
    CAST(hour(k.request_datetime) AS INTEGER) AS request_hour,
    CAST(isodow(k.request_datetime) - 1 AS INTEGER) AS day_of_week,
    k.provider,
    count(k.trip_miles) AS trip_count,
    coalesce(sum(k.trip_miles), 0.0) AS trip_miles_sum,
    CAST(coalesce(sum(k.trip_time), 0) AS BIGINT) AS trip_time_sum,
    coalesce(sum({_WAIT}), 0.0) AS wait_time_sum,
    coalesce(sum(k.base_passenger_fare), 0.0) AS base_fare_sum,
    coalesce(sum(k.driver_pay), 0.0) AS driver_pay_sum,
    coalesce(sum(k.tips), 0.0) AS tips_sum,
    coalesce(sum(k.congestion_surcharge), 0.0) AS congestion_sum,
    CAST(count(*) FILTER (WHERE k.airport_fee > 0) AS BIGINT) AS airport_trips,
    CAST(count(*) FILTER (WHERE k.shared_match_flag = 'Y') AS BIGINT) AS shared_trips
  FROM kept k LEFT JOIN zones z ON k.PULocationID = z.LocationID
  WHERE k.request_datetime IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)"""

CTE_PERIOD = """daily_all AS (
  SELECT request_date, CAST(sum(trip_count) AS BIGINT) AS trips FROM cube GROUP BY 1
), period AS (
  SELECT min_date, max_date,
    CAST(max_date - 6 AS DATE) AS cur_start, max_date AS cur_end,
    CAST(max_date - 13 AS DATE) AS prv_start, CAST(max_date - 7 AS DATE) AS prv_end
  FROM (
    SELECT min(request_date) AS min_date,
      CASE WHEN arg_max(trips, request_date) < 0.1 * median(trips)
           THEN CAST(max(request_date) - 1 AS DATE) ELSE max(request_date) END AS max_date
    FROM daily_all
  )
)"""

CTE_SCOPES = """uber5 AS (
  SELECT * FROM cube
  WHERE provider = 'Uber' AND Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
), both5 AS (
  SELECT * FROM cube WHERE Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
), uber_all AS (
  SELECT * FROM cube WHERE provider = 'Uber'
), daily_uber AS (
  SELECT request_date, CAST(sum(trip_count) AS BIGINT) AS trips FROM uber_all GROUP BY 1
)"""

CTE_SUMMARY = """summary AS (
  SELECT c.PULocationID, c.provider, c.trip_count, z.LocationID,
    coalesce(z.Borough, 'Unknown') AS Borough, coalesce(z.Zone, 'Unknown') AS Zone
  FROM (
    SELECT PULocationID, provider, count(*) AS trip_count
    FROM kept WHERE PULocationID IS NOT NULL GROUP BY 1, 2
  ) c LEFT JOIN zones z ON c.PULocationID = z.LocationID
)"""

CTE_WEATHER = """weather_rows AS (
  SELECT fetched_at,
    unnest(daily.time) AS t,
    unnest(daily.precipitation_sum) AS p,
    unnest(daily.temperature_2m_max) AS tc,
    unnest(daily.snowfall_sum) AS s
  FROM weather_archive
), weather AS (
  SELECT date, precip_mm, temp_c, snow_cm FROM (
    SELECT CAST(t AS DATE) AS date,
      CASE WHEN isnan(p) THEN NULL ELSE p END AS precip_mm,
      CASE WHEN isnan(tc) THEN NULL ELSE tc END AS temp_c,
      CASE WHEN isnan(s) THEN NULL ELSE s END AS snow_cm,
      row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY fetched_at DESC) AS rn
    FROM weather_rows
  ) WHERE rn = 1
)"""

CTE_HOLIDAYS = """holidays AS (SELECT DISTINCT date, name FROM holiday_dates)"""

CTE_RIDES_WEATHER = """rides_weather AS (
  SELECT d.request_date, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(d.request_date)] AS dow,
    d.trips, w.precip_mm, w.temp_c, w.snow_cm,
    CASE WHEN month(d.request_date) IN (12, 1, 2) THEN 'Winter'
         WHEN month(d.request_date) IN (3, 4, 5) THEN 'Spring'
         WHEN month(d.request_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
    CASE WHEN w.precip_mm > 0 THEN 'Rainy' WHEN w.precip_mm IS NOT NULL THEN 'Dry' END AS rain,
    w.snow_cm > 0.5 AS is_snow
  FROM daily_uber d JOIN weather w ON d.request_date = w.date
  WHERE d.request_date BETWEEN (SELECT min_date FROM period) AND (SELECT max_date FROM period)
)"""

CTE_BASELINE = """baseline AS (
  SELECT isodow(request_date) - 1 AS day_of_week, CAST(median(trips) AS DOUBLE) AS baseline,
    count(*) AS days
  FROM daily_uber WHERE request_date NOT IN (SELECT date FROM holidays) GROUP BY 1
)"""

CTE_TREND = """weekly_uber5 AS (
  SELECT CAST(date_trunc('week', request_date) AS DATE) AS week, CAST(sum(trip_count) AS BIGINT) AS trips
  FROM uber5 GROUP BY 1
), trend_weeks AS (
  SELECT week, trips FROM weekly_uber5
  WHERE NOT (week = (SELECT max(week) FROM weekly_uber5)
             AND datediff('day', week, (SELECT max_date FROM period)) + 1 < 4)
)"""

CTE_SERIES_TREND = """weekly_series AS (
  SELECT Borough, provider, CAST(date_trunc('week', request_date) AS DATE) AS week,
    CAST(sum(trip_count) AS BIGINT) AS trips
  FROM both5 GROUP BY 1, 2, 3
), series_weeks AS (
  SELECT Borough, provider, week, trips FROM (
    SELECT *, max(week) OVER (PARTITION BY Borough, provider) AS latest FROM weekly_series
  ) WHERE NOT (week = latest AND datediff('day', week, (SELECT max_date FROM period)) + 1 < 4)
)"""

_GRID = """SELECT CAST(i // 24 AS INTEGER) AS day_of_week, CAST(i % 24 AS INTEGER) AS request_hour FROM range(168) t(i)"""

_DOW = "['Mon','Tue','Wed','Thu','Fri','Sat','Sun']"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_BASE = (CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_CUBE)
_REPORT = (*_BASE, CTE_PERIOD, CTE_SCOPES)

# ---- sources -------------------------------------------------------------------

TRIP_SCAN = (
    _with(CTE_TRIPS)
    + """SELECT hvfhs_license_num, request_datetime, pickup_datetime, PULocationID, trip_miles, trip_time,
  base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay,
  shared_match_flag, source_file FROM trips"""
)

ZONE_LOOKUP_CLEAN = _with(CTE_ZONES) + "SELECT LocationID, Borough, Zone, service_zone FROM zones"

WEATHER_DAILY = _with(CTE_WEATHER) + "SELECT date, precip_mm, temp_c, snow_cm FROM weather"

SEARCH_INTEREST_WEEKLY = "SELECT date AS week, uber, lyft FROM search_trends"

HOLIDAY_CALENDAR = _with(CTE_HOLIDAYS) + "SELECT date, name FROM holidays"

ZONE_SHAPES_TABLE = """SELECT CAST(id AS BIGINT) AS LocationID, json_extract_string(geometry, '$.type') AS geometry_type,
  geometry FROM zone_shapes"""

# ---- stored aggregates and audits ----------------------------------------------

TRIP_CUBE = _with(*_BASE) + "SELECT * FROM cube"

ZONE_SUMMARY = _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY) + "SELECT * FROM summary"

CUBE_LOAD_AUDIT = (
    _with(*_BASE)
    + """SELECT CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) AS BIGINT) AS focus_trips,
  CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) AS BIGINT) AS rival_trips,
  min(request_date) AS min_date, max(request_date) AS max_date FROM cube"""
)

ZONE_SUMMARY_AUDIT = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY)
    + """SELECT CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) AS BIGINT) AS focus_trips,
  CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) AS BIGINT) AS rival_trips,
  count(DISTINCT PULocationID) AS zones FROM summary"""
)

ZONE_DAILY_CUBE = (
    _with(CTE_TRIPS, CTE_KEPT)
    + f"""SELECT CAST(request_datetime AS DATE) AS request_date, PULocationID, provider, count(*) AS trips,
  coalesce(sum(base_passenger_fare), 0.0) AS fare_sum, coalesce(sum(trip_miles), 0.0) AS miles_sum,
  coalesce(sum({_WAIT}), 0.0) AS wait_sum,
  count(*) FILTER (WHERE airport_fee > 0) AS airport_trips
FROM kept WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2, 3"""
)

# ---- load quality ----------------------------------------------------------------

FILE_LOAD_REPORT = r"""SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE k) AS kept_rows,
  count(*) FILTER (WHERE k AND request_datetime IS NULL) AS null_request_rows,
  count(*) FILTER (WHERE k AND request_datetime IS NOT NULL
                   AND strftime(request_datetime, '%Y-%m') <> regexp_extract(source_file, '_(\d{4}-\d{2})\.parquet$', 1)) AS off_month_rows,
  count(*) FILTER (WHERE k AND request_datetime IS NOT NULL AND trip_miles IS NOT NULL AND NOT isnan(trip_miles)) AS cube_trips
FROM (SELECT *, coalesce(hvfhs_license_num IN ('HV0003', 'HV0005'), false) AS k FROM fhvhv_trips)
GROUP BY 1"""

TRIP_QUARANTINE = """SELECT hvfhs_license_num, request_datetime, pickup_datetime, PULocationID, trip_miles,
  base_passenger_fare, source_file, reason FROM (
  SELECT *, CASE
      WHEN hvfhs_license_num IS NULL OR hvfhs_license_num NOT IN ('HV0003', 'HV0005') THEN 'licence'
      WHEN request_datetime IS NULL THEN 'no_request_time'
      WHEN trip_miles IS NULL OR isnan(trip_miles) THEN 'no_miles' END AS reason
  FROM fhvhv_trips
) WHERE reason IS NOT NULL"""

# Every column of the stored trip table, in stored order.
_ALL_TRIP_COLUMNS = (
    "hvfhs_license_num, dispatching_base_num, originating_base_num, request_datetime, on_scene_datetime, "
    "pickup_datetime, dropoff_datetime, PULocationID, DOLocationID, trip_miles, trip_time, base_passenger_fare, "
    "tolls, bcf, sales_tax, congestion_surcharge, airport_fee, tips, driver_pay, shared_request_flag, "
    "shared_match_flag, source_file"
)

DUPLICATE_TRIP_REPORT = f"""SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) AS BIGINT) - count(*) AS extra_copies
FROM (SELECT source_file, count(*) AS n FROM fhvhv_trips GROUP BY {_ALL_TRIP_COLUMNS}) GROUP BY 1"""

_FPM = """fpm AS (
  SELECT *, CASE WHEN trip_miles > 0.1 AND base_passenger_fare IS NOT NULL
                 THEN base_passenger_fare / trip_miles END AS raw
  FROM kept
), caps AS (
  SELECT source_file, quantile_cont(raw, 0.99) AS cap FROM fpm WHERE raw IS NOT NULL GROUP BY 1
)"""

FARE_PER_MILE_CAPPED = (
    _with(CTE_TRIPS, CTE_KEPT, _FPM)
    + """SELECT f.source_file, f.hvfhs_license_num, f.request_datetime, f.PULocationID, f.trip_miles,
  f.base_passenger_fare, CASE WHEN f.raw > c.cap THEN c.cap ELSE f.raw END AS fare_per_mile
FROM fpm f LEFT JOIN caps c ON f.source_file = c.source_file"""
)

LATE_ROW_REPORT = (
    _with(CTE_TRIPS, CTE_KEPT)
    + r"""SELECT source_file, file_month, request_month, count(*) AS rows, count(trip_miles) AS cube_trips,
  CAST((year(request_month) - year(file_month)) * 12 + month(request_month) - month(file_month) AS INTEGER) AS months_off
FROM (
  SELECT *, CAST(regexp_extract(source_file, '_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE) AS file_month,
    CAST(date_trunc('month', CAST(request_datetime AS DATE)) AS DATE) AS request_month
  FROM kept WHERE request_datetime IS NOT NULL
) WHERE file_month <> request_month
GROUP BY 1, 2, 3"""
)

ZONE_HOURLY_WAIT = (
    _with(CTE_TRIPS, CTE_KEPT)
    + f"""SELECT PULocationID, CAST(isodow(request_datetime) - 1 AS INTEGER) AS day_of_week,
  CAST(hour(request_datetime) AS INTEGER) AS request_hour, provider, count(*) AS trips, sum({_WAIT}) AS wait_sum,
  sum({_WAIT}) / count(*) / 60 AS avg_wait_min
FROM kept WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
GROUP BY 1, 2, 3, 4"""
)

FARE_PER_MILE_BY_BOROUGH = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, _FPM)
    + """SELECT coalesce(z.Borough, 'Unknown') AS Borough, f.provider,
  CAST(date_trunc('month', CAST(f.request_datetime AS DATE)) AS DATE) AS month,
  count(CASE WHEN f.raw > c.cap THEN c.cap ELSE f.raw END) AS n,
  avg(CASE WHEN f.raw > c.cap THEN c.cap ELSE f.raw END) AS avg_fare_per_mile
FROM fpm f LEFT JOIN caps c ON f.source_file = c.source_file LEFT JOIN zones z ON f.PULocationID = z.LocationID
WHERE f.request_datetime IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(CASE WHEN f.raw > c.cap THEN c.cap ELSE f.raw END) > 0"""
)

DRIVER_ARRIVAL_WAIT = (
    _with(CTE_ZONES)
    + """SELECT Borough, provider, request_hour, trips, dispatch_sum, boarding_sum,
  dispatch_sum / trips / 60 AS dispatch_min, boarding_sum / trips / 60 AS boarding_min
FROM (
  SELECT coalesce(z.Borough, 'Unknown') AS Borough,
    CASE t.hvfhs_license_num WHEN 'HV0003' THEN 'Uber' ELSE 'Lyft' END AS provider,
    CAST(hour(t.request_datetime) AS INTEGER) AS request_hour, count(*) AS trips,
    sum(greatest(epoch_us(t.on_scene_datetime) - epoch_us(t.request_datetime), 0) / 1e6) AS dispatch_sum,
    sum(greatest(epoch_us(t.pickup_datetime) - epoch_us(t.on_scene_datetime), 0) / 1e6) AS boarding_sum
  FROM fhvhv_trips t LEFT JOIN zones z ON t.PULocationID = z.LocationID
  WHERE t.hvfhs_license_num IN ('HV0003', 'HV0005') AND t.request_datetime IS NOT NULL
    AND t.on_scene_datetime IS NOT NULL AND t.pickup_datetime IS NOT NULL
  GROUP BY 1, 2, 3
)"""
)

# ---- operations --------------------------------------------------------------------

REPORTING_PERIOD = _with(*_BASE, CTE_PERIOD) + "SELECT * FROM period"

DAILY_METRICS = (
    _with(*_REPORT)
    + """SELECT request_date, CAST(sum(trip_count) AS BIGINT) AS trips, sum(base_fare_sum) AS fare_sum,
  sum(wait_time_sum) AS wait_sum, sum(trip_miles_sum) AS miles_sum,
  sum(base_fare_sum) / NULLIF(sum(trip_count), 0) AS avg_fare,
  sum(wait_time_sum) / NULLIF(sum(trip_count), 0) / 60 AS avg_wait_min,
  sum(trip_miles_sum) / NULLIF(sum(trip_count), 0) AS avg_miles
FROM uber5 GROUP BY 1"""
)

DAILY_METRICS_BY_BOROUGH = (
    _with(*_BASE)
    + """SELECT request_date, Borough, provider, CAST(sum(trip_count) AS BIGINT) AS trips,
  sum(base_fare_sum) AS fare_sum, sum(wait_time_sum) AS wait_sum, sum(trip_miles_sum) AS miles_sum,
  sum(base_fare_sum) / NULLIF(sum(trip_count), 0) AS avg_fare,
  sum(wait_time_sum) / NULLIF(sum(trip_count), 0) / 60 AS avg_wait_min,
  sum(trip_miles_sum) / NULLIF(sum(trip_count), 0) AS avg_miles
FROM cube GROUP BY 1, 2, 3"""
)

WEEKLY_METRICS = (
    _with(*_REPORT)
    + """SELECT CAST(date_trunc('week', request_date) AS DATE) AS week, CAST(sum(trip_count) AS BIGINT) AS trips,
  sum(base_fare_sum) AS fare_sum, sum(wait_time_sum) AS wait_sum, sum(trip_miles_sum) AS miles_sum,
  sum(base_fare_sum) / NULLIF(sum(trip_count), 0) AS avg_fare
FROM uber5 GROUP BY 1"""
)

_KPI_SUMS = """w AS (
  SELECT
    coalesce(sum(trip_count) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end), 0) AS ct,
    coalesce(sum(base_fare_sum) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end), 0) AS cf,
    coalesce(sum(wait_time_sum) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end), 0) AS cw,
    coalesce(sum(trip_miles_sum) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end), 0) AS cm,
    coalesce(sum(trip_count) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pt,
    coalesce(sum(base_fare_sum) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pf,
    coalesce(sum(wait_time_sum) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pw,
    coalesce(sum(trip_miles_sum) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pm
    {by_select}
  FROM {scope} {by_join} CROSS JOIN period p {group}
), m AS (
  SELECT {by_cols} 'rides' AS metric, CAST(ct AS DOUBLE) AS cur, CAST(pt AS DOUBLE) AS prev FROM w
  UNION ALL SELECT {by_cols} 'avg_fare', coalesce(cf / NULLIF(ct, 0), 0), coalesce(pf / NULLIF(pt, 0), 0) FROM w
  UNION ALL SELECT {by_cols} 'avg_wait_min', coalesce(cw / NULLIF(ct, 0) / 60, 0), coalesce(pw / NULLIF(pt, 0) / 60, 0) FROM w
  UNION ALL SELECT {by_cols} 'avg_miles', coalesce(cm / NULLIF(ct, 0), 0), coalesce(pm / NULLIF(pt, 0), 0) FROM w
)"""

KPI_CHANGE = (
    _with(*_REPORT, _KPI_SUMS.format(by_select="", scope="uber5", by_join="", group="", by_cols=""))
    + """SELECT metric, cur, prev, (cur - prev) / NULLIF(abs(prev), 0) * 100 AS pct,
  CASE WHEN prev = 0 THEN 'N/A'
       ELSE (CASE WHEN (cur - prev) / abs(prev) >= 0 THEN '+' ELSE '' END)
            || printf('%.1f', (cur - prev) / abs(prev) * 100) || '% WoW' END AS label,
  CASE WHEN prev = 0 THEN 'off'
       WHEN ((cur - prev) >= 0) <> (metric = 'avg_wait_min') THEN 'normal' ELSE 'inverse' END AS tone
FROM m"""
)

KPI_CHANGE_BY_BOROUGH = (
    _with(
        *_REPORT,
        _KPI_SUMS.format(
            by_select=", Borough", scope="uber5", by_join="", group="GROUP BY Borough", by_cols="Borough,"
        ),
    )
    + """SELECT Borough, metric, cur, prev, (cur - prev) / NULLIF(abs(prev), 0) * 100 AS pct FROM m"""
)

DEMAND_HEATMAP = (
    _with(*_REPORT)
    + f"""SELECT g.day_of_week, {_DOW}[g.day_of_week + 1] AS dow, g.request_hour,
  coalesce(c.trips, 0) / greatest(1, floor(datediff('day', (SELECT min_date FROM period), (SELECT max_date FROM period)) / 7)) AS avg_rides
FROM ({_GRID}) g LEFT JOIN (
  SELECT day_of_week, request_hour, sum(trip_count) AS trips FROM uber5 GROUP BY 1, 2
) c USING (day_of_week, request_hour)"""
)

DEMAND_HEATMAP_BY_BOROUGH = (
    _with(*_REPORT)
    + f"""SELECT g.Borough, g.day_of_week, g.request_hour,
  coalesce(c.trips, 0) / greatest(1, floor(datediff('day', (SELECT min_date FROM period), (SELECT max_date FROM period)) / 7)) AS avg_rides
FROM (SELECT b.Borough, x.day_of_week, x.request_hour
      FROM ({_GRID}) x JOIN (SELECT unnest(['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island']) AS Borough) b ON true) g
LEFT JOIN (
  SELECT Borough, day_of_week, request_hour, sum(trip_count) AS trips FROM uber5 GROUP BY 1, 2, 3
) c USING (Borough, day_of_week, request_hour)"""
)

WEEKDAY_COMPARISON = (
    _with(*_REPORT)
    + f"""SELECT CAST(d.i AS INTEGER) AS day_of_week, {_DOW}[d.i + 1] AS dow,
  CAST(coalesce(sum(u.trip_count) FILTER (WHERE u.request_date BETWEEN p.cur_start AND p.cur_end), 0) AS BIGINT) AS cur,
  CAST(coalesce(sum(u.trip_count) FILTER (WHERE u.request_date BETWEEN p.prv_start AND p.prv_end), 0) AS BIGINT) AS prev
FROM range(7) d(i) CROSS JOIN period p LEFT JOIN uber5 u ON u.day_of_week = d.i
GROUP BY 1, 2"""
)

BOROUGH_CHANGE = (
    _with(*_REPORT)
    + """, b AS (
  SELECT Borough,
    count(*) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end) AS cn,
    count(*) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end) AS pn,
    sum(trip_count) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end) AS ct,
    sum(base_fare_sum) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end) AS cf,
    sum(wait_time_sum) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end) AS cw,
    sum(trip_count) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end) AS pt,
    sum(base_fare_sum) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end) AS pf,
    sum(wait_time_sum) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end) AS pw
  FROM uber5 CROSS JOIN period p GROUP BY 1
), m AS (
  SELECT 'rides' AS metric, Borough, CAST(ct AS DOUBLE) AS cur, CASE WHEN pn > 0 THEN CAST(pt AS DOUBLE) END AS prev FROM b WHERE cn > 0
  UNION ALL SELECT 'avg_fare', Borough, cf / NULLIF(ct, 0), CASE WHEN pn > 0 THEN pf / NULLIF(pt, 0) END FROM b WHERE cn > 0
  UNION ALL SELECT 'avg_wait_min', Borough, cw / NULLIF(ct, 0) / 60, CASE WHEN pn > 0 THEN pw / NULLIF(pt, 0) / 60 END FROM b WHERE cn > 0
)
SELECT metric, Borough, cur, prev, (cur - prev) / NULLIF(abs(prev), 0) * 100 AS wow,
  CAST(row_number() OVER (PARTITION BY metric ORDER BY cur ASC NULLS LAST, Borough) AS INTEGER) AS position
FROM m"""
)


def _rate(measure: str, name: str) -> str:
    return (
        _with(*_REPORT)
        + f"""SELECT Borough, {name}, trips, {name}_pct,
  CAST(row_number() OVER (ORDER BY {name}_pct ASC NULLS LAST, Borough) AS INTEGER) AS position
FROM (
  SELECT Borough, CAST(sum({measure}) AS BIGINT) AS {name}, CAST(sum(trip_count) AS BIGINT) AS trips,
    sum({measure}) / NULLIF(sum(trip_count), 0) * 100 AS {name}_pct
  FROM uber5 GROUP BY 1
)"""
    )


AIRPORT_RATE_BY_BOROUGH = _rate("airport_trips", "airport")
SHARED_RATE_BY_BOROUGH = _rate("shared_trips", "shared")

WEEKLY_VOLUME_TREND = (
    _with(*_REPORT, CTE_TREND)
    + """SELECT week, trips,
  CASE WHEN count(trips) OVER w >= 2 THEN avg(trips) OVER w END AS rolling4
FROM trend_weeks WINDOW w AS (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
)

_FORECAST = """, recent AS (
  SELECT {by} week, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY week DESC) AS rn FROM {src}
  ) WHERE rn <= 12
), numbered AS (
  SELECT {by} week, trips, row_number() OVER (PARTITION BY {part} ORDER BY week) - 1 AS x FROM recent
), fit AS (
  SELECT {by} count(*) AS n, regr_slope(trips, x) AS slope, regr_intercept(trips, x) AS intercept,
    max(week) AS last_week FROM numbered GROUP BY {group}
), band AS (
  SELECT {by_f} f.n, f.slope, f.intercept, f.last_week,
    sqrt(avg(power(nb.trips - (f.slope * nb.x + f.intercept), 2))) AS band
  FROM fit f JOIN numbered nb ON {join_on}
  WHERE f.n >= 2 GROUP BY {group_f}
)
SELECT {by_b} CAST(s.step AS INTEGER) AS step, CAST(b.last_week + 7 * s.step AS DATE) AS week,
  b.slope * (b.n - 1 + s.step) + b.intercept AS yhat,
  b.slope * (b.n - 1 + s.step) + b.intercept - b.band AS lower,
  b.slope * (b.n - 1 + s.step) + b.intercept + b.band AS upper
FROM band b JOIN (SELECT unnest([1, 2, 3, 4]) AS step) s ON true"""

WEEKLY_FORECAST = _with(*_REPORT, CTE_TREND) + _FORECAST.format(
    by="",
    part="1",
    src="trend_weeks",
    group="ALL",
    by_f="",
    join_on="true",
    group_f="f.n, f.slope, f.intercept, f.last_week",
    by_b="",
)

ROLLING_VOLUME_BY_BOROUGH = (
    _with(*_REPORT, CTE_SERIES_TREND)
    + """SELECT Borough, provider, week, trips,
  CASE WHEN count(trips) OVER w >= 2 THEN avg(trips) OVER w END AS rolling4
FROM series_weeks WINDOW w AS (PARTITION BY Borough, provider ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""
)

WEEKLY_FORECAST_BY_BOROUGH = _with(*_REPORT, CTE_SERIES_TREND) + _FORECAST.format(
    by="Borough, provider,",
    part="Borough, provider",
    src="series_weeks",
    group="Borough, provider",
    by_f="f.Borough, f.provider,",
    join_on="f.Borough = nb.Borough AND f.provider = nb.provider",
    group_f="f.Borough, f.provider, f.n, f.slope, f.intercept, f.last_week",
    by_b="b.Borough, b.provider,",
)

TRIP_SPEED_BY_HOUR = (
    _with(*_REPORT)
    + """SELECT Borough, provider, day_of_week, request_hour, miles_sum, trip_time_sum,
  miles_sum / NULLIF(trip_time_sum / 3600.0, 0) AS avg_mph
FROM (
  SELECT Borough, provider, day_of_week, request_hour, sum(trip_miles_sum) AS miles_sum,
    CAST(sum(trip_time_sum) AS BIGINT) AS trip_time_sum
  FROM both5 GROUP BY 1, 2, 3, 4
)"""
)

TIPS_CONGESTION_MONTHLY = (
    _with(*_REPORT)
    + """SELECT month, Borough, provider, trips, fare_sum, tips_sum, congestion_sum,
  tips_sum / NULLIF(trips, 0) AS avg_tip, tips_sum / NULLIF(fare_sum, 0) * 100 AS tip_pct,
  congestion_sum / NULLIF(trips, 0) AS avg_congestion
FROM (
  SELECT CAST(date_trunc('month', request_date) AS DATE) AS month, Borough, provider,
    CAST(sum(trip_count) AS BIGINT) AS trips, sum(base_fare_sum) AS fare_sum, sum(tips_sum) AS tips_sum,
    sum(congestion_sum) AS congestion_sum
  FROM both5 GROUP BY 1, 2, 3
)"""
)

DRIVER_PAY_PER_HOUR = (
    _with(*_REPORT)
    + """SELECT month, Borough, provider, trips, driver_pay_sum, trip_time_sum,
  driver_pay_sum / NULLIF(trips, 0) AS pay_per_trip,
  driver_pay_sum / NULLIF(trip_time_sum / 3600.0, 0) AS pay_per_hour
FROM (
  SELECT CAST(date_trunc('month', request_date) AS DATE) AS month, Borough, provider,
    CAST(sum(trip_count) AS BIGINT) AS trips, sum(driver_pay_sum) AS driver_pay_sum,
    CAST(sum(trip_time_sum) AS BIGINT) AS trip_time_sum
  FROM both5 GROUP BY 1, 2, 3
)"""
)

MONTHLY_VOLUME = (
    _with(*_REPORT)
    + """SELECT CAST(date_trunc('month', request_date) AS DATE) AS month,
  strftime(date_trunc('month', request_date), '%b %Y') AS month_str, CAST(sum(trip_count) AS BIGINT) AS trips
FROM uber_all GROUP BY 1, 2"""
)

MONTHLY_OPERATIONS = (
    _with(*_REPORT)
    + """SELECT month, strftime(month, '%b %Y') AS month_str, trips, fare_sum, wait_sum, miles_sum, driver_pay_sum,
  airport_trips, shared_trips,
  fare_sum / NULLIF(trips, 0) AS avg_fare, wait_sum / NULLIF(trips, 0) / 60 AS avg_wait_min,
  miles_sum / NULLIF(trips, 0) AS avg_miles, driver_pay_sum / NULLIF(fare_sum, 0) * 100 AS driver_ratio,
  airport_trips / NULLIF(trips, 0) * 100 AS airport_pct, shared_trips / NULLIF(trips, 0) * 100 AS shared_pct
FROM (
  SELECT CAST(date_trunc('month', request_date) AS DATE) AS month, CAST(sum(trip_count) AS BIGINT) AS trips,
    sum(base_fare_sum) AS fare_sum, sum(wait_time_sum) AS wait_sum, sum(trip_miles_sum) AS miles_sum,
    sum(driver_pay_sum) AS driver_pay_sum, CAST(sum(airport_trips) AS BIGINT) AS airport_trips,
    CAST(sum(shared_trips) AS BIGINT) AS shared_trips
  FROM uber_all GROUP BY 1
)"""
)

SEGMENT_MIX = (
    _with(*_REPORT)
    + """SELECT month, segment, trip_count, CAST(sum(trip_count) OVER (PARTITION BY month) AS BIGINT) AS total,
  trip_count / NULLIF(sum(trip_count) OVER (PARTITION BY month), 0) * 100 AS share_pct
FROM (
  SELECT CAST(date_trunc('month', request_date) AS DATE) AS month,
    CASE WHEN request_hour BETWEEN 7 AND 9 THEN 'AM Rush (7–9am)'
         WHEN request_hour BETWEEN 16 AND 19 THEN 'PM Rush (4–7pm)'
         WHEN request_hour IN (22, 23, 0, 1, 2) THEN 'Late Night (10pm–2am)'
         WHEN request_hour BETWEEN 10 AND 15 THEN 'Midday (10am–3pm)'
         ELSE 'Early/Overnight' END AS segment,
    CAST(sum(trip_count) AS BIGINT) AS trip_count
  FROM uber_all GROUP BY 1, 2
)"""
)

SEGMENT_WAIT_BY_BOROUGH = (
    _with(*_REPORT)
    + """SELECT Borough, provider, segment, trips, fare_sum, wait_sum,
  fare_sum / NULLIF(trips, 0) AS avg_fare, wait_sum / NULLIF(trips, 0) / 60 AS avg_wait_min
FROM (
  SELECT Borough, provider,
    CASE WHEN request_hour BETWEEN 7 AND 9 THEN 'AM Rush (7–9am)'
         WHEN request_hour BETWEEN 16 AND 19 THEN 'PM Rush (4–7pm)'
         WHEN request_hour IN (22, 23, 0, 1, 2) THEN 'Late Night (10pm–2am)'
         WHEN request_hour BETWEEN 10 AND 15 THEN 'Midday (10am–3pm)'
         ELSE 'Early/Overnight' END AS segment,
    CAST(sum(trip_count) AS BIGINT) AS trips, sum(base_fare_sum) AS fare_sum, sum(wait_time_sum) AS wait_sum
  FROM both5 GROUP BY 1, 2, 3
)"""
)

# ---- market share ----------------------------------------------------------------------

PROVIDER_SHARE = (
    _with(*_REPORT)
    + """, t AS (
  SELECT CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) AS BIGINT) AS u,
         CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) AS BIGINT) AS l FROM both5
)
SELECT 'Uber' AS provider, u AS trips, u / NULLIF(u + l, 0) * 100 AS share FROM t
UNION ALL SELECT 'Lyft', l, l / NULLIF(u + l, 0) * 100 FROM t"""
)

SHARE_CHANGE = (
    _with(*_REPORT)
    + """, t AS (
  SELECT
    coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber' AND request_date BETWEEN p.cur_start AND p.cur_end), 0) AS cu,
    coalesce(sum(trip_count) FILTER (WHERE request_date BETWEEN p.cur_start AND p.cur_end), 0) AS ca,
    coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber' AND request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pu,
    coalesce(sum(trip_count) FILTER (WHERE request_date BETWEEN p.prv_start AND p.prv_end), 0) AS pa
  FROM both5 CROSS JOIN period p
), s AS (
  SELECT coalesce(cu / NULLIF(ca, 0) * 100, 0) AS cur_share, coalesce(pu / NULLIF(pa, 0) * 100, 0) AS prev_share FROM t
)
SELECT cur_share, prev_share, cur_share - prev_share AS focus_delta_pp, prev_share - cur_share AS rival_delta_pp FROM s"""
)

_WEEKLY_SHARE = """weekly_share AS (
  SELECT week, focus_trips, rival_trips, focus_trips + rival_trips AS total,
    focus_trips / NULLIF(focus_trips + rival_trips, 0) * 100 AS focus_pct
  FROM (
    SELECT CAST(date_trunc('week', request_date) AS DATE) AS week,
      CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) AS BIGINT) AS focus_trips,
      CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) AS BIGINT) AS rival_trips
    FROM both5 GROUP BY 1
  )
)"""

WEEKLY_SHARE = _with(*_REPORT, _WEEKLY_SHARE) + "SELECT * FROM weekly_share"

LATEST_WEEKLY_SHARE = (
    _with(*_REPORT, _WEEKLY_SHARE)
    + "SELECT week, focus_pct FROM weekly_share WHERE focus_pct IS NOT NULL ORDER BY week DESC LIMIT 1"
)

BOROUGH_PROVIDER_SHARE = (
    _with(*_REPORT)
    + """SELECT Borough, provider, trip_count, CAST(sum(trip_count) OVER (PARTITION BY Borough) AS BIGINT) AS total,
  trip_count / NULLIF(sum(trip_count) OVER (PARTITION BY Borough), 0) * 100 AS share
FROM (SELECT Borough, provider, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM both5 GROUP BY 1, 2)"""
)

WAIT_GAP = (
    _with(*_REPORT)
    + f""", cells AS (
  SELECT day_of_week, request_hour,
    sum(wait_time_sum) FILTER (WHERE provider = 'Uber') / NULLIF(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) / 60 AS focus_wait,
    sum(wait_time_sum) FILTER (WHERE provider = 'Lyft') / NULLIF(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) / 60 AS rival_wait
  FROM both5 GROUP BY 1, 2
), g AS (
  SELECT g.day_of_week, g.request_hour, c.focus_wait, c.rival_wait,
    CASE WHEN c.focus_wait IS NOT NULL AND c.rival_wait IS NOT NULL THEN c.focus_wait - c.rival_wait ELSE 0.0 END AS gap
  FROM ({_GRID}) g LEFT JOIN cells c USING (day_of_week, request_hour)
)
SELECT *, greatest(max(abs(gap)) OVER (), 0.5) AS abs_max FROM g"""
)

FARE_WAIT_BY_BOROUGH = (
    _with(*_REPORT)
    + """SELECT Borough, provider, CAST(sum(trip_count) AS BIGINT) AS trips, sum(base_fare_sum) AS fare_sum,
  sum(wait_time_sum) AS wait_sum, sum(base_fare_sum) / NULLIF(sum(trip_count), 0) AS avg_fare,
  sum(wait_time_sum) / NULLIF(sum(trip_count), 0) / 60 AS avg_wait_min
FROM both5 GROUP BY 1, 2"""
)

MONTHLY_BOROUGH_SHARE = (
    _with(*_REPORT)
    + """SELECT month, Borough, trip_count, total, trip_count / NULLIF(total, 0) * 100 AS focus_pct FROM (
  SELECT *, CAST(sum(trip_count) OVER (PARTITION BY month, Borough) AS BIGINT) AS total FROM (
    SELECT CAST(date_trunc('month', request_date) AS DATE) AS month, Borough, provider,
      CAST(sum(trip_count) AS BIGINT) AS trip_count
    FROM both5 GROUP BY 1, 2, 3
  )
) WHERE provider = 'Uber'"""
)

TRIP_PROFILE = (
    _with(*_REPORT)
    + """SELECT Borough, provider, trips, miles_sum, driver_pay_sum, fare_sum, airport_trips,
  miles_sum / NULLIF(trips, 0) AS avg_miles, driver_pay_sum / NULLIF(fare_sum, 0) * 100 AS driver_ratio,
  airport_trips / NULLIF(trips, 0) * 100 AS airport_pct
FROM (
  SELECT Borough, provider, CAST(sum(trip_count) AS BIGINT) AS trips, sum(trip_miles_sum) AS miles_sum,
    sum(driver_pay_sum) AS driver_pay_sum, sum(base_fare_sum) AS fare_sum,
    CAST(sum(airport_trips) AS BIGINT) AS airport_trips
  FROM both5 GROUP BY 1, 2
)"""
)

_ZONE_SHARE = """zone_share AS (
  SELECT PULocationID, Zone, Borough, focus_trips, rival_trips, focus_trips + rival_trips AS total,
    CASE WHEN focus_trips + rival_trips > 0 THEN focus_trips / (focus_trips + rival_trips) * 100 ELSE 50.0 END AS focus_pct
  FROM (
    SELECT PULocationID, any_value(Zone) AS Zone, any_value(Borough) AS Borough,
      CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Uber'), 0) AS BIGINT) AS focus_trips,
      CAST(coalesce(sum(trip_count) FILTER (WHERE provider = 'Lyft'), 0) AS BIGINT) AS rival_trips
    FROM summary WHERE Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') GROUP BY 1
  )
)"""

ZONE_SHARE = _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY, _ZONE_SHARE) + "SELECT * FROM zone_share"

ZONE_SHARE_MAP = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY, _ZONE_SHARE)
    + "SELECT z.*, s.geometry FROM zone_share z JOIN zone_shapes s ON z.PULocationID = CAST(s.id AS BIGINT)"
)

_ZONE_VOLUME = """zone_volume AS (
  SELECT LocationID, Zone, Borough, trip_count FROM summary
  WHERE provider = 'Uber' AND Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
)"""

ZONE_VOLUME = _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY, _ZONE_VOLUME) + "SELECT * FROM zone_volume"

ZONE_VOLUME_MAP = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY, _ZONE_VOLUME)
    + "SELECT v.*, s.geometry FROM zone_volume v JOIN zone_shapes s ON v.LocationID = CAST(s.id AS BIGINT)"
)

TOP_ZONES_BY_BOROUGH = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT, CTE_SUMMARY)
    + """SELECT Borough, CAST(rnk AS INTEGER) AS rank, PULocationID, Zone, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY Borough ORDER BY trips DESC, PULocationID) AS rnk FROM (
    SELECT Borough, PULocationID, any_value(Zone) AS Zone, CAST(sum(trip_count) AS BIGINT) AS trips
    FROM summary WHERE Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') GROUP BY 1, 2
  )
) WHERE rnk <= 10"""
)

ZONE_WEEKLY_SHARE = (
    _with(CTE_TRIPS, CTE_KEPT)
    + """SELECT PULocationID, week, focus_trips, rival_trips, focus_trips + rival_trips AS total,
  focus_trips / (focus_trips + rival_trips) * 100 AS focus_pct
FROM (
  SELECT PULocationID, CAST(date_trunc('week', CAST(request_datetime AS DATE)) AS DATE) AS week,
    count(*) FILTER (WHERE provider = 'Uber') AS focus_trips, count(*) FILTER (WHERE provider = 'Lyft') AS rival_trips
  FROM kept WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2
)"""
)

AIRPORT_TRIP_SHARE_BY_ZONE = (
    _with(CTE_TRIPS, CTE_ZONES, CTE_KEPT)
    + """SELECT c.PULocationID, c.provider, coalesce(z.Borough, 'Unknown') AS Borough, coalesce(z.Zone, 'Unknown') AS Zone,
  c.trips, c.airport_trips, c.airport_trips / c.trips * 100 AS airport_pct
FROM (
  SELECT PULocationID, provider, count(*) AS trips, count(*) FILTER (WHERE airport_fee > 0) AS airport_trips
  FROM kept WHERE PULocationID IS NOT NULL GROUP BY 1, 2
) c LEFT JOIN zones z ON c.PULocationID = z.LocationID"""
)

BOROUGH_FLOWS = (
    _with(CTE_ZONES)
    + """SELECT month, pickup_borough, dropoff_borough, provider, trips,
  trips / sum(trips) OVER (PARTITION BY month, pickup_borough, provider) * 100 AS share_of_pickups
FROM (
  SELECT CAST(date_trunc('month', CAST(t.request_datetime AS DATE)) AS DATE) AS month,
    coalesce(p.Borough, 'Unknown') AS pickup_borough, coalesce(d.Borough, 'Unknown') AS dropoff_borough,
    CASE t.hvfhs_license_num WHEN 'HV0003' THEN 'Uber' ELSE 'Lyft' END AS provider, count(*) AS trips
  FROM fhvhv_trips t
  LEFT JOIN zones p ON t.PULocationID = p.LocationID
  LEFT JOIN zones d ON t.DOLocationID = d.LocationID
  WHERE t.hvfhs_license_num IN ('HV0003', 'HV0005') AND t.request_datetime IS NOT NULL
  GROUP BY 1, 2, 3, 4
)"""
)

DROPOFF_ZONE_VOLUME = (
    _with(CTE_ZONES)
    + """SELECT c.DOLocationID, c.provider, c.trip_count,
  coalesce(z.Borough, 'Unknown') AS Borough, coalesce(z.Zone, 'Unknown') AS Zone
FROM (
  SELECT DOLocationID, CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' ELSE 'Lyft' END AS provider,
    count(*) AS trip_count
  FROM fhvhv_trips
  WHERE hvfhs_license_num IN ('HV0003', 'HV0005') AND DOLocationID IS NOT NULL
  GROUP BY 1, 2
) c LEFT JOIN zones z ON c.DOLocationID = z.LocationID"""
)

CONGESTION_TRIP_SHARE = (
    _with(CTE_TRIPS, CTE_KEPT)
    + """SELECT month, PULocationID, provider, trips, congestion_trips,
  congestion_trips / NULLIF(trips, 0) * 100 AS congestion_pct
FROM (
  SELECT CAST(date_trunc('month', CAST(request_datetime AS DATE)) AS DATE) AS month, PULocationID, provider,
    count(*) AS trips, count(*) FILTER (WHERE congestion_surcharge > 0) AS congestion_trips
  FROM kept WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL
  GROUP BY 1, 2, 3
)"""
)

ZONE_CHANGE = (
    _with(*_BASE, CTE_PERIOD)
    + """SELECT PULocationID, provider, cur, prev, (cur - prev) / NULLIF(prev, 0) * 100 AS pct FROM (
  SELECT PULocationID, provider,
    count(*) FILTER (WHERE d BETWEEN p.cur_start AND p.cur_end) AS cur,
    count(*) FILTER (WHERE d BETWEEN p.prv_start AND p.prv_end) AS prev
  FROM (SELECT *, CAST(request_datetime AS DATE) AS d FROM kept
        WHERE request_datetime IS NOT NULL AND PULocationID IS NOT NULL) k CROSS JOIN period p
  GROUP BY 1, 2
) WHERE cur > 0 OR prev > 0"""
)

# ---- demand drivers ----------------------------------------------------------------------

_DEMAND = (*_REPORT, CTE_WEATHER, CTE_HOLIDAYS, CTE_RIDES_WEATHER)

DAILY_WEATHER_RIDES = _with(*_DEMAND) + "SELECT * FROM rides_weather"

WEATHER_GAPS = (
    _with(*_REPORT, CTE_WEATHER)
    + """SELECT d.date, w.date IS NOT NULL AS has_row, w.precip_mm IS NULL AS missing_precip,
  w.temp_c IS NULL AS missing_temp, w.snow_cm IS NULL AS missing_snow
FROM (SELECT CAST(unnest(generate_series(min_date, max_date, INTERVAL 1 DAY)) AS DATE) AS date FROM period) d
LEFT JOIN weather w ON d.date = w.date
WHERE w.date IS NULL OR w.precip_mm IS NULL OR w.temp_c IS NULL OR w.snow_cm IS NULL"""
)


def _fit(x: str, where: str, verdict: str | None, min_n: int = 2, source: str = "rides_weather", y: str = "trips") -> str:
    v = f", {verdict} AS verdict" if verdict else ""
    return f"""SELECT n, slope, intercept, r, r * r AS r2, x_min, x_max{v} FROM (
  SELECT regr_count({y}, {x}) AS n, regr_slope({y}, {x}) AS slope, regr_intercept({y}, {x}) AS intercept,
    regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0) AS r,
    min({x}) AS x_min, max({x}) AS x_max
  FROM {source} WHERE {where}
) WHERE n >= {min_n}"""


_TEMP_VERDICT = "CASE WHEN r IS NULL THEN NULL WHEN r * r <= 0.1 THEN 'weak' WHEN r > 0 THEN 'positive' ELSE 'negative' END"

TEMPERATURE_EFFECT = _with(*_DEMAND) + _fit("temp_c", "temp_c IS NOT NULL AND precip_mm IS NOT NULL", _TEMP_VERDICT)

TEMPERATURE_TREND_LINE = (
    _with(*_DEMAND, "fit AS (" + _fit("temp_c", "temp_c IS NOT NULL AND precip_mm IS NOT NULL", None) + ")")
    + """SELECT CAST(i AS INTEGER) AS i, x_min + i * (x_max - x_min) / 99 AS x,
  slope * (x_min + i * (x_max - x_min) / 99) + intercept AS y
FROM fit JOIN (SELECT unnest(range(100)) AS i) s ON true"""
)

RAIN_EFFECT = _with(*_DEMAND) + _fit(
    "precip_mm",
    "temp_c IS NOT NULL AND precip_mm IS NOT NULL",
    "CASE WHEN r > 0 THEN 'positive' WHEN r IS NOT NULL THEN 'negative' END",
)

SNOW_IMPACT = (
    _with(*_DEMAND)
    + """SELECT avg_snow, avg_no_snow,
  CASE WHEN avg_snow IS NOT NULL AND avg_no_snow > 0 THEN (avg_snow - avg_no_snow) / avg_no_snow * 100 END AS impact_pct,
  snow_days
FROM (
  SELECT avg(trips) FILTER (WHERE snow_cm > 0.5) AS avg_snow, avg(trips) FILTER (WHERE snow_cm <= 0.5) AS avg_no_snow,
    count(*) FILTER (WHERE snow_cm > 0.5) AS snow_days, count(*) AS n
  FROM rides_weather WHERE snow_cm IS NOT NULL
) WHERE n > 0"""
)

WEEKLY_PRECIPITATION = (
    _with(*_REPORT, CTE_WEATHER)
    + """SELECT CAST(date_trunc('week', date) AS DATE) AS week, coalesce(sum(precip_mm), 0.0) AS precip_mm
FROM weather WHERE date BETWEEN (SELECT min_date FROM period) AND (SELECT max_date FROM period) GROUP BY 1"""
)

WEEKDAY_BASELINE = _with(*_DEMAND, CTE_BASELINE) + "SELECT day_of_week, baseline, days FROM baseline"

HOLIDAY_IMPACT = (
    _with(*_DEMAND, CTE_BASELINE)
    + f"""SELECT name, date, dow, actual, baseline, pct,
  CAST(row_number() OVER (ORDER BY pct, date, name) AS INTEGER) AS position
FROM (
  SELECT h.name, h.date, {_DOW}[isodow(h.date)] AS dow, d.trips AS actual, b.baseline,
    (d.trips - b.baseline) / b.baseline * 100 AS pct
  FROM holidays h JOIN daily_uber d ON d.request_date = h.date
  JOIN baseline b ON b.day_of_week = isodow(h.date) - 1
  WHERE b.baseline <> 0
)"""
)

WEEKDAY_DISTRIBUTION = (
    _with(*_REPORT)
    + f""", v AS (
  SELECT isodow(request_date) - 1 AS day_of_week, trips,
    row_number() OVER (PARTITION BY isodow(request_date) ORDER BY trips) - 1 AS k,
    count(*) OVER (PARTITION BY isodow(request_date)) AS n
  FROM daily_uber
), pos AS (
  SELECT DISTINCT day_of_week, n, q, least(greatest(n * q - 0.5, 0), n - 1) AS p
  FROM v JOIN (SELECT unnest([0.25, 0.5, 0.75]) AS q) qs ON true
), qv AS (
  SELECT pos.day_of_week, pos.q,
    max(v.trips) FILTER (WHERE v.k = floor(pos.p)) +
      (pos.p - floor(pos.p)) * (max(v.trips) FILTER (WHERE v.k = ceil(pos.p)) - max(v.trips) FILTER (WHERE v.k = floor(pos.p))) AS val
  FROM pos JOIN v ON v.day_of_week = pos.day_of_week GROUP BY pos.day_of_week, pos.q, pos.p
), box AS (
  SELECT day_of_week, max(val) FILTER (WHERE q = 0.25) AS q1, max(val) FILTER (WHERE q = 0.5) AS median,
    max(val) FILTER (WHERE q = 0.75) AS q3 FROM qv GROUP BY 1
), wh AS (
  SELECT b.day_of_week, b.q1, b.median, b.q3,
    min(v.trips) FILTER (WHERE v.trips >= b.q1 - 1.5 * (b.q3 - b.q1)) AS whisker_low,
    max(v.trips) FILTER (WHERE v.trips <= b.q3 + 1.5 * (b.q3 - b.q1)) AS whisker_high,
    count(*) AS n, avg(v.trips) AS mean, min(v.trips) AS min, max(v.trips) AS max
  FROM box b JOIN v ON v.day_of_week = b.day_of_week GROUP BY 1, 2, 3, 4
)
SELECT CAST(wh.day_of_week AS INTEGER) AS day_of_week, {_DOW}[wh.day_of_week + 1] AS dow, wh.n, wh.mean, wh.min,
  wh.q1, wh.median, wh.q3, wh.max, wh.whisker_low, wh.whisker_high,
  (SELECT count(*) FROM v WHERE v.day_of_week = wh.day_of_week
     AND (v.trips < wh.whisker_low OR v.trips > wh.whisker_high)) AS n_outliers
FROM wh"""
)

_SEARCH_RIDES = """search_rides AS (
  SELECT w.week, s.uber AS interest, w.trips FROM (
    SELECT CAST(date_trunc('week', request_date) AS DATE) AS week, CAST(sum(trip_count) AS BIGINT) AS trips
    FROM uber_all GROUP BY 1
  ) w JOIN (
    SELECT CAST(date_trunc('week', date + 1) AS DATE) AS week, uber FROM search_trends WHERE uber IS NOT NULL
  ) s ON w.week = s.week
)"""

WEEKLY_SEARCH_RIDES = _with(*_REPORT, _SEARCH_RIDES) + "SELECT week, interest, trips FROM search_rides"

SEARCH_EFFECT = _with(*_REPORT, _SEARCH_RIDES) + _fit("interest", "true", None, min_n=6, source="search_rides")

# Queries whose final result equals another's by definition.
STREAMING_TRIP_CUBE = TRIP_CUBE
CUBE_MONTHLY_UPSERT = TRIP_CUBE
STREAMING_ZONE_SUMMARY = ZONE_SUMMARY
ZONE_SUMMARY_UPSERT = ZONE_SUMMARY


def reference_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "trip_scan": TRIP_SCAN,
        "zone_lookup_clean": ZONE_LOOKUP_CLEAN,
        "weather_daily": WEATHER_DAILY,
        "search_interest_weekly": SEARCH_INTEREST_WEEKLY,
        "holiday_calendar": HOLIDAY_CALENDAR,
        "zone_shapes_table": ZONE_SHAPES_TABLE,
        "build_trip_cube": TRIP_CUBE,
        "build_zone_summary": ZONE_SUMMARY,
        "cube_load_audit": CUBE_LOAD_AUDIT,
        "zone_summary_audit": ZONE_SUMMARY_AUDIT,
        "cube_monthly_upsert": CUBE_MONTHLY_UPSERT,
        "zone_summary_upsert": ZONE_SUMMARY_UPSERT,
        "streaming_trip_cube": STREAMING_TRIP_CUBE,
        "streaming_zone_summary": STREAMING_ZONE_SUMMARY,
        "zone_daily_cube": ZONE_DAILY_CUBE,
        "file_load_report": FILE_LOAD_REPORT,
        "trip_quarantine": TRIP_QUARANTINE,
        "duplicate_trip_report": DUPLICATE_TRIP_REPORT,
        "fare_per_mile_capped": FARE_PER_MILE_CAPPED,
        "late_row_report": LATE_ROW_REPORT,
        "zone_hourly_wait": ZONE_HOURLY_WAIT,
        "fare_per_mile_by_borough": FARE_PER_MILE_BY_BOROUGH,
        "driver_arrival_wait": DRIVER_ARRIVAL_WAIT,
        "reporting_period": REPORTING_PERIOD,
        "daily_metrics": DAILY_METRICS,
        "daily_metrics_by_borough": DAILY_METRICS_BY_BOROUGH,
        "weekly_metrics": WEEKLY_METRICS,
        "kpi_change": KPI_CHANGE,
        "kpi_change_by_borough": KPI_CHANGE_BY_BOROUGH,
        "demand_heatmap": DEMAND_HEATMAP,
        "demand_heatmap_by_borough": DEMAND_HEATMAP_BY_BOROUGH,
        "weekday_comparison": WEEKDAY_COMPARISON,
        "borough_change": BOROUGH_CHANGE,
        "airport_rate_by_borough": AIRPORT_RATE_BY_BOROUGH,
        "shared_rate_by_borough": SHARED_RATE_BY_BOROUGH,
        "weekly_volume_trend": WEEKLY_VOLUME_TREND,
        "weekly_forecast": WEEKLY_FORECAST,
        "rolling_volume_by_borough": ROLLING_VOLUME_BY_BOROUGH,
        "weekly_forecast_by_borough": WEEKLY_FORECAST_BY_BOROUGH,
        "trip_speed_by_hour": TRIP_SPEED_BY_HOUR,
        "tips_congestion_monthly": TIPS_CONGESTION_MONTHLY,
        "driver_pay_per_hour": DRIVER_PAY_PER_HOUR,
        "monthly_volume": MONTHLY_VOLUME,
        "monthly_operations": MONTHLY_OPERATIONS,
        "segment_mix": SEGMENT_MIX,
        "segment_wait_by_borough": SEGMENT_WAIT_BY_BOROUGH,
        "provider_share": PROVIDER_SHARE,
        "share_change": SHARE_CHANGE,
        "weekly_share": WEEKLY_SHARE,
        "latest_weekly_share": LATEST_WEEKLY_SHARE,
        "borough_provider_share": BOROUGH_PROVIDER_SHARE,
        "wait_gap": WAIT_GAP,
        "fare_wait_by_borough": FARE_WAIT_BY_BOROUGH,
        "monthly_borough_share": MONTHLY_BOROUGH_SHARE,
        "trip_profile": TRIP_PROFILE,
        "zone_share": ZONE_SHARE,
        "zone_share_map": ZONE_SHARE_MAP,
        "zone_volume": ZONE_VOLUME,
        "zone_volume_map": ZONE_VOLUME_MAP,
        "top_zones_by_borough": TOP_ZONES_BY_BOROUGH,
        "zone_weekly_share": ZONE_WEEKLY_SHARE,
        "zone_change": ZONE_CHANGE,
        "airport_trip_share_by_zone": AIRPORT_TRIP_SHARE_BY_ZONE,
        "borough_flows": BOROUGH_FLOWS,
        "dropoff_zone_volume": DROPOFF_ZONE_VOLUME,
        "congestion_trip_share": CONGESTION_TRIP_SHARE,
        "daily_weather_rides": DAILY_WEATHER_RIDES,
        "weather_gaps": WEATHER_GAPS,
        "temperature_effect": TEMPERATURE_EFFECT,
        "temperature_trend_line": TEMPERATURE_TREND_LINE,
        "rain_effect": RAIN_EFFECT,
        "snow_impact": SNOW_IMPACT,
        "weekly_precipitation": WEEKLY_PRECIPITATION,
        "weekday_baseline": WEEKDAY_BASELINE,
        "holiday_impact": HOLIDAY_IMPACT,
        "weekday_distribution": WEEKDAY_DISTRIBUTION,
        "weekly_search_rides": WEEKLY_SEARCH_RIDES,
        "search_effect": SEARCH_EFFECT,
    }
