"""Reference SQL (DuckDB dialect) for the pricing, balance and delivery reports."""

from __future__ import annotations

from fareline import schema as S
from fareline.operators.star_sql import STAR_CTES_SQL

FARE_PER_MILE_BY_ZONE_SQL = STAR_CTES_SQL + """
SELECT t.pickuplocation, l.zone, count(*) AS tripcount,
       avg(CAST(t.fareamount AS DOUBLE) / CAST(t.tripdistance AS DOUBLE)) AS avgfarepermile
FROM trip t JOIN location l ON l.id = t.pickuplocation WHERE t.tripdistance > 0 GROUP BY ALL"""

ZONE_HOURLY_BALANCE_SQL = STAR_CTES_SQL + """, stops AS (
    SELECT t.pickuplocation AS location, m.pickup_ts AS ts, 1 AS p, 0 AS d FROM trip t JOIN trip_time m ON m.tripid = t.id
    UNION ALL
    SELECT t.dropofflocation, m.dropoff_ts, 0, 1 FROM trip t JOIN trip_time m ON m.tripid = t.id)
SELECT s.location, CASE WHEN isodow(s.ts) > 5 THEN 'weekend' ELSE 'weekday' END AS daytype, hour(s.ts) AS hour, l.zone,
       sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs, (sum(d) - sum(p))::BIGINT AS balance
FROM stops s JOIN location l ON l.id = s.location GROUP BY ALL"""

FARE_DISTRIBUTION_SQL = STAR_CTES_SQL + """, fares AS (
    SELECT l.borough, t.fareamount AS fare FROM trip t JOIN location l ON l.id = t.pickuplocation)
SELECT borough, count(*) AS tripcount, min(fare) AS minfare, quantile_disc(fare, 0.05) AS p05, quantile_disc(fare, 0.25) AS p25,
       quantile_disc(fare, 0.5) AS p50, quantile_disc(fare, 0.75) AS p75, quantile_disc(fare, 0.95) AS p95, max(fare) AS maxfare
FROM fares GROUP BY borough"""

CHARGE_MISMATCH_SQL = """WITH cents AS (
    SELECT DISTINCT file_name, row_in_file, CAST(total_amount AS DECIMAL(12,2)) AS total,
           CAST(CAST(fare_amount AS DECIMAL(12,2)) + CAST(extra AS DECIMAL(12,2)) + CAST(mta_tax AS DECIMAL(12,2))
                + CAST(tip_amount AS DECIMAL(12,2)) + CAST(tolls_amount AS DECIMAL(12,2))
                + CAST(improvement_surcharge AS DECIMAL(12,2)) + CAST(congestion_surcharge AS DECIMAL(12,2))
                + CAST(Airport_fee AS DECIMAL(12,2)) AS DECIMAL(14,2)) AS charges
    FROM taxi_trips)
SELECT *, CAST(total - charges AS DECIMAL(14,2)) AS difference FROM cents WHERE total <> charges"""

LATE_DELIVERY_SQL = """WITH picked AS (
    SELECT DISTINCT file_name, row_in_file, CAST(tpep_pickup_datetime AS DATE) AS day FROM taxi_trips
    UNION SELECT file_name, row_in_file, CAST(tpep_pickup_datetime AS DATE) FROM taxi_trips_legacy
), months AS (
    SELECT *, CAST(regexp_extract(file_name, '[0-9]{4}-[0-9]{2}') || '-01' AS DATE) AS first FROM picked)
SELECT file_name, CAST(CASE WHEN day < first THEN first - day ELSE last_day(first) - day END AS INTEGER) AS dayslate,
       count(*) AS rowcount
FROM months WHERE day < first OR day > last_day(first) GROUP BY ALL"""

RIDE = [f"t.{name}" for name in S.TRIP_COLUMN_NAMES if name != "id"]

DROP_DOUBLE_METERED_SQL = STAR_CTES_SQL + f"""
SELECT t.* FROM trip t JOIN trip_time m ON m.tripid = t.id
QUALIFY row_number() OVER (PARTITION BY m.pickup_ts, m.dropoff_ts, {", ".join(RIDE)} ORDER BY t.id) = 1"""
