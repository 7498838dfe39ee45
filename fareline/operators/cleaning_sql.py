"""Reference SQL (DuckDB dialect) for the cleaning rules, key checks and cascade.

Statements run over the delivered tables registered as views under their own
names; they build on the star definitions of :mod:`fareline.operators.star_sql`.
"""

from __future__ import annotations

from fareline.operators.star_sql import STAR_CTES_SQL

_CLEAN_CTES = """, loc1 AS (
    SELECT * FROM location WHERE borough IS NOT NULL AND zone IS NOT NULL
), loc2 AS (
    SELECT * FROM loc1 l WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT borough, zone FROM loc1 GROUP BY borough, zone HAVING count(*) > 1) d
        WHERE d.borough = l.borough AND d.zone = l.zone)
), time1 AS (
    SELECT * FROM trip_time WHERE NOT coalesce(dropoff_ts < pickup_ts, false)
), trip1 AS (
    SELECT * FROM trip WHERE NOT coalesce(passengercount < 1 OR tripdistance < 0 OR fareamount < 0, false)
), trip2 AS (
    SELECT * FROM trip1 t
    WHERE (t.pickuplocation IS NULL OR t.pickuplocation IN (SELECT id FROM loc2))
      AND (t.dropofflocation IS NULL OR t.dropofflocation IN (SELECT id FROM loc2))
), time2 AS (
    SELECT * FROM time1 WHERE tripid IN (SELECT id FROM trip2)
)"""

DROP_NULL_LOCATIONS_SQL = STAR_CTES_SQL + """
SELECT * FROM location WHERE borough IS NOT NULL AND zone IS NOT NULL"""

DROP_DUPLICATE_ZONES_SQL = STAR_CTES_SQL + """
SELECT * FROM location l WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT borough, zone FROM location WHERE borough IS NOT NULL AND zone IS NOT NULL
                   GROUP BY borough, zone HAVING count(*) > 1) d
    WHERE d.borough = l.borough AND d.zone = l.zone)"""

DROP_INVERTED_TIMES_SQL = STAR_CTES_SQL + """
SELECT * FROM trip_time WHERE NOT coalesce(dropoff_ts < pickup_ts, false)"""

DROP_INVALID_TRIPS_SQL = STAR_CTES_SQL + """
SELECT * FROM trip WHERE NOT coalesce(passengercount < 1 OR tripdistance < 0 OR fareamount < 0, false)"""

DROP_OUTLIERS_SQL = STAR_CTES_SQL + """
SELECT * FROM trip WHERE fareamount > 0 AND tripdistance <= 100"""

CLEAN_WITH_AUDIT_SQL = STAR_CTES_SQL + _CLEAN_CTES + """, audit AS (
    SELECT 'null_locations' AS rule, 'location' AS table_name,
           CAST((SELECT count(*) FROM location) - (SELECT count(*) FROM loc1) AS BIGINT) AS deleted
    UNION ALL SELECT 'duplicate_zones', 'location', (SELECT count(*) FROM loc1) - (SELECT count(*) FROM loc2)
    UNION ALL SELECT 'inverted_times', 'trip_time', (SELECT count(*) FROM trip_time) - (SELECT count(*) FROM time1)
    UNION ALL SELECT 'invalid_trips', 'trip', (SELECT count(*) FROM trip) - (SELECT count(*) FROM trip1)
)
SELECT rule, table_name, CAST(deleted AS BIGINT) AS deleted FROM audit
UNION ALL SELECT 'total', NULL, CAST(sum(deleted) AS BIGINT) FROM audit"""

CHECK_PRIMARY_KEYS_SQL = STAR_CTES_SQL + """, keys AS (
    SELECT 'trip' AS table_name, CAST(id AS BIGINT) AS key_value FROM trip
    UNION ALL SELECT 'location', id FROM location
    UNION ALL SELECT 'ratecode', id FROM ratecode
    UNION ALL SELECT 'payment', id FROM payment
    UNION ALL SELECT 'vendor', id FROM vendor
)
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS n FROM keys
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS_SQL = STAR_CTES_SQL + """
SELECT 'trip.vendor' AS reference, id AS row_id, CAST(vendor AS BIGINT) AS value FROM trip
 WHERE vendor IS NOT NULL AND vendor NOT IN (SELECT id FROM vendor)
UNION ALL SELECT 'trip.paymenttype', id, paymenttype FROM trip
 WHERE paymenttype IS NOT NULL AND paymenttype NOT IN (SELECT id FROM payment)
UNION ALL SELECT 'trip.ratecode', id, ratecode FROM trip
 WHERE ratecode IS NOT NULL AND ratecode NOT IN (SELECT id FROM ratecode)
UNION ALL SELECT 'trip.pickuplocation', id, pickuplocation FROM trip
 WHERE pickuplocation IS NOT NULL AND pickuplocation NOT IN (SELECT id FROM location WHERE id IS NOT NULL)
UNION ALL SELECT 'trip.dropofflocation', id, dropofflocation FROM trip
 WHERE dropofflocation IS NOT NULL AND dropofflocation NOT IN (SELECT id FROM location WHERE id IS NOT NULL)
UNION ALL SELECT 'trip_time.tripid', tripid, tripid FROM trip_time
 WHERE tripid IS NOT NULL AND tripid NOT IN (SELECT id FROM trip)"""

CASCADE_DELETES_SQL = STAR_CTES_SQL + _CLEAN_CTES + """
SELECT * FROM trip2"""

CLEANED_MONTHLY_TREND_SQL = STAR_CTES_SQL + _CLEAN_CTES + """
SELECT CAST(date_trunc('month', t.pickupdate) AS DATE) AS monthyear, CAST(count(*) AS BIGINT) AS tripcount,
       CAST(sum(tr.totalamount) AS DECIMAL(22,2)) AS totalrevenue,
       CAST(sum(tr.tipamount) AS DOUBLE) / count(tr.tipamount) AS avgtipamount
FROM trip2 tr JOIN time2 t ON t.tripid = tr.id
GROUP BY 1 ORDER BY 1"""

CLEANED_TOP_ROUTES_SQL = STAR_CTES_SQL + _CLEAN_CTES + """
SELECT o.zone AS originzone, d.zone AS destzone, CAST(sum(tr.totalamount) AS DECIMAL(22,2)) AS totalrevenue
FROM trip2 tr JOIN loc2 o ON tr.pickuplocation = o.id JOIN loc2 d ON tr.dropofflocation = d.id
GROUP BY o.zone, d.zone
ORDER BY totalrevenue DESC, originzone ASC NULLS FIRST, destzone ASC NULLS FIRST
LIMIT 10"""
