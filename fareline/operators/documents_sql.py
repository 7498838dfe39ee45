"""Reference SQL (DuckDB dialect) for the nested trip documents and their queries.

Statements run over the delivered tables registered as views under their own
names and build on :mod:`fareline.operators.star_sql`.
"""

from __future__ import annotations

from fareline.operators.star_sql import STAR_CTES_SQL

_DOCS_CTE = """, docs AS (
    SELECT tr.id AS trip_id, v.name AS vendor,
           struct_pack(datetime := t.pickup_ts, location := struct_pack(borough := pl.borough, zone := pl.zone)) AS pickup,
           struct_pack(datetime := t.dropoff_ts, location := struct_pack(borough := dl.borough, zone := dl.zone)) AS dropoff,
           tr.fareamount AS fare, tr.tipamount AS tip, p.description AS payment_type
    FROM trip tr JOIN trip_time t ON tr.id = t.tripid
    LEFT JOIN vendor v ON tr.vendor = v.id
    LEFT JOIN payment p ON tr.paymenttype = p.id
    LEFT JOIN location pl ON tr.pickuplocation = pl.id
    LEFT JOIN location dl ON tr.dropofflocation = dl.id
)"""

TRIP_DOCUMENTS_SQL = STAR_CTES_SQL + _DOCS_CTE + "\nSELECT * FROM docs"

DOCUMENT_ZONE_ACTIVITY_SQL = STAR_CTES_SQL + _DOCS_CTE + """, stops AS (
    SELECT pickup.location.borough AS borough, pickup.location.zone AS zone, 1 AS p, 0 AS d FROM docs
    UNION ALL SELECT dropoff.location.borough, dropoff.location.zone, 0, 1 FROM docs
)
SELECT borough, zone, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs
FROM stops GROUP BY borough, zone"""

#: Documents picked up at an airport zone in the first half of 2023.
FIND_DOCUMENTS_SQL = STAR_CTES_SQL + _DOCS_CTE + """
SELECT * FROM docs
WHERE pickup.location.zone IN (SELECT Zone FROM zone_lookup WHERE service_zone = 'Airports' AND Zone IS NOT NULL)
  AND pickup.datetime >= TIMESTAMP '2023-01-01 00:00:00' AND pickup.datetime < TIMESTAMP '2023-07-01 00:00:00'"""
