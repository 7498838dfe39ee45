"""Reference SQL (DuckDB dialect) for the stored forms of the trip table.

Statements run over the delivered tables registered as views under their own
names and build on :mod:`fareline.operators.star_sql`.
"""

from __future__ import annotations

from fareline.operators.star_sql import STAR_CTES_SQL

_WHOLE = "CAST(round_even({c}, 0) AS DECIMAL(12,2)) AS {c}"
_TRUNC_INT = "CAST(trunc({c}) AS INTEGER) AS {c}"

#: The trip table in the legacy whole-number form.
EXPORT_STAR_CSV_SQL = STAR_CTES_SQL + "\nSELECT id, " + ", ".join(
    [
        _TRUNC_INT.format(c="passengercount"),
        _WHOLE.format(c="tripdistance"),
        "storeandfwdflag",
        _WHOLE.format(c="fareamount"),
        _WHOLE.format(c="extra"),
        _WHOLE.format(c="mtatax"),
        "CAST(trunc(improvementsurcharge) AS DECIMAL(12,2)) AS improvementsurcharge",
        _WHOLE.format(c="tipamount"),
        _WHOLE.format(c="tollsamount"),
        _WHOLE.format(c="totalamount"),
        _WHOLE.format(c="congestionsurcharge"),
        _WHOLE.format(c="airportfee"),
        _TRUNC_INT.format(c="vendor"),
        _TRUNC_INT.format(c="paymenttype"),
        _TRUNC_INT.format(c="ratecode"),
        _TRUNC_INT.format(c="pickuplocation"),
        _TRUNC_INT.format(c="dropofflocation"),
    ]
) + " FROM trip"

LOAD_TYPED_CSV_SQL = EXPORT_STAR_CSV_SQL

WRITE_CLUSTERED_TRIPS_SQL = STAR_CTES_SQL + "\nSELECT * FROM trip"

#: Every kept delivered row once, with its trip columns and raw timestamps.
INCREMENTAL_INGEST_SQL = STAR_CTES_SQL + """
SELECT k.file_name, k.row_in_file, t.passengercount, t.tripdistance, t.storeandfwdflag, t.fareamount, t.extra,
       t.mtatax, t.improvementsurcharge, t.tipamount, t.tollsamount, t.totalamount, t.congestionsurcharge,
       t.airportfee, t.vendor, t.paymenttype, t.ratecode, t.pickuplocation, t.dropofflocation,
       k.tpep_pickup_datetime AS pickup_ts, k.tpep_dropoff_datetime AS dropoff_ts
FROM keyed k JOIN trip t ON k.id = t.id"""

UPSERT_DELIVERY_FILE_SQL = INCREMENTAL_INGEST_SQL
