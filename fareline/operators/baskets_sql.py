"""Reference SQL (DuckDB dialect) for binned trips, baskets and the first mining levels.

Statements run over the delivered tables registered as views under their own
names and build on :mod:`fareline.operators.star_sql`.
"""

from __future__ import annotations

from fareline.operators.star_sql import STAR_CTES_SQL


def _bins(col: str, bins: list[tuple[str, str, str | None]]) -> str:
    arms = []
    for label, lower, upper in bins:
        cond = f"{col} >= {lower}" + (f" AND {col} < {upper}" if upper is not None else "")
        arms.append(f"WHEN {cond} THEN '{label}'")
    return f"CASE WHEN {col} IS NULL THEN NULL {' '.join(arms)} ELSE 'other' END"


_AMOUNT = [("<100", "0", "100"), ("100-500", "100", "500"), ("500-1000", "500", "1000"), ("1000+", "1000", None)]

_BINNED_CTE = f""", binned AS (
    SELECT id,
           {_bins('passengercount', [('<6', '0', '6'), ('6+', '6', None)])} AS passengercount,
           {_bins('tripdistance', [('<1', '0', '1'), ('1-5', '1', '5'), ('5-10', '5', '10'), ('10+', '10', None)])} AS tripdistance,
           ratecode AS ratecodeid,
           storeandfwdflag,
           paymenttype,
           {_bins('fareamount', _AMOUNT)} AS fareamount,
           {_bins('tipamount', [('0', '0', '0'), ('<50', '0', '50'), ('50-100', '50', '100'), ('100+', '100', None)])} AS tipamount,
           {_bins('tollsamount', [('<50', '0', '50'), ('50-100', '50', '100'), ('100+', '100', None)])} AS tollsamount,
           {_bins('totalamount', _AMOUNT)} AS totalamount,
           pickuplocation AS pulocationid,
           dropofflocation AS dolocationid
    FROM trip
), items AS (
    SELECT DISTINCT tid, item FROM (
        SELECT id AS tid, unnest([
            'passengercount:' || passengercount, 'tripdistance:' || tripdistance,
            'ratecodeid:' || CAST(ratecodeid AS VARCHAR), 'storeandfwdflag:' || storeandfwdflag,
            'paymenttype:' || CAST(paymenttype AS VARCHAR), 'fareamount:' || fareamount,
            'tipamount:' || tipamount, 'tollsamount:' || tollsamount, 'totalamount:' || totalamount,
            'pulocationid:' || CAST(pulocationid AS VARCHAR), 'dolocationid:' || CAST(dolocationid AS VARCHAR)
        ]) AS item FROM binned
    ) WHERE item IS NOT NULL
)"""

BIN_TRIPS_SQL = STAR_CTES_SQL + _BINNED_CTE + "\nSELECT * FROM binned"

TRIP_BASKETS_SQL = STAR_CTES_SQL + _BINNED_CTE + """
SELECT tid, list_sort(list(item)) AS items FROM items GROUP BY tid"""

BASKET_ITEMS_SQL = STAR_CTES_SQL + _BINNED_CTE + "\nSELECT tid, item FROM items"

FREQUENT_ITEMS_SQL = STAR_CTES_SQL + _BINNED_CTE + """
SELECT item, CAST(count(*) AS BIGINT) AS freq FROM items GROUP BY item HAVING count(*) >= 1000"""

_L1 = """, l1 AS (SELECT item FROM items GROUP BY item HAVING count(*) >= 1000)"""

CANDIDATE_ITEMSETS_SQL = STAR_CTES_SQL + _BINNED_CTE + _L1 + """
SELECT [p.item, q.item] AS items FROM l1 p JOIN l1 q ON p.item < q.item"""

COUNT_ITEMSETS_SQL = STAR_CTES_SQL + _BINNED_CTE + _L1 + """
SELECT [a.item, b.item] AS items, CAST(count(*) AS BIGINT) AS freq
FROM items a JOIN items b ON a.tid = b.tid AND a.item < b.item
WHERE a.item IN (SELECT item FROM l1) AND b.item IN (SELECT item FROM l1)
GROUP BY a.item, b.item HAVING count(*) >= 1000"""
