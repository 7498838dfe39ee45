"""Reference SQL (DuckDB dialect) for class counts and the charge-to-total dependency check.

Statements run over the delivered tables registered as views under their own
names and build on :mod:`fareline.operators.star_sql`.
"""

from __future__ import annotations

from itertools import combinations

from fareline import schema as S
from fareline.operators.star_sql import STAR_CTES_SQL


def _class_count_select(cols: tuple[str, ...]) -> str:
    names = ", ".join(f"'{c}'" for c in cols)
    values = ", ".join(f"{c} := {c}" for c in cols)
    return f"SELECT [{names}] AS columns, CAST(count(DISTINCT struct_pack({values})) AS BIGINT) AS n_classes FROM trip"


#: Distinct value combinations of every trip column and column pair (NULL a value).
PARTITION_COUNTS_SQL = STAR_CTES_SQL + "\n" + "\nUNION ALL ".join(
    _class_count_select(c) for k in (1, 2) for c in combinations(S.TRIP_COLUMN_NAMES, k)
)

#: Do the eight charge columns determine the billed total?
CHECK_DEPENDENCY_SQL = STAR_CTES_SQL + """, groups AS (
    SELECT count(DISTINCT struct_pack(t := totalamount)) AS n_values
    FROM trip
    GROUP BY fareamount, extra, mtatax, improvementsurcharge, tipamount, tollsamount, congestionsurcharge, airportfee
)
SELECT coalesce(sum(CASE WHEN n_values > 1 THEN 1 ELSE 0 END), 0) = 0 AS holds,
       CAST(coalesce(sum(CASE WHEN n_values > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violating_groups
FROM groups"""
