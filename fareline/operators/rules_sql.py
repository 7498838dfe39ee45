"""Reference SQL (DuckDB dialect) for association rules of sizes 2 to 4 over trip baskets.

Itemsets up to size four are counted with self-joins of the items table on
the trip and increasing item text; every split is generated from a bit mask.
Thresholds are the defaults: support 0.88 and confidence 0.8 for sizes 2
and 3, support 0.935 and confidence 0.9 for size 4, compared as fractions.
"""

from __future__ import annotations

from fareline.operators.baskets_sql import _BINNED_CTE
from fareline.operators.star_sql import STAR_CTES_SQL

_RULE_CTES = """, fi AS (
    SELECT item FROM items GROUP BY item HAVING count(*) >= 1000
), it AS (
    SELECT tid, item FROM items WHERE item IN (SELECT item FROM fi)
), sets AS (
    SELECT [a.item] AS items, 1 AS k, count(*) AS freq FROM it a GROUP BY a.item HAVING count(*) >= 1000
    UNION ALL
    SELECT [a.item, b.item], 2, count(*) FROM it a JOIN it b ON a.tid = b.tid AND a.item < b.item
    GROUP BY a.item, b.item HAVING count(*) >= 1000
    UNION ALL
    SELECT [a.item, b.item, c.item], 3, count(*) FROM it a
    JOIN it b ON a.tid = b.tid AND a.item < b.item JOIN it c ON b.tid = c.tid AND b.item < c.item
    GROUP BY a.item, b.item, c.item HAVING count(*) >= 1000
    UNION ALL
    SELECT [a.item, b.item, c.item, d.item], 4, count(*) FROM it a
    JOIN it b ON a.tid = b.tid AND a.item < b.item JOIN it c ON b.tid = c.tid AND b.item < c.item
    JOIN it d ON c.tid = d.tid AND c.item < d.item
    GROUP BY a.item, b.item, c.item, d.item HAVING count(*) >= 1000
), nb AS (
    SELECT count(*) AS n FROM trip
), masks AS (
    SELECT s.items, s.k, s.freq, unnest(range(1, (1 << s.k) - 1)) AS m FROM sets s WHERE s.k >= 2
), splits AS (
    SELECT list_sort(list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1)) AS antecedent,
           list_sort(list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0)) AS consequent,
           k, freq
    FROM masks
), rules AS (
    SELECT sp.antecedent, sp.consequent, CAST(sp.k AS INTEGER) AS k, CAST(sp.freq AS BIGINT) AS freq,
           CAST(sp.freq AS DOUBLE) / nb.n AS support, CAST(sp.freq AS DOUBLE) / a.freq AS confidence
    FROM splits sp JOIN sets a ON a.items = sp.antecedent CROSS JOIN nb
    WHERE (sp.k IN (2, 3) AND sp.freq * 100 >= 88 * nb.n AND sp.freq * 10 >= 8 * a.freq)
       OR (sp.k = 4 AND sp.freq * 1000 >= 935 * nb.n AND sp.freq * 10 >= 9 * a.freq)
)"""

ASSOCIATION_RULES_SQL = STAR_CTES_SQL + _BINNED_CTE + _RULE_CTES + "\nSELECT * FROM rules"

TRIP_RULE_MINING_SQL = STAR_CTES_SQL + _BINNED_CTE + _RULE_CTES + """
SELECT k, '[' || array_to_string(antecedent, ',') || '] -> [' || array_to_string(consequent, ',') || ']' AS line
FROM rules"""

FORMAT_RULES_SQL = TRIP_RULE_MINING_SQL
