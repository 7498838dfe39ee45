"""Trips to baskets: binning measures into labelled ranges and tagging items.

Everything here is a narrow projection (no shuffle); it runs in the same
stage as the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.functions.columns import bin_column


def bin_trips(trip: DataFrame, spec=None, id_col: str = "id") -> DataFrame:
    """Discretize each trip's measures into labelled ranges and keep its codes.

    A measure gets the label of the range holding it (lower bound included,
    upper excluded); a value in no range gets ``other``; NULL stays NULL.
    """
    spec = spec or S.BIN_SPEC
    cols = [F.col(id_col)]
    for out, source, bins in spec:
        if bins is None:
            col = F.col(source)
            if source != "storeandfwdflag":
                col = col.cast("int")
            cols.append(col.alias(out))
        else:
            cols.append(bin_column(F.col(source), bins).alias(out))
    return trip.select(cols)


def item_tags(columns: list[str]):
    """``column:value`` text per column; a NULL value gives no item."""
    return [F.concat(F.lit(f"{c}:"), F.col(c).cast("string")) for c in columns]


def to_baskets(df: DataFrame, id_col: str = "id", columns: list[str] | None = None) -> DataFrame:
    """(tid, items): distinct ``column:value`` items of each row, sorted in binary order."""
    columns = columns or [c for c in df.columns if c != id_col]
    items = F.array_sort(F.array_distinct(F.array_compact(F.array(*item_tags(columns)))))
    return df.select(F.col(id_col).alias("tid"), items.alias("items"))


def basket_items(baskets: DataFrame) -> DataFrame:
    """One row per (tid, item)."""
    return baskets.select("tid", F.explode("items").alias("item"))


def trip_baskets(trip: DataFrame) -> DataFrame:
    """Baskets of binned trips, one per trip id."""
    return to_baskets(bin_trips(trip), "id", S.BASKET_COLUMNS)


def counted_baskets(binned: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(items, freq): the different baskets of binned trips, and how many trips have each.

    Equal trips are counted before their items are put together, so that texts are
    made once for each basket and not for each trip.
    """
    columns = columns or S.BASKET_COLUMNS
    counted = binned.groupBy(*columns).agg(F.count(F.lit(1)).alias("freq"))
    return to_baskets(counted, "freq", columns).select("items", F.col("tid").alias("freq"))
