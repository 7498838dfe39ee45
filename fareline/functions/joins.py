"""Join and prefix-sum helpers that keep every step distributed.

``broadcast_checked`` broadcasts a side only after counting it, so the size of
what is shipped to every executor is proven rather than assumed; above the
bound the join is left to the planner (sort-merge, with adaptive execution
splitting skewed partitions).

``exclusive_running_sum`` computes a prefix sum over an ordered table without
a single-partition window: the rows are range-partitioned, each range sums
its own rows, and only one total per range crosses into the small window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest number of rows shipped to executors as a broadcast side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checked_size(df: DataFrame) -> int:
    """Row count of a small table (cached on the frame's first use)."""
    return df.count()


def broadcast_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``rows`` may pass a count that is already known; otherwise the table is
    counted.  Above the bound the frame is returned unhinted.
    """
    n = checked_size(df) if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df


def exclusive_running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                          ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows ordered before this one.

    ``order_col`` must be unique.  The result is materialized with a reliable
    checkpoint so that the range split, which is sampled at run time, is fixed
    for every later use of the offsets.
    """
    from fareline.session import checkpoint_dir, materialize

    spark = df.sparkSession
    checkpoint_dir(spark)
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialize the (small) input once, so the range sampling below reads it
    # instead of recomputing it from its sources; then fix the sampled split.
    df = materialize(df, "prefix-input")
    ranged = materialize(
        df.repartitionByRange(max(1, ranges), order_col).withColumn("_range", F.spark_partition_id()),
        "prefix-ranges",
    )
    range_totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_range_total"))
    # One row per range: the window below sees at most `ranges` rows.
    before_range = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_starts = range_totals.select(
        "_range", F.coalesce(F.sum("_range_total").over(before_range), F.lit(0)).alias("_range_start")
    )
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(range_starts), "_range")
        .withColumn(out_col, (F.col("_range_start") + F.coalesce(F.sum(value_col).over(within), F.lit(0))).cast("long"))
        .drop("_range", "_range_start")
    )
