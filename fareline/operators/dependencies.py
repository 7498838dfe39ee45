"""Functional-dependency discovery over any DataFrame.

X -> A holds when no two rows equal on X differ on A (NULL equals NULL).
Equivalently, the number of distinct X values equals the number of distinct
(X, A) values, so the work reduces to counting equivalence classes of column
sets.  Classes are counted with grouping sets: one job per batch of column
sets, each row expanded once per set of the batch, distinct values combined
map-side before the shuffle.  Only column names and counts reach the driver.

Candidates are first tried on a uniform sample: a violation there is a
violation in the table.  What holds in the sample is then checked on all rows,
in bulk: for fixed-width right sides, one grouping-sets job per batch of left
sides compares each right side's minimum and maximum within every group; for
other right sides, the classes with and without them are counted.

Left sides of more than two columns are far too many to try one by one; they are
found by what pairs of rows agree on (see :mod:`fareline.operators.agreement`).
"""

from __future__ import annotations

from itertools import combinations
from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.operators.agreement import minimal_dependencies
from fareline.operators.combinations import column_values, count_combinations
from fareline.session import materialize

#: Column sets counted per grouping-sets job.
DEFAULT_BATCH = 96

#: Rows, about, of the sample on which candidates are tried first.
SCREEN_ROWS = 20_000

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("lhs", T.ArrayType(T.StringType())),
        T.StructField("rhs", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


#: Key ranges counted at once to find a position, and rows that one task may sort for it.
SLICE_RANGES, SLICE_TOP_ROWS = 64, 100_000


def _ordered(columns: Sequence[str], subset: Iterable[str]) -> tuple[str, ...]:
    wanted = set(subset)
    return tuple(c for c in columns if c in wanted)


def class_counts(df: DataFrame, column_sets: Iterable[Sequence[str]], batch: int = DEFAULT_BATCH,
                 unique: dict | None = None) -> dict:
    """Number of distinct value combinations (NULL a value) per column set.

    ``unique`` maps columns known to hold a different value on every row to
    the row count: every set containing one of them has that many classes and
    is not counted again.  Returns ``{tuple of columns in table order: count}``.
    """
    columns = df.columns
    unique = unique or {}
    sets = []
    out: dict = {}
    for s in column_sets:
        key = _ordered(columns, s)
        if not key or key in sets or key in out:
            continue
        known = [unique[c] for c in key if c in unique]
        if known:
            out[key] = known[0]
        else:
            sets.append(key)
    for start in range(0, len(sets), batch):
        chunk = sets[start : start + batch]
        used = [c for c in columns if any(c in s for s in chunk)]
        n = len(used)

        def gid(s):
            return sum(1 << (n - 1 - i) for i, c in enumerate(used) if c not in s)

        ids = {gid(s): s for s in chunk}
        grouped = (
            df.select(*used)
            .groupingSets([list(s) for s in chunk], *used)
            .agg(F.grouping_id().alias("_gid"))
            .groupBy("_gid")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        for row in grouped.collect():
            out[ids[row["_gid"]]] = row["n"]
        for s in chunk:
            out.setdefault(s, 0)
    return out


def partition_counts(df: DataFrame, max_size: int = 2, batch: int = DEFAULT_BATCH) -> DataFrame:
    """(columns, n_classes) for every set of 1..``max_size`` columns, names in table order.

    ``df`` is read several times, so it should be stored.
    """
    cols = df.columns
    sets = [c for k in range(1, max_size + 1) for c in combinations(cols, k)]
    total = df.count()
    single, values = column_values(df)
    counts = {(c,): n for c, n in single.items()}
    unique = {c: total for c in cols if single[c] == total}
    larger = [s for s in sets if len(s) > 1]
    counts.update(count_combinations(df, [s for s in larger if not any(c in unique for c in s)], values))
    counts.update(class_counts(df, [s for s in larger if s not in counts], batch, unique))
    rows = [(list(s), counts[s]) for s in sets]
    return df.sparkSession.createDataFrame(rows, "columns array<string>, n_classes bigint")


def check_dependency(df: DataFrame, lhs: Sequence[str], rhs: str) -> DataFrame:
    """One row (holds, violating_groups): groups equal on ``lhs`` holding two or more ``rhs`` values."""
    keys = list(dict.fromkeys(lhs))
    per_group = df.groupBy(*keys).agg(F.count_distinct(F.struct(F.col(rhs))).alias("_values"))
    return per_group.agg(F.coalesce(F.sum((F.col("_values") > 1).cast("long")), F.lit(0)).alias("violating_groups")).select(
        (F.col("violating_groups") == 0).alias("holds"), "violating_groups"
    )


_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
          T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType)


def _fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED)


def check_by_extremes(df: DataFrame, candidates: Sequence[tuple], batch: int = DEFAULT_BATCH) -> dict:
    """Whether each (lhs, rhs) holds, for right sides of fixed-width types.

    Within a group of rows equal on lhs, rhs is constant exactly when its
    minimum equals its maximum and it is NULL on all or none of the rows.  One
    grouping-sets job per batch of left sides evaluates every right side of
    those left sides at once with fixed-width aggregates (hash aggregation,
    combined map-side); only violation counts per (left side, right side)
    reach the driver.
    """
    columns = df.columns
    by_lhs: dict = {}
    for lhs, rhs in candidates:
        by_lhs.setdefault(_ordered(columns, lhs), []).append(rhs)
    lhs_sets = list(by_lhs)
    out = {}
    for start in range(0, len(lhs_sets), batch):
        chunk = lhs_sets[start : start + batch]
        used = [c for c in columns if any(c in s for s in chunk)]
        rhs_cols = [c for c in columns if any(c in by_lhs[s] for s in chunk)]
        n = len(used)

        def gid(s):
            return sum(1 << (n - 1 - i) for i, c in enumerate(used) if c not in s)

        ids = {gid(s): s for s in chunk}
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in rhs_cols:
            aggs += [F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"), F.count(c).alias(f"_cn_{c}")]
        groups = df.select(*dict.fromkeys(used + rhs_cols)).groupingSets([list(s) for s in chunk], *used).agg(
            F.grouping_id().alias("_gid"), *aggs
        )
        flags = [
            F.sum(
                (
                    (F.col(f"_mn_{c}") != F.col(f"_mx_{c}"))
                    | ((F.col(f"_cn_{c}") > 0) & (F.col(f"_cn_{c}") < F.col("_rows")))
                ).cast("long")
            ).alias(c)
            for c in rhs_cols
        ]
        for row in groups.groupBy("_gid").agg(*flags).collect():
            lhs = ids[row["_gid"]]
            for rhs in by_lhs[lhs]:
                out[(lhs, rhs)] = (row[rhs] or 0) == 0
    return {(l, r): out[(_ordered(columns, l), r)] for l, r in candidates}


def _evaluate(df: DataFrame, candidates: Sequence[tuple], batch: int) -> dict:
    """Whether each (lhs, rhs) holds on the rows of ``df``: by extremes, or by class counts for variable-width types."""
    columns = df.columns
    fixed = [(l, r) for l, r in candidates if _fixed_width(df.schema[r].dataType)]
    other = [(l, r) for l, r in candidates if not _fixed_width(df.schema[r].dataType)]
    out = check_by_extremes(df, fixed, batch)
    counts = class_counts(df, {_ordered(columns, s) for l, r in other for s in (l, l + (r,))}, batch)
    out.update({(l, r): _holds(counts, l, r, columns) for l, r in other})
    return out


def _screened(df: DataFrame, sample: DataFrame, candidates: Sequence[tuple], batch: int) -> dict:
    """Whether each (lhs, rhs) holds on the rows of ``df``.

    A violation in the sample is a violation in the table, so only candidates
    that hold in the sample are checked on all rows.
    """
    out = _evaluate(sample, candidates, batch)
    out.update(_evaluate(df, [c for c, holds in out.items() if holds], batch))
    return out


def _unique_columns(df: DataFrame, sample: DataFrame, total: int, batch: int) -> set:
    """Columns with a different value on every row; only those unique in the sample are counted in full."""
    rows, found = sample.count(), class_counts(sample, [(c,) for c in df.columns], batch)
    counts = class_counts(df, [s for s, n in found.items() if n == rows], batch)
    return {s[0] for s, n in counts.items() if n == total}


def _single_and_pair_counts(df: DataFrame, batch: int):
    """Class counts of every column and column pair, the row count, and the unique columns.

    Single columns are counted first; a column with as many classes as rows
    (a key) makes every pair containing it a key too, so those pairs are not
    counted.
    """
    columns = df.columns
    total = df.count()
    counts = class_counts(df, [(c,) for c in columns], batch)
    unique = {c: total for c in columns if counts[(c,)] == total}
    counts.update(class_counts(df, list(combinations(columns, 2)), batch, unique))
    return counts, total, unique


def _candidates(columns, exclude_rhs, max_lhs):
    out = []
    for k in range(1, max_lhs + 1):
        for lhs in combinations(columns, k):
            for rhs in columns:
                if rhs in lhs or rhs in exclude_rhs:
                    continue
                out.append((lhs, rhs))
    return out


def _holds(counts, lhs, rhs, columns):
    return counts[_ordered(columns, lhs)] == counts[_ordered(columns, lhs + (rhs,))]


def _classify_larger(df: DataFrame, key: str | None, exclude_rhs: Sequence[str], max_lhs: int) -> DataFrame:
    """:func:`classify_dependencies` for left sides of up to ``max_lhs`` columns, with minimal pruning."""
    right_sides = [c for c in df.columns if c not in set(exclude_rhs)]
    smallest: dict = {}
    for lhs, rhs in minimal_dependencies(df, right_sides, max_lhs)[0]:
        smallest.setdefault(rhs, []).append(set(lhs))

    def status(lhs: tuple, rhs: str) -> str:
        if len(lhs) > 1 and key is not None and key.lower() in (c.lower() for c in lhs):
            return "trivial"
        holding = [s for s in smallest.get(rhs, []) if s <= set(lhs)]
        return "pruned" if any(len(s) < len(lhs) for s in holding) else "valid" if holding else "invalid"

    rows = [(list(lhs), rhs, status(lhs, rhs)) for lhs, rhs in _candidates(df.columns, set(exclude_rhs), max_lhs)]
    return df.sparkSession.createDataFrame(rows, STATUS_SCHEMA)


def classify_dependencies(df: DataFrame, key: str | None = None, exclude_rhs: Sequence[str] = (),
                          pruning: str = "minimal", batch: int = DEFAULT_BATCH,
                          screen_rows: int = SCREEN_ROWS, seed: int = 11, max_lhs: int = 2) -> DataFrame:
    """(lhs, rhs, status) for every candidate with a left side of one to ``max_lhs`` columns.

    Status, first match wins: ``trivial`` for a pair containing ``key``
    (matched ignoring case); ``pruned`` for a pair one of whose columns alone
    determines the right side; ``valid`` when the dependency holds on all
    rows; else ``invalid``.  With ``pruning="negative"`` a pair is pruned when
    either single column fails instead.  What is said of pairs holds for larger left
    sides and all their parts, which know minimal pruning only.
    """
    if max_lhs > 2:
        if pruning != "minimal":
            raise ValueError("left sides of more than two columns are pruned only by what holds")
        return _classify_larger(df, key, exclude_rhs, max_lhs)
    spark = df.sparkSession
    columns = df.columns
    key_col = None
    if key is not None:
        key_col = next((c for c in columns if c.lower() == key.lower()), None)
    cands = _candidates(columns, set(exclude_rhs), max_lhs)
    total = df.count()
    sample = materialize(df.sample(False, min(1.0, screen_rows / max(total, 1)), seed), "fd-screen")
    unique = _unique_columns(df, sample, total, batch)
    singles = [c for c in cands if len(c[0]) == 1]
    single_holds = {c: True for c in singles if c[0][0] in unique}
    single_holds.update(_screened(df, sample, [c for c in singles if c not in single_holds], batch))

    status = {}
    remaining = []
    for cand, holds in single_holds.items():
        status[cand] = "valid" if holds else "invalid"
    for lhs, rhs in cands:
        if len(lhs) != 2:
            continue
        if key_col is not None and key_col in lhs:
            status[(lhs, rhs)] = "trivial"
            continue
        singles = [status.get(((c,), rhs)) for c in lhs]
        if pruning == "minimal" and "valid" in singles:
            status[(lhs, rhs)] = "pruned"
        elif pruning == "negative" and "invalid" in singles:
            status[(lhs, rhs)] = "pruned"
        elif any(c in unique for c in lhs):
            # A left side containing a column unique on every row determines anything.
            status[(lhs, rhs)] = "valid"
        else:
            remaining.append((lhs, rhs))

    for cand, holds in _screened(df, sample, remaining, batch).items():
        status[cand] = "valid" if holds else "invalid"

    rows = [(list(lhs), rhs, status[(lhs, rhs)]) for lhs, rhs in cands]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def discover_dependencies(df: DataFrame, key: str | None = None, exclude_rhs: Sequence[str] = (),
                          batch: int = DEFAULT_BATCH, max_lhs: int | None = 2) -> DataFrame:
    """(lhs, rhs): minimal dependencies with one to ``max_lhs`` left columns (None: any number) that hold on all rows."""
    if max_lhs is None or max_lhs > 2:
        right_sides = [c for c in df.columns if c not in set(exclude_rhs)]
        return _listed(df, minimal_dependencies(df, right_sides, max_lhs)[0])
    classified = classify_dependencies(df, key, exclude_rhs, "minimal", batch, max_lhs=max_lhs)
    return classified.filter(F.col("status") == "valid").select("lhs", "rhs")


def _listed(df: DataFrame, dependencies: Sequence[tuple]) -> DataFrame:
    return df.sparkSession.createDataFrame([(list(lhs), rhs) for lhs, rhs in dependencies], "lhs array<string>, rhs string")


def normal_form_violations(df: DataFrame, exclude_rhs: Sequence[str] = (), max_lhs: int | None = None) -> DataFrame:
    """(lhs, rhs): minimal dependencies whose left side is no key, which keep a table out of Boyce-Codd normal form."""
    right_sides = [c for c in df.columns if c not in set(exclude_rhs)]
    found, keys = minimal_dependencies(df, right_sides, max_lhs)
    return _listed(df, [(lhs, rhs) for lhs, rhs in found if not any(set(key) <= set(lhs) for key in keys)])


def holding_dependencies(df: DataFrame, exclude_rhs: Sequence[str] = (), batch: int = DEFAULT_BATCH) -> DataFrame:
    """(lhs, rhs): every candidate with one or two left columns that holds, minimal or not."""
    columns = df.columns
    cands = _candidates(columns, set(exclude_rhs), 2)
    counts, _, unique = _single_and_pair_counts(df, batch)
    counts.update(class_counts(df, list(combinations(columns, 3)), batch, unique))
    rows = [(list(l), r) for l, r in cands if _holds(counts, l, r, columns)]
    return df.sparkSession.createDataFrame(rows, "lhs array<string>, rhs string")


def _key_at(df: DataFrame, key: str, position: int, top_rows: int):
    """The key at a 0-based position in ``key`` order; None behind the last row.

    Quantiles cut the keys into ranges and the rows before each cut are counted.  The
    one range that holds the position is cut again, until a task can sort what is left.
    """
    keys, span = df.select(F.col(key).alias("k")).where("k is not null"), None
    while position >= top_rows:
        found = keys.agg(F.percentile_approx("k", [i / SLICE_RANGES for i in range(SLICE_RANGES)])).first()[0]
        cuts = sorted(set(found or []))
        before = keys.agg(F.count(F.lit(1)), *[F.count_if(F.col("k") < F.lit(cut)) for cut in cuts]).first()
        if position >= before[0]:
            return None
        last = max(i for i in range(len(cuts)) if before[i + 1] <= position)
        if span == (span := cuts[last:last + 2]):
            raise ValueError(f"{key} repeats too often to order rows by it")
        position -= before[last + 1]
        keys = keys.where(F.col("k") >= F.lit(cuts[last]))
        if last + 1 < len(cuts):
            keys = keys.where(F.col("k") < F.lit(cuts[last + 1]))
    row = keys.orderBy("k").limit(position + 1).orderBy("k").offset(position).first()
    return None if row is None else row[0]


def key_ordered_slice(df: DataFrame, key: str, limit: int = 1000, offset: int = 0, top_rows: int = SLICE_TOP_ROWS) -> DataFrame:
    """Rows at positions ``offset`` .. ``offset + limit - 1`` in ``key`` order.

    A slice near the start is a top-k of at most ``top_rows`` rows.  For any other one,
    the keys at its two ends are looked up, which needs a unique numeric key that is never
    null; the slice is then a filter, so no task gets more of it than it reads.  ``df`` is
    read several times for that, so it should be stored.
    """
    if offset + limit <= top_rows:
        return df.orderBy(F.col(key).asc()).limit(offset + limit).orderBy(F.col(key).asc()).offset(offset)
    first, behind = (_key_at(df, key, position, top_rows) for position in (offset, offset + limit))
    if first is None or limit < 1:
        return df.limit(0)
    return df.where((F.col(key) >= F.lit(first)) & (F.lit(True) if behind is None else F.col(key) < F.lit(behind)))


def uniform_sample(df: DataFrame, n: int = 1000, seed: int = 5) -> DataFrame:
    """A uniform random sample of ``n`` rows without replacement (all rows if fewer).

    Each row draws a random number and the ``n`` smallest are kept, planned as
    a top-k so each task keeps at most ``n`` rows.
    """
    return df.withColumn("_draw", F.rand(seed)).orderBy("_draw").limit(n).drop("_draw")


def format_dependency(lhs_col="lhs", rhs_col="rhs"):
    """Text ``a, b -> c`` for a dependency."""
    return F.concat(F.array_join(F.col(lhs_col), ", "), F.lit(" -> "), F.col(rhs_col))


def dependency_report(tables: dict[str, tuple[DataFrame, str]], exclude_rhs: Sequence[str] = (),
                      out_root: str | None = None) -> DataFrame:
    """(table_name, status, line) for every candidate of every table (name -> (frame, key)).

    With ``out_root`` the valid and the pruned lines are written as text, one
    folder per status and table.
    """
    out = None
    for name, (df, key) in tables.items():
        excluded = [c for c in exclude_rhs if c in df.columns]
        part = classify_dependencies(df, key, excluded).select(
            F.lit(name).alias("table_name"), "status", format_dependency().alias("line")
        )
        out = part if out is None else out.unionByName(part)
    if out_root is not None:
        (
            out.filter(F.col("status").isin("valid", "pruned"))
            .select("status", "table_name", "line")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("status", "table_name")
            .text(out_root)
        )
    return out
