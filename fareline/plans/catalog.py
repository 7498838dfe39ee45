"""Ready-to-run jobs: each takes a session and the folder holding the delivered
tables (``taxi_trips``, ``taxi_trips_legacy``, ``zone_lookup``, ``rate_code``,
``payment_method``, ``meter_vendor`` as Parquet) and returns a DataFrame.

They build the star schema from the raw deliveries on every call; a team that
runs many questions over the same data stores the star once
(:func:`fareline.plans.star.write_star`) and queries the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.operators import analytics as A
from fareline.operators import baskets as B
from fareline.operators import itemsets as M
from fareline.operators import rules as Ru
from fareline.operators import cleaning as Cl
from fareline.operators import dependencies as Fd
from fareline.operators import documents as Doc
from fareline.operators import fleet as Fl
from fareline.operators import ingest as ingest_ops
from fareline.operators import integrity as I
from fareline.operators import reports as Rep
from fareline.plans import jobs as Jobs
from fareline.plans.star import build_star, dimensions, ingest_keyed, read_star, write_star
from fareline.sources import dimensions as D
from fareline.session import materialize, scratch_dir
from fareline.sources import csv_io as Csv
from fareline.sources import tables as Tb
from fareline.sources import trips as R


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _paths(root: str) -> tuple[str, str]:
    return R.table_path(root, S.CURRENT_FORMAT), R.table_path(root, S.LEGACY_FORMAT)


# --- sources and ingest --------------------------------------------------------


def read_trip_files(spark: SparkSession, root: str) -> DataFrame:
    """Both delivery formats as one raw table in the current schema, repeats included."""
    return R.read_trip_files(spark, *_paths(root))


def quarantine_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows lacking a value, with the names of their empty columns, stored apart from the trips."""
    return _stored(R.quarantine_incomplete_rows(spark, *_paths(root)), scratch_dir(spark, "quarantine"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each delivery format checked against the target raw schema."""
    current, legacy = _paths(root)
    return R.schema_drift_report(spark, {S.CURRENT_FORMAT: current, S.LEGACY_FORMAT: legacy})


def consolidate_payment_labels(spark: SparkSession, root: str) -> DataFrame:
    """Legacy payment label variants with their code and row counts."""
    return R.consolidate_payment_labels(spark, _paths(root)[1])


def assign_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable trip id of every kept delivered row."""
    return ingest_keyed(spark, root).select("file_name", "row_in_file", "id")


def ingest_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table built from both delivery formats; all six star tables are stored."""
    out = scratch_dir(spark, "star")
    write_star(build_star(spark, root, stored=True), out)
    return read_star(spark, out).trip


def build_trip_time(spark: SparkSession, root: str) -> DataFrame:
    """The trip_time table of the ingested trips."""
    return build_star(spark, root).trip_time


def load_locations(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension, with the N/A placeholder read as NULL."""
    return dimensions(spark, root)["location"]


def code_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Rate code, payment and vendor dimensions as one keyed lookup."""
    dims = dimensions(spark, root)
    return D.code_dimensions({k: dims[k] for k in S.CODE_TABLES})


# --- analytical queries --------------------------------------------------------


def fare_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return A.fare_by_weekday(build_star(spark, root, numbered=False))


def tip_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.tip_by_borough(build_star(spark, root, numbered=False))


def trips_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return A.trips_by_payment(build_star(spark, root, numbered=False))


def trips_by_daytype(spark: SparkSession, root: str) -> DataFrame:
    return A.trips_by_daytype(build_star(spark, root, numbered=False))


def top_zone_by_borough_day(spark: SparkSession, root: str) -> DataFrame:
    return A.top_zone_by_borough_day(build_star(spark, root, numbered=False))


def averages_by_payment_rate(spark: SparkSession, root: str) -> DataFrame:
    return A.averages_by_payment_rate(build_star(spark, root, numbered=False))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_hours(build_star(spark, root, numbered=False), per_daytype=True)


def peak_hours_per_borough(spark: SparkSession, root: str) -> DataFrame:
    return A.peak_hours(build_star(spark, root, numbered=False), per_daytype=False)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return A.top_routes(build_star(spark, root, numbered=False))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trend(build_star(spark, root, numbered=False))


def congestion_impact(spark: SparkSession, root: str) -> DataFrame:
    return A.congestion_impact(build_star(spark, root, numbered=False))


def top_zones_by_fare(spark: SparkSession, root: str) -> DataFrame:
    return A.top_zones_by_fare(build_star(spark, root, numbered=False))


def duration_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return A.duration_by_weekday(build_star(spark, root, numbered=False))


def flag_rush_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.flag_rush_hour(build_star(spark, root).trip_time)


def fare_per_mile_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return Rep.fare_per_mile_by_zone(build_star(spark, root, numbered=False))


def zone_hourly_balance(spark: SparkSession, root: str) -> DataFrame:
    return Rep.zone_hourly_balance(build_star(spark, root, numbered=False))


def fare_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Rep.fare_distribution(build_star(spark, root, numbered=False))


def revenue_per_taxi_hour(spark: SparkSession, root: str) -> DataFrame:
    return Fl.revenue_per_taxi_hour(build_star(spark, root, numbered=False))


def zones_short_together(spark: SparkSession, root: str, max_size: int = 3, min_support: float = 0.03) -> DataFrame:
    return Fl.zones_short_together(build_star(spark, root, numbered=False), max_size, min_support)


def _rides(star) -> DataFrame:
    """Pickup, dropoff and place of every ride, those metered twice only once."""
    return Cl.drop_double_metered(star.keyed)


def fleet_in_use(spark: SparkSession, root: str) -> DataFrame:
    return Fl.fleet_in_use(_rides(build_star(spark, root, numbered=False)))


def shareable_rides(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    star = build_star(spark, root, numbered=False)
    return Fl.shareable_rides(star, _rides(star), minutes)


# --- reports on deliveries -------------------------------------------------------


def charge_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose total is not the sum of their charges; a summary per delivery file is stored next to them."""
    out = scratch_dir(spark, "charge-mismatches")
    found = _stored(Rep.charge_mismatches(R.read_current_format(spark, _paths(root)[0])), f"{out}/trips")
    Rep.mismatches_by_file(found).write.mode("overwrite").parquet(f"{out}/files")
    return found


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows picked up outside the month of their delivery file, by file and days."""
    return Rep.late_deliveries(read_trip_files(spark, root))


def accept_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Store sound and faulty delivered rows apart, and count both per delivery file."""
    rows = R.with_completeness(spark, *_paths(root))
    return Rep.accept_deliveries(rows, dimensions(spark, root)["location"], scratch_dir(spark, "accepted"))


# --- cleaning and integrity ----------------------------------------------------


def drop_null_locations(spark: SparkSession, root: str) -> DataFrame:
    """Zones that have both a borough and a zone name."""
    return Cl.drop_null_locations(dimensions(spark, root)["location"])


def drop_duplicate_zones(spark: SparkSession, root: str) -> DataFrame:
    """Zones whose (borough, zone) pair is not repeated under another id."""
    return Cl.drop_duplicate_zones(dimensions(spark, root)["location"])


def drop_inverted_times(spark: SparkSession, root: str) -> DataFrame:
    """trip_time rows whose dropoff does not precede pickup."""
    return Cl.drop_inverted_times(build_star(spark, root).trip_time)


def drop_invalid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with at least one passenger and non-negative distance and fare."""
    return Cl.drop_invalid_trips(build_star(spark, root).trip)


def drop_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips with a positive fare and a distance of at most 100 miles."""
    return Cl.drop_outliers(build_star(spark, root).trip)


def drop_double_metered(spark: SparkSession, root: str) -> DataFrame:
    """Trips without those that repeat another trip in everything but the id."""
    return Cl.drop_double_metered(build_star(spark, root).keyed).select(*S.TRIP_COLUMN_NAMES)


def clean_with_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows each cleaning rule removes, written table by table to a scratch folder."""
    _, audit = Cl.clean_with_audit(build_star(spark, root, stored=True), scratch_dir(spark, "cleaned"))
    return audit


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations of the five keyed star tables."""
    return I.check_primary_keys(I.star_tables(build_star(spark, root, stored=True)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved references of the uncleaned trip and trip_time tables."""
    return I.check_foreign_keys(I.star_tables(build_star(spark, root, stored=True)))


def cleaned_star(spark: SparkSession, root: str, numbered: bool = True, stored: bool = False):
    """The star after the four cleaning rules and the location cascade."""
    return Cl.cascade_deletes(Cl.clean_star(build_star(spark, root, numbered, stored)))


def cascade_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips whose location references all resolve; the cascaded tables are stored."""
    out = scratch_dir(spark, "cascaded")
    write_star(cleaned_star(spark, root, stored=True), out)
    return read_star(spark, out).trip


def cleaned_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trend after cleaning and cascading deletions."""
    return A.monthly_trend(cleaned_star(spark, root, numbered=False))


def cleaned_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Top routes after cleaning and cascading deletions."""
    return A.top_routes(cleaned_star(spark, root, numbered=False))


# --- basket mining ---------------------------------------------------------------


def bin_trips(spark: SparkSession, root: str) -> DataFrame:
    """Binned measures and kept codes of every ingested trip, stored as a table."""
    return _stored(B.bin_trips(build_star(spark, root).trip), scratch_dir(spark, "binned"))


def trip_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket of column:value items per trip."""
    return B.trip_baskets(build_star(spark, root).trip)


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    """The baskets alone, for mining: trips need no ids for that."""
    return B.trip_baskets(build_star(spark, root, numbered=False).trip)


def _counted_baskets(spark: SparkSession, root: str) -> DataFrame:
    """The different baskets with the number of trips that have each."""
    return B.counted_baskets(B.bin_trips(build_star(spark, root, numbered=False).trip))


def basket_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip and item, stored as the items table."""
    return _stored(B.basket_items(trip_baskets(spark, root)), scratch_dir(spark, "items"))


def frequent_items(spark: SparkSession, root: str, min_count: int = S.DEFAULT_MIN_COUNT) -> DataFrame:
    """Items in at least ``min_count`` baskets."""
    return M.frequent_items(_counted_baskets(spark, root), min_count)


def _candidates(baskets: DataFrame, k: int, min_count: int) -> DataFrame:
    before = M.itemsets_up_to(baskets, min_count, k - 1)
    return M.candidate_itemsets(materialize(before.where(before.k == k - 1), "itemset-level"), k)


def candidate_itemsets(spark: SparkSession, root: str, k: int = 2, min_count: int = S.DEFAULT_MIN_COUNT) -> DataFrame:
    """Size-k candidates joined from the frequent (k-1)-itemsets."""
    return _candidates(materialize(_baskets(spark, root), "baskets"), k, min_count).distinct()


def count_itemsets(spark: SparkSession, root: str, k: int = 2, min_count: int = S.DEFAULT_MIN_COUNT) -> DataFrame:
    """Size-k candidates contained in at least ``min_count`` baskets, with their counts."""
    baskets = materialize(_baskets(spark, root), "baskets")
    return M.count_itemsets(baskets, _candidates(baskets, k, min_count), min_count)


def frequent_itemsets(spark: SparkSession, root: str, min_count: int = S.DEFAULT_MIN_COUNT) -> DataFrame:
    """Every itemset in at least ``min_count`` trip baskets, levels stored in a scratch folder."""
    return M.frequent_itemsets(_counted_baskets(spark, root), min_count, out_root=scratch_dir(spark, "itemsets"))


def itemset_levels(spark: SparkSession, root: str) -> DataFrame:
    """Number of frequent itemsets of each size."""
    return M.itemset_levels(M.frequent_itemsets(_counted_baskets(spark, root), S.DEFAULT_MIN_COUNT))


def _mined(spark: SparkSession, root: str, min_count: int = S.DEFAULT_MIN_COUNT):
    baskets = materialize(_counted_baskets(spark, root), "baskets")
    n = baskets.agg(F.sum("freq")).first()[0] or 0
    return M.frequent_itemsets(baskets, min_count), n


def itemset_support(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets with their support as a fraction of baskets."""
    itemsets, n = _mined(spark, root)
    return M.itemset_support(itemsets, n)


def item_row_support(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets of up to four items with their support as a fraction of all basket items."""
    baskets = materialize(_counted_baskets(spark, root), "baskets")
    item_rows = baskets.agg(F.sum(F.size("items") * F.col("freq"))).first()[0] or 0
    return M.itemset_support(M.frequent_itemsets(baskets, S.DEFAULT_MIN_COUNT, max_size=4), item_rows)


def rule_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every antecedent/consequent split of the frequent itemsets."""
    itemsets, _ = _mined(spark, root)
    return Ru.rule_splits(itemsets)


def score_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every split with its support and confidence."""
    itemsets, n = _mined(spark, root)
    return Ru.score_rules(Ru.rule_splits(itemsets, with_counts=True), itemsets, n)


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules of sizes 2 to 4 meeting the per-size thresholds."""
    baskets = materialize(_counted_baskets(spark, root), "baskets")
    n = baskets.agg(F.sum("freq")).first()[0] or 0
    least, size = Ru.rule_bounds(n)
    itemsets = M.frequent_itemsets(baskets, max(S.DEFAULT_MIN_COUNT, least), max_size=size)
    scored = Ru.score_rules(Ru.rule_splits(itemsets), itemsets, n, keep_counts=True)
    return Ru.association_rules(scored, n)


def format_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules as text lines, written as one text output per rule size."""
    out = scratch_dir(spark, "rules")
    Ru.write_rule_text(Ru.format_rules(association_rules(spark, root)), out)
    return Ru.read_rule_text(spark, out)


def approx_frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.03) -> DataFrame:
    """Frequent itemsets with estimated support at a relative threshold."""
    return M.approx_frequent_itemsets(materialize(_baskets(spark, root), "baskets"), min_support)


# --- functional dependencies -----------------------------------------------------


def _stored_trip(spark: SparkSession, root: str) -> DataFrame:
    """The trip table, materialized once for the many counting jobs that read it."""
    return materialize(build_star(spark, root).trip, "trip")


def partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Equivalence classes of the trip table for every column and column pair."""
    return Fd.partition_counts(_stored_trip(spark, root))


#: Does the breakdown of charges determine the billed total?
CHARGE_COLUMNS = [
    "fareamount",
    "extra",
    "mtatax",
    "improvementsurcharge",
    "tipamount",
    "tollsamount",
    "congestionsurcharge",
    "airportfee",
]


def check_dependency(spark: SparkSession, root: str, table: str = "trip", lhs=None, rhs: str = "totalamount") -> DataFrame:
    """Whether ``lhs`` determines ``rhs`` in a star table; by default, whether the charges fix the total."""
    star = build_star(spark, root)
    lhs = CHARGE_COLUMNS if lhs is None else lhs
    return Fd.check_dependency(getattr(star, table), lhs, rhs)


def classify_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Status of every one- and two-column dependency candidate of the trip table."""
    return Fd.classify_dependencies(_stored_trip(spark, root), "id", S.FD_EXCLUDED_RHS)


def discover_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Minimal dependencies with one or two left columns that hold on the whole trip table."""
    return Fd.discover_dependencies(_stored_trip(spark, root), "id", S.FD_EXCLUDED_RHS)


def normal_form_report(spark: SparkSession, root: str, max_lhs: int | None = None) -> DataFrame:
    """Minimal dependencies, of any size, of the trip table whose left side is no key."""
    return Fd.normal_form_violations(build_star(spark, root).trip, S.FD_EXCLUDED_RHS, max_lhs)


def dependency_slice(spark: SparkSession, root: str, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Minimal dependencies on a key-ordered slice of the trip table."""
    sliced = materialize(Fd.key_ordered_slice(build_star(spark, root, stored=offset > 0).trip, "id", limit, offset), "trip-slice")
    return Fd.discover_dependencies(sliced, "id", S.FD_EXCLUDED_RHS)


def sampled_dependencies(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Dependency screen on a uniform sample of ``n`` trips: every true dependency appears."""
    sample = materialize(Fd.uniform_sample(build_star(spark, root).trip, n), "trip-sample")
    return Fd.holding_dependencies(sample, S.FD_EXCLUDED_RHS)


def dependency_report(spark: SparkSession, root: str) -> DataFrame:
    """Dependency lines for the five keyed star tables; valid and pruned lists written as text."""
    star = build_star(spark, root, stored=True)
    tables = {
        "trip": (star.trip, "id"),
        "location": (star.location, "id"),
        "ratecode": (star.ratecode, "id"),
        "payment": (star.payment, "id"),
        "vendor": (star.vendor, "id"),
    }
    return Fd.dependency_report(tables, S.FD_EXCLUDED_RHS, scratch_dir(spark, "dependency-report"))


# --- trip documents ----------------------------------------------------------------


def trip_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested trip documents, stored as JSON lines and read back with the declared schema."""
    path = scratch_dir(spark, "trip-documents")
    Doc.write_documents(Doc.trip_documents(build_star(spark, root)), path)
    return Doc.read_documents(spark, path)


def document_zone_activity(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and dropoffs per zone, counted from the nested documents."""
    return Doc.document_zone_activity(Doc.trip_documents(build_star(spark, root, numbered=False)))


def find_documents(spark: SparkSession, root: str, zones=None, start: str = "2023-01-01 00:00:00",
                   end: str = "2023-07-01 00:00:00") -> DataFrame:
    """Documents picked up in the given zones within [start, end).

    By default the zones are those the zone list classes as airports.
    """
    if zones is None:
        zones = (
            spark.read.parquet(R.table_path(root, "zone_lookup"))
            .filter(F.col("service_zone") == "Airports")
            .select("Zone")
        )
    return Doc.find_documents(Doc.trip_documents(build_star(spark, root)), zones, start, end)


def find_stored_documents(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2023-07-01") -> DataFrame:
    """Documents picked up at an airport within [start, end), found in a stored table that many searches can share."""
    star, out = build_star(spark, root), scratch_dir(spark, "document-table")
    Doc.write_document_table(Doc.trip_documents(star), out)
    airports = spark.read.parquet(R.table_path(root, "zone_lookup")).where("service_zone = 'Airports'").select("Zone")
    return Doc.search_document_table(spark.read.parquet(out), star.location, [r[0] for r in airports.distinct().collect()], start, end)


# --- storage: CSV export and load, clustered layout, keyed merge ----------------


def export_star_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the star as headed CSV folders (trip in whole-number form); returns the trip rows read back."""
    star = build_star(spark, root, stored=True)
    out = scratch_dir(spark, "star-csv")
    paths = Csv.export_star_csv(
        {"trip": star.trip, "trip_time": star.trip_time, "location": star.location, "ratecode": star.ratecode,
         "payment": star.payment, "vendor": star.vendor},
        out,
    )
    return spark.read.schema(S.TRIP_SCHEMA).option("header", True).csv(paths["trip"])


def load_typed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the trip table as CSV, then load it back by position into the declared schema, fail-fast."""
    star = build_star(spark, root)
    out = scratch_dir(spark, "star-csv")
    paths = Csv.export_star_csv({"trip": star.trip}, out)
    return Csv.load_typed_csv(spark, paths["trip"], S.TRIP_SCHEMA, f"{out}/trip_loaded")


def write_clustered_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store both facts bucketed by trip id (trip_time also partitioned by month); returns stored trips."""
    star = build_star(spark, root, stored=True)
    buckets = Tb.bucket_count(star.trip)
    out = scratch_dir(spark, "clustered")
    run = out.rsplit("-", 1)[-1]  # names of its own, so that no other run replaces the tables
    Tb.write_clustered_trips(star.trip, star.trip_time, out, buckets, f"trip_{run}", f"trip_time_{run}")
    return spark.table(f"trip_{run}")


def write_trips_for_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Store trips so that a filter on one code or zone reads few files; returns how many trips each such filter reads."""
    trip, out = build_star(spark, root, stored=True).trip, scratch_dir(spark, "trips-for-lookup")
    Tb.write_for_lookup(trip, out, Tb.LOOKUP_COLUMNS)
    return Tb.rows_read_by_value(spark.read.parquet(out), Tb.LOOKUP_COLUMNS)


def upsert_delivery_file(spark: SparkSession, root: str) -> DataFrame:
    """Store all delivered rows but one file's, then merge every delivered row in by key, twice."""
    kept = R.complete_rows(spark, *_paths(root))
    rows = ingest_ops.delivery_rows(kept)
    first_file = kept.agg(F.min("file_name")).first()[0]
    table = scratch_dir(spark, "trips-by-file")
    staging = scratch_dir(spark, "merge-staging")
    Tb.merge_by_key(spark, rows.filter(F.col("file_name") != F.lit(first_file)), table, S.DELIVERY_KEY, "file_name",
                    staging)
    for _ in range(2):
        Tb.merge_by_key(spark, rows, table, S.DELIVERY_KEY, "file_name", staging)
    return spark.read.parquet(table).select(*ingest_ops.DELIVERY_ROW_COLUMNS)


# --- whole jobs ---------------------------------------------------------------------


def approx_top_routes(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-revenue routes, estimated in double precision per zone-id pair."""
    return A.approx_top_routes(build_star(spark, root, numbered=False))


def star_analytics_suite(spark: SparkSession, root: str) -> DataFrame:
    """Build, clean and store the star schema, then answer and store the ten questions."""
    return Jobs.star_analytics_suite(spark, root, scratch_dir(spark, "suite"))


def trip_rule_mining(spark: SparkSession, root: str) -> DataFrame:
    """The whole rule-mining job, from delivered trips to rule text per size."""
    return Jobs.trip_rule_mining(spark, root, scratch_dir(spark, "rule-mining"))


def zone_payment_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Rules among named zones, payment type, distance and time-of-day factors."""
    return Jobs.zone_payment_patterns(build_star(spark, root, numbered=False))
