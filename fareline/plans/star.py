"""The star schema as a set of DataFrames, built from delivered files or read back from storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schema as S
from fareline.functions.columns import all_of
from fareline.functions.joins import broadcast_checked
from fareline.operators.ingest import build_trip_time, keyed_trips, timed_trips, trip_table
from fareline.session import materialize
from fareline.sources.dimensions import code_tables, load_locations, read_zone_lookup
from fareline.sources.trips import complete_rows, table_path

#: Dimensions larger than this are joined without a broadcast.
DIMENSION_BROADCAST_ROWS = 100_000


class Star:
    """Trip facts and their dimensions.

    When the facts come from freshly ingested rows, ``keyed`` holds that one
    frame (trip columns next to raw timestamps) and each fact is a projection
    of it, filtered by an optional keep-condition.  Cleaning rules then become
    conditions on one scan, and queries read both facts without joining them
    on the trip id.  Otherwise ``trip`` and ``trip_time`` are separate frames
    (for example stored tables) and are joined on the id when needed.
    """

    def __init__(self, location: DataFrame, ratecode: DataFrame, payment: DataFrame, vendor: DataFrame,
                 trip: DataFrame | None = None, trip_time: DataFrame | None = None,
                 keyed: DataFrame | None = None, trip_ok: Column | None = None, time_ok: Column | None = None,
                 sizes: dict | None = None):
        if keyed is None and (trip is None or trip_time is None):
            raise ValueError("a star needs either the keyed frame or both fact tables")
        self.location = location
        self.ratecode = ratecode
        self.payment = payment
        self.vendor = vendor
        self.keyed = keyed
        self.trip_ok = trip_ok
        self.time_ok = time_ok
        self._trip = trip
        self._trip_time = trip_time
        self._sizes = dict(sizes or {})

    @property
    def aligned(self) -> bool:
        return self.keyed is not None

    def _keyed_where(self, *conditions) -> DataFrame:
        conds = [c for c in conditions if c is not None]
        return self.keyed.filter(all_of(conds)) if conds else self.keyed

    @property
    def trip(self) -> DataFrame:
        if self.aligned:
            return trip_table(self._keyed_where(self.trip_ok))
        return self._trip

    @property
    def trip_time(self) -> DataFrame:
        if self.aligned:
            return build_trip_time(self._keyed_where(self.time_ok))
        return self._trip_time

    def timed(self) -> DataFrame:
        """Trips inner-joined with their trip_time rows on the trip id."""
        if self.aligned:
            return timed_trips(self._keyed_where(self.trip_ok, self.time_ok))
        return self.trip.join(self.trip_time, F.col("id") == F.col("tripid"))

    def dimension(self, name: str) -> DataFrame:
        """A dimension table, hinted for broadcast once its row count is checked."""
        df = getattr(self, name)
        if name not in self._sizes:
            self._sizes[name] = df.count()
        return broadcast_checked(df, DIMENSION_BROADCAST_ROWS, rows=self._sizes[name])

    def replace(self, **changes) -> "Star":
        values = dict(
            location=self.location, ratecode=self.ratecode, payment=self.payment, vendor=self.vendor,
            keyed=self.keyed, trip_ok=self.trip_ok, time_ok=self.time_ok,
            trip=self._trip, trip_time=self._trip_time,
        )
        sizes = {} if "location" in changes else dict(self._sizes)
        values.update(changes)
        return Star(sizes=sizes, **values)


def ingest_keyed(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """Kept, de-duplicated delivery rows of both formats under ``root``, with trip ids if ``numbered``."""
    paths = [table_path(root, S.CURRENT_FORMAT), table_path(root, S.LEGACY_FORMAT)]
    return keyed_trips(complete_rows(spark, *paths), numbered)


def dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Location and code dimensions read from ``root``."""
    dims = code_tables(spark, root)
    dims["location"] = load_locations(read_zone_lookup(spark, table_path(root, "zone_lookup")))
    return dims


def build_star(spark: SparkSession, root: str, numbered: bool = True, stored: bool = False) -> Star:
    """Build the star schema from the delivered trip files and code tables under ``root``.

    Questions that never use a trip's id leave out ``numbered``.  Jobs that read
    the facts several times set ``stored``: the ingested rows are then written
    once, instead of being ingested anew for each use.
    """
    keyed = ingest_keyed(spark, root, numbered)
    return Star(keyed=materialize(keyed, "ingested") if stored else keyed, **dimensions(spark, root))


STAR_TABLES = ["trip", "trip_time", "location", "ratecode", "payment", "vendor"]


def write_star(star: Star, root: str, mode: str = "overwrite") -> None:
    """Store the six star tables as Parquet folders under ``root``."""
    for name in STAR_TABLES:
        getattr(star, name).write.mode(mode).parquet(f"{root.rstrip('/')}/{name}")


def read_star(spark: SparkSession, root: str) -> Star:
    """Read stored star tables; facts are joined on the trip id when queried."""
    tables = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in STAR_TABLES}
    return Star(**tables)
