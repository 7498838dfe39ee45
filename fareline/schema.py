"""Declared schemas, column lists and lookup values of the taxi-trip star schema.

Generic operators in this package know nothing about taxis; everything that is
specific to the trip data (raw delivery formats, star-table columns, payment
label spellings, bins for basket mining, rule thresholds) lives here as data.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Raw delivery formats
# ---------------------------------------------------------------------------

#: Current delivery format (2023 onward), also the target raw schema.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_in_file", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

#: Older delivery format (2022): whole-number codes as long, payment type as a
#: free-text label, no congestion surcharge, airport fee spelled in lower case.
LEGACY_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_in_file", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

#: Columns that identify one delivered row.
DELIVERY_KEY = ["file_name", "row_in_file"]

#: Name of each delivery format's table.
CURRENT_FORMAT = "taxi_trips"
LEGACY_FORMAT = "taxi_trips_legacy"

# ---------------------------------------------------------------------------
# Star schema
# ---------------------------------------------------------------------------

MONEY = T.DecimalType(12, 2)

#: Trip fact columns in table order: (trip column, raw column, type).
TRIP_COLUMNS = [
    ("id", None, T.LongType()),
    ("passengercount", "passenger_count", T.IntegerType()),
    ("tripdistance", "trip_distance", MONEY),
    ("storeandfwdflag", "store_and_fwd_flag", T.StringType()),
    ("fareamount", "fare_amount", MONEY),
    ("extra", "extra", MONEY),
    ("mtatax", "mta_tax", MONEY),
    ("improvementsurcharge", "improvement_surcharge", MONEY),
    ("tipamount", "tip_amount", MONEY),
    ("tollsamount", "tolls_amount", MONEY),
    ("totalamount", "total_amount", MONEY),
    ("congestionsurcharge", "congestion_surcharge", MONEY),
    ("airportfee", "Airport_fee", MONEY),
    ("vendor", "VendorID", T.IntegerType()),
    ("paymenttype", "payment_type", T.IntegerType()),
    ("ratecode", "RatecodeID", T.IntegerType()),
    ("pickuplocation", "PULocationID", T.IntegerType()),
    ("dropofflocation", "DOLocationID", T.IntegerType()),
]

TRIP_COLUMN_NAMES = [name for name, _, _ in TRIP_COLUMNS]

TRIP_SCHEMA = T.StructType(
    [T.StructField(name, dtype, name != "id") for name, _, dtype in TRIP_COLUMNS]
)

TRIP_TIME_SCHEMA = T.StructType(
    [
        T.StructField("tripid", T.LongType()),
        T.StructField("pickupdate", T.DateType()),
        T.StructField("pickuptime", T.StringType()),
        T.StructField("dropoffdate", T.DateType()),
        T.StructField("dropofftime", T.StringType()),
        T.StructField("dayofweek", T.IntegerType()),
        T.StructField("isweekend", T.BooleanType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("dropoff_ts", T.TimestampNTZType()),
    ]
)

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

#: Money columns whose exported form is rounded to a whole number (ties to even).
ROUNDED_ON_EXPORT = [
    "tripdistance",
    "fareamount",
    "extra",
    "mtatax",
    "tipamount",
    "tollsamount",
    "totalamount",
    "congestionsurcharge",
    "airportfee",
]

#: Columns whose exported form is truncated toward zero.
TRUNCATED_ON_EXPORT = [
    "passengercount",
    "improvementsurcharge",
    "vendor",
    "paymenttype",
    "ratecode",
    "pickuplocation",
    "dropofflocation",
]

#: Primary keys of the keyed star tables.
PRIMARY_KEYS = {
    "trip": "id",
    "location": "id",
    "ratecode": "id",
    "payment": "id",
    "vendor": "id",
}

#: Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("trip", "vendor", "vendor", "id"),
    ("trip", "paymenttype", "payment", "id"),
    ("trip", "ratecode", "ratecode", "id"),
    ("trip", "pickuplocation", "location", "id"),
    ("trip", "dropofflocation", "location", "id"),
    ("trip_time", "tripid", "trip", "id"),
]

#: Code tables: dimension name -> (source table, description column).
CODE_TABLES = {
    "ratecode": ("rate_code", "description"),
    "payment": ("payment_method", "description"),
    "vendor": ("meter_vendor", "name"),
}

# Legacy payment labels, matched after trimming spaces and upper-casing.
# Any other non-null text means "unknown" (code 5).
PAYMENT_LABEL_CODES = {
    "CRD": 1,
    "CREDIT": 1,
    "CREDIT CARD": 1,
    "CSH": 2,
    "CASH": 2,
    "NOC": 3,
    "NO CHARGE": 3,
    "DIS": 4,
    "DISPUTE": 4,
    "UNK": 5,
    "UNKNOWN": 5,
    "VOD": 6,
    "VOIDED": 6,
}
UNRECOGNIZED_PAYMENT_CODE = 5

# ---------------------------------------------------------------------------
# Functional-dependency discovery
# ---------------------------------------------------------------------------

#: Right-hand sides never considered for the trip table.
FD_EXCLUDED_RHS = ["mtatax", "improvementsurcharge"]

# ---------------------------------------------------------------------------
# Basket mining
# ---------------------------------------------------------------------------

INF = float("inf")

# Bins of each measure: (label, lower bound included, upper bound excluded).
PASSENGER_BINS = [("<6", 0, 6), ("6+", 6, INF)]
DISTANCE_BINS = [("<1", 0, 1), ("1-5", 1, 5), ("5-10", 5, 10), ("10+", 10, INF)]
AMOUNT_BINS = [("<100", 0, 100), ("100-500", 100, 500), ("500-1000", 500, 1000), ("1000+", 1000, INF)]
# The "0" bin is empty ([0, 0)), so a zero tip falls into "<50".
TIP_BINS = [("0", 0, 0), ("<50", 0, 50), ("50-100", 50, 100), ("100+", 100, INF)]
TOLL_BINS = [("<50", 0, 50), ("50-100", 50, 100), ("100+", 100, INF)]

#: Binned trip columns in order: (output column, trip column, bins or None for a kept code).
BIN_SPEC = [
    ("passengercount", "passengercount", PASSENGER_BINS),
    ("tripdistance", "tripdistance", DISTANCE_BINS),
    ("ratecodeid", "ratecode", None),
    ("storeandfwdflag", "storeandfwdflag", None),
    ("paymenttype", "paymenttype", None),
    ("fareamount", "fareamount", AMOUNT_BINS),
    ("tipamount", "tipamount", TIP_BINS),
    ("tollsamount", "tollsamount", TOLL_BINS),
    ("totalamount", "totalamount", AMOUNT_BINS),
    ("pulocationid", "pickuplocation", None),
    ("dolocationid", "dropofflocation", None),
]

BASKET_COLUMNS = [name for name, _, _ in BIN_SPEC]

#: Default absolute minimum basket count for frequent itemsets.
DEFAULT_MIN_COUNT = 1000

#: Rule thresholds per rule size: k -> (minimum support, minimum confidence),
#: support measured as a fraction of baskets, bounds inclusive.
DEFAULT_RULE_THRESHOLDS = {
    2: (Fraction("0.88"), Fraction("0.8")),
    3: (Fraction("0.88"), Fraction("0.8")),
    4: (Fraction("0.935"), Fraction("0.9")),
}
