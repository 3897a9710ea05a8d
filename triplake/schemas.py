"""Column contracts, conformed schemas and code tables for trip records.

Everything that must be spelled exactly (column names, code names, rule
labels) lives here so that operators take them as parameters instead of
hard-coding them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 column names a landed trip file must carry, in file order.
# Compared case-sensitively: "Airport_fee" has a capital A in the current layout.
TRIP_CONTRACT: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
    "request_source",
)

BATCH_COLUMNS: tuple[str, str] = ("batch_year", "batch_month")

# The conformed (Bronze after renaming) trip columns and their types.
CONFORMED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("request_source", T.StringType()),
    ]
)

# The raw table as landed: the contract columns plus the batch it was landed under.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("Airport_fee", T.DoubleType()) if f.name == "airport_fee" else f
        for f in CONFORMED_TRIP_SCHEMA.fields
    ]
    + [T.StructField("batch_year", T.IntegerType()), T.StructField("batch_month", T.IntegerType())]
)

# Columns derived by cleaning, in output order.
DERIVED_COLUMNS: tuple[str, ...] = (
    "trip_duration_minutes",
    "pickup_date",
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
)

MONEY_COLUMNS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
)

# The five columns that are NULL by design on flex-fare trips (payment_type 0).
FLEX_FARE_NULL_COLUMNS: tuple[str, ...] = (
    "passenger_count",
    "RatecodeID",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)

FLEX_FARE_CODE = 0

# Payment type codes and their names (the payment dimension).
PAYMENT_TYPES: tuple[tuple[int, str], ...] = (
    (0, "Flex Fare trip"),
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
)

# Known vendor codes and their names (the vendor dimension).
VENDORS: tuple[tuple[int, str], ...] = (
    (1, "Creative Mobile Technologies, LLC"),
    (2, "Curb Mobility, LLC"),
    (6, "Myle Technologies Inc"),
    (7, "Helix"),
)

# Invalid-row rules in the order their labels appear in a rejection reason.
# Rule 0 fires only when no other rule does and a required field is NULL.
RULE_LABELS: tuple[tuple[int, str], ...] = (
    (1, "negative fare_amount"),
    (2, "negative total_amount"),
    (3, "dropoff before pickup"),
    (4, "pickup_datetime outside plausible month window"),
    (5, "negative passenger_count"),
)
NULL_REQUIRED_LABEL = "null required field"

# Suspicion thresholds: a valid trip is flagged, not removed, above these.
SUSPICIOUS_DISTANCE_MILES = 100.0
SUSPICIOUS_FARE_AMOUNT = 500.0

# Days of margin around the batch month in which a pickup is plausible.
PLAUSIBLE_MARGIN_DAYS = 3

ZONE_SEED_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("attempt_seq", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
LEDGER_STATUSES: tuple[str, str] = ("success", "failed")

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("batch_year", T.IntegerType()),
        T.StructField("batch_month", T.IntegerType()),
        T.StructField("file_exists", T.BooleanType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
        T.StructField("num_rows", T.LongType()),
        T.StructField("read_error", T.StringType()),
    ]
)


def silver_columns() -> list[str]:
    """Silver column order: conformed trip columns, derived columns, flag, batch."""
    return (
        [f.name for f in CONFORMED_TRIP_SCHEMA.fields]
        + list(DERIVED_COLUMNS)
        + ["is_suspicious", *BATCH_COLUMNS]
    )


def quarantine_columns() -> list[str]:
    """Quarantine column order: Silver without the flag, then the reason and run time."""
    return (
        [f.name for f in CONFORMED_TRIP_SCHEMA.fields]
        + list(DERIVED_COLUMNS)
        + [*BATCH_COLUMNS, "rejection_reason", "pipeline_timestamp"]
    )
