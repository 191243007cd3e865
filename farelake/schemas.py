"""Fixed schemas of every stored table.

Schemas are fixed on write and passed explicitly on read, so that drift in
the fare service's payload can never change a table's shape: a field the
service drops becomes NULL and a field it adds survives only in ``raw_json``.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per served fare record per pull, exactly as landed.
BRONZE = _struct(
    ("origin_requested", StringType()),
    ("destination_requested", StringType()),
    ("value", DoubleType()),
    ("currency", StringType()),
    ("depart_date", StringType()),
    ("return_date", StringType()),
    ("number_of_changes", IntegerType()),
    ("found_at", StringType()),
    ("distance", LongType()),
    ("raw_json", StringType()),
    ("pulled_at_utc", StringType()),
    ("pull_date", StringType()),
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# One landed fare-service response per route per run.
RESPONSES = _struct(
    ("response_id", LongType()),
    ("origin", StringType()),
    ("destination", StringType()),
    ("currency", StringType()),
    ("status", IntegerType()),
    ("body", StringType()),
    ("pulled_at_utc", StringType()),
    ("pull_date", StringType()),
)

# Route configuration; each side is a single code or a list of codes.
ROUTE_ENTRIES = _struct(
    ("entry_id", LongType()),
    ("origin", StringType()),
    ("origins", ArrayType(StringType())),
    ("destination", StringType()),
    ("destinations", ArrayType(StringType())),
)

HUBS = _struct(("hub", StringType()), ("region", StringType()))

# One typed row per unique observation.
STAGING = _struct(
    ("origin", StringType()),
    ("destination", StringType()),
    ("price", DoubleType()),
    ("currency", StringType()),
    ("depart_date", DateType()),
    ("return_date", DateType()),
    ("stops", IntegerType()),
    ("found_at", TimestampNTZType()),
    ("is_daily_aggregate", BooleanType()),
    ("distance_km", IntegerType()),
    ("first_seen_pull_date", DateType()),
    ("pulled_at_utc", TimestampNTZType()),
    ("raw_json", StringType()),
)

STAGING_COLUMNS = [f.name for f in STAGING.fields]

# The columns that identify one observation; NULL matches NULL.
DEDUP_KEY = ["origin", "destination", "depart_date", "found_at", "price", "stops"]

# Audit record of one pull day.
MANIFEST = _struct(
    ("pull_date", StringType()),
    ("started_at_utc", StringType()),
    ("finished_at_utc", StringType()),
    ("routes_attempted", LongType()),
    ("routes_succeeded", LongType()),
    ("records_per_route", MapType(StringType(), LongType())),
    ("failures", MapType(StringType(), StringType())),
)

TABLE_SCHEMAS = {
    "bronze_fares": BRONZE,
    "fare_responses": RESPONSES,
    "route_entries": ROUTE_ENTRIES,
    "hubs": HUBS,
}
