"""Staging: one typed row per unique fare observation.

Raw bronze rows are typed, flagged and deduplicated. A record served by
several consecutive pulls (the fare service repeats about 48 hours of
observations) collapses to the row of the earliest pull, whose date becomes
``first_seen_pull_date``. Rows whose date or timestamp text cannot be typed
are quarantined rather than staged, so one malformed record never fails the
whole build.

Scale notes: the dedup is a ``row_number() == 1`` window over the six-column
observation key. Catalyst turns it into a ``WindowGroupLimit`` applied on
both sides of the shuffle, so each map task forwards at most one row per key
and a hot key (for example one with NULLs in every key column) cannot pile
up in one reducer. Downstream marts call :func:`stage_observations` with
``keep_raw_json=False`` so the multi-kilobyte record text is pruned at the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import (
    invalid_text,
    is_midnight,
    parse_date,
    parse_timestamp,
)
from farelake.schemas import DEDUP_KEY

# Raw text columns that must be typable; anything else present is quarantined.
TYPED_TEXT_COLUMNS = ["depart_date", "return_date", "found_at", "pulled_at_utc"]


def _parsed(name: str):
    if name in ("depart_date", "return_date"):
        return parse_date(name)
    return parse_timestamp(name, allow_offset=(name == "pulled_at_utc"))


def cast_failure_flag():
    """True for a bronze row holding any non-null text that cannot be typed."""
    flags = [invalid_text(name, _parsed(name)) for name in TYPED_TEXT_COLUMNS]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def type_observations(bronze: DataFrame) -> DataFrame:
    """Rename and type the bronze columns, adding ``_quarantined``.

    Dates must be exactly ``YYYY-MM-DD`` and a real day; timestamps
    ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction (and, for the pull
    stamp, an optional ``+HH:MM`` offset that is dropped, keeping the clock).
    The quarantine flag sits in the same projection as the typed columns,
    so code generation evaluates each parse once for both.
    """
    return bronze.select(
        F.col("origin_requested").alias("origin"),
        F.col("destination_requested").alias("destination"),
        F.col("value").alias("price"),
        F.upper("currency").alias("currency"),
        parse_date("depart_date").alias("depart_date"),
        parse_date("return_date").alias("return_date"),
        F.col("number_of_changes").alias("stops"),
        parse_timestamp("found_at").alias("found_at"),
        F.col("distance").try_cast("int").alias("distance_km"),
        parse_date("pull_date").alias("pull_date"),
        parse_timestamp("pulled_at_utc", allow_offset=True).alias("pulled_at_utc"),
        F.col("raw_json"),
        cast_failure_flag().alias("_quarantined"),
    )


def flag_daily_aggregates(typed: DataFrame) -> DataFrame:
    """Flag midnight-stamped sightings, which the service uses for daily roll-ups."""
    return typed.withColumn("is_daily_aggregate", is_midnight("found_at"))


def dedupe_first_seen(flagged: DataFrame, keep_raw_json: bool = True) -> DataFrame:
    """Keep the earliest-pulled stageable row per observation key.

    Quarantined rows rank after every stageable row of their key and are
    dropped after the window, which removes them exactly as a filter before
    it would while typing each text only once (a filter before the window
    would be pushed below the projection and re-parse every text). Ties
    within one pull date are broken by pull stamp, currency, return date,
    distance and record text, so the result does not depend on how the
    input is partitioned.
    """
    order = [
        F.col("_quarantined").asc(),
        F.col("pull_date").asc_nulls_last(),
        F.col("pulled_at_utc").asc_nulls_last(),
        F.col("currency").asc_nulls_last(),
        F.col("return_date").asc_nulls_last(),
        F.col("distance_km").asc_nulls_last(),
    ]
    if keep_raw_json:
        order.append(F.col("raw_json").asc_nulls_last())
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*order)
    columns = [
        "origin",
        "destination",
        "price",
        "currency",
        "depart_date",
        "return_date",
        "stops",
        "found_at",
        "is_daily_aggregate",
        "distance_km",
        F.col("pull_date").alias("first_seen_pull_date"),
        "pulled_at_utc",
    ]
    if keep_raw_json:
        columns.append("raw_json")
    return (
        flagged.withColumn("_rn", F.row_number().over(w))
        .filter((F.col("_rn") == 1) & ~F.col("_quarantined"))
        .select(*columns)
    )


def stage_typed(typed: DataFrame, keep_raw_json: bool = True) -> DataFrame:
    """Quarantine, flag and deduplicate rows produced by :func:`type_observations`."""
    if not keep_raw_json:
        typed = typed.drop("raw_json")
    return dedupe_first_seen(flag_daily_aggregates(typed), keep_raw_json=keep_raw_json)


def stage_observations(bronze: DataFrame, keep_raw_json: bool = True) -> DataFrame:
    """Type, flag and deduplicate bronze into one row per observation."""
    return stage_typed(type_observations(bronze), keep_raw_json=keep_raw_json)


def register_staging(staging: DataFrame, name: str = "stg_price_observations") -> str:
    """Expose staging by name to SQL checks and ad-hoc queries without storing it."""
    staging.createOrReplaceTempView(name)
    return name


def bronze_cast_failures(bronze: DataFrame) -> DataFrame:
    """One row per bronze row and column whose text cannot be typed.

    This is the quarantine that staging sets aside; repeats are kept so a
    feed that serves the same bad record twice shows up twice.
    """
    candidates = F.array(
        *[
            F.struct(
                F.lit(name).alias("bad_column"),
                F.col(name).alias("bad_value"),
                invalid_text(name, _parsed(name)).alias("bad"),
            )
            for name in TYPED_TEXT_COLUMNS
        ]
    )
    return (
        bronze.select(
            "pull_date",
            "origin_requested",
            "destination_requested",
            "raw_json",
            F.explode(F.filter(candidates, lambda s: s["bad"])).alias("f"),
        )
        .select(
            "pull_date",
            "origin_requested",
            "destination_requested",
            F.col("f.bad_column").alias("bad_column"),
            F.col("f.bad_value").alias("bad_value"),
            "raw_json",
        )
    )


# DuckDB CTEs over the raw ``bronze_fares`` table: typed rows, and in ``kept``
# those that can be staged.
_STAGEABLE_TEMPLATE = r"""typed AS (
    SELECT origin_requested AS origin,
           destination_requested AS destination,
           value AS price,
           upper(currency) AS currency,
           CASE WHEN regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) END AS depart_date,
           CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) END AS return_date,
           number_of_changes AS stops,
           CASE WHEN regexp_full_match(found_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN try_cast(replace(found_at, 'T', ' ') AS TIMESTAMP) END AS found_at,
           CAST(distance AS INTEGER) AS distance_km,
           CASE WHEN regexp_full_match(pull_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(pull_date, '%Y-%m-%d') AS DATE) END AS pull_date,
           CASE WHEN regexp_full_match(pulled_at_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+[0-9]{2}:[0-9]{2})?')
                THEN try_cast(replace(regexp_replace(pulled_at_utc, '\+[0-9]{2}:[0-9]{2}$', ''), 'T', ' ') AS TIMESTAMP) END AS pulled_at_utc,
           raw_json,
           depart_date AS depart_text, return_date AS return_text,
           found_at AS found_text, pulled_at_utc AS pulled_text
    FROM {source}
),
kept AS (
    SELECT * FROM typed
    WHERE NOT ((depart_text IS NOT NULL AND depart_date IS NULL)
            OR (return_text IS NOT NULL AND return_date IS NULL)
            OR (found_text IS NOT NULL AND found_at IS NULL)
            OR (pulled_text IS NOT NULL AND pulled_at_utc IS NULL))
)"""
STAGEABLE_CTES = _STAGEABLE_TEMPLATE.replace("{source}", "bronze_fares")

# The same staging rows as the Spark plan gives, used to test it.
_STAGE_TEMPLATE = f"WITH {_STAGEABLE_TEMPLATE}" + r""",
ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY origin, destination, depart_date, found_at, price, stops
               ORDER BY pull_date NULLS LAST, pulled_at_utc NULLS LAST, currency NULLS LAST,
                        return_date NULLS LAST, distance_km NULLS LAST, raw_json NULLS LAST) AS rn
    FROM kept
)
SELECT origin, destination, price, currency, depart_date, return_date, stops,
       CAST(found_at AS TIMESTAMP) AS found_at,
       (hour(found_at) = 0 AND minute(found_at) = 0 AND second(found_at) = 0) AS is_daily_aggregate,
       distance_km, pull_date AS first_seen_pull_date,
       CAST(pulled_at_utc AS TIMESTAMP) AS pulled_at_utc, raw_json
FROM ranked WHERE rn = 1
"""


def stage_observations_sql(source: str = "bronze_fares") -> str:
    """The staging statement over any relation with the bronze columns."""
    return _STAGE_TEMPLATE.replace("{source}", source)


STAGE_OBSERVATIONS_SQL = stage_observations_sql()

# Quarantined bronze rows, one per failing column.
BRONZE_CAST_FAILURES_SQL = r"""
WITH checks AS (
    SELECT pull_date, origin_requested, destination_requested, raw_json,
           [ {'c': 'depart_date', 'v': depart_date,
              'bad': depart_date IS NOT NULL AND (NOT regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(depart_date, '%Y-%m-%d') IS NULL)},
             {'c': 'return_date', 'v': return_date,
              'bad': return_date IS NOT NULL AND (NOT regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(return_date, '%Y-%m-%d') IS NULL)},
             {'c': 'found_at', 'v': found_at,
              'bad': found_at IS NOT NULL AND (NOT regexp_full_match(found_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') OR try_cast(replace(found_at, 'T', ' ') AS TIMESTAMP) IS NULL)},
             {'c': 'pulled_at_utc', 'v': pulled_at_utc,
              'bad': pulled_at_utc IS NOT NULL AND (NOT regexp_full_match(pulled_at_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+[0-9]{2}:[0-9]{2})?') OR try_cast(replace(regexp_replace(pulled_at_utc, '\+[0-9]{2}:[0-9]{2}$', ''), 'T', ' ') AS TIMESTAMP) IS NULL)}
           ] AS cs
    FROM bronze_fares
),
flat AS (SELECT pull_date, origin_requested, destination_requested, raw_json, unnest(cs) AS f FROM checks)
SELECT pull_date, origin_requested, destination_requested,
       f.c AS bad_column, f.v AS bad_value, raw_json
FROM flat WHERE f.bad
"""


def with_staging(sql_body: str, source: str = "bronze_fares", prelude: str = "") -> str:
    """Prefix a DuckDB statement that reads ``staging`` with the staging CTE.

    ``prelude`` holds CTEs defined before staging, such as ``source``.
    """
    head = f"WITH {prelude},\n" if prelude else "WITH "
    return f"{head}staging AS ({stage_observations_sql(source)})\n{sql_body}"


def stage_observations_from_tables(spark, tables_dir: str):
    """Staging over the stored ``bronze_fares`` table, registered as a view."""
    from farelake.sources.tables import bronze_fares

    staging = stage_observations(bronze_fares(spark, tables_dir))
    register_staging(staging)
    return staging


def bronze_cast_failures_from_tables(spark, tables_dir: str):
    """Write the quarantine of untypable bronze rows and return what was written."""
    from farelake.sources.lake import publish_table, read_table_at
    from farelake.sources.tables import bronze_fares
    from farelake.sources.workspace import fresh_dir

    path = fresh_dir(spark, "quarantine")
    failures = bronze_cast_failures(bronze_fares(spark, tables_dir))
    publish_table(failures, path)
    return read_table_at(spark, path, failures.schema)
