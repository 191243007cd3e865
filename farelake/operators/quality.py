"""Data checks and data-quality reports.

A check is a named count of violations; a report gives each check a
failure count and warn/error flags (both simply "failures is not zero").
All checks on one table are fused into a single aggregate, so the table is
read once however many checks run, and the per-day profiles are one
aggregate per pull day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import (
    days_between,
    is_midnight,
    parse_date,
    parse_timestamp,
    route_key,
)
from farelake.operators.marts import DAILY_SUMMARY_SELECT_SQL, FACT_SELECT_SQL
from farelake.operators.sizing import broadcast_if_small, global_row_number
from farelake.operators.staging import cast_failure_flag, with_staging

ACCEPTED_CURRENCIES = ("USD",)
PRICE_FLOOR = 0.0  # a fare must be above this
PRICE_CEILING = 20000.0  # and at most this


@dataclass(frozen=True)
class Check:
    """A named data check.

    ``violation`` marks a violating row. With ``distinct_of`` set, the
    failure count is the number of distinct non-NULL values of that column
    among violating rows (one per bad value, as accepted-value checks
    report), otherwise the number of violating rows.
    """

    name: str
    violation: Column
    distinct_of: str | None = None

    def failures(self) -> Column:
        if self.distinct_of is None:
            return F.count_if(self.violation)
        return F.count_distinct(F.when(self.violation, F.col(self.distinct_of)))


def not_null(column: str, name: str | None = None) -> Check:
    return Check(name or f"{column}_not_null", F.col(column).isNull())


def accepted_values(column: str, values, name: str | None = None) -> Check:
    c = F.col(column)
    return Check(name or f"{column}_accepted", c.isNotNull() & ~c.isin(list(values)), column)


def price_range(column: str = "price", name: str = "price_sane") -> Check:
    c = F.col(column)
    return Check(name, (c <= PRICE_FLOOR) | (c > PRICE_CEILING))


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure count of every check, in one pass: ``check_name, failures``."""
    wide = df.agg(*[c.failures().cast("long").alias(c.name) for c in checks])
    return wide.unpivot([], [c.name for c in checks], "check_name", "failures")


def quality_report(results: DataFrame) -> DataFrame:
    """Add the warn and error flags to check results."""
    flag = F.col("failures") != 0
    return results.select("check_name", "failures", flag.alias("should_warn"), flag.alias("should_error"))


def staging_checks() -> list[Check]:
    """The six checks staging must pass before any mart is rebuilt."""
    return [
        not_null("origin"),
        not_null("destination"),
        not_null("price"),
        not_null("depart_date"),
        accepted_values("currency", ACCEPTED_CURRENCIES),
        price_range(),
    ]


def fact_checks() -> list[Check]:
    return [
        not_null("route", "fact_route_not_null"),
        not_null("days_before_departure", "fact_days_before_departure_not_null"),
    ]


def summary_checks() -> list[Check]:
    return [
        not_null("route", "summary_route_not_null"),
        not_null("min_price", "summary_min_price_not_null"),
    ]


def staging_quality_report(staging: DataFrame) -> DataFrame:
    return quality_report(run_checks(staging, staging_checks()))


def mart_quality_report(fact: DataFrame, daily: DataFrame) -> DataFrame:
    return quality_report(run_checks(fact, fact_checks()).unionByName(run_checks(daily, summary_checks())))


def currency_violations(staging: DataFrame, accepted=ACCEPTED_CURRENCIES) -> DataFrame:
    """Each non-accepted currency in staging with its observation count."""
    c = F.col("currency")
    return (
        staging.filter(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def price_range_violations(staging: DataFrame) -> DataFrame:
    """Staged observations with an implausible price: zero, negative or above the ceiling."""
    return staging.filter(price_range().violation).select(
        "origin", "destination", "depart_date", "found_at", "price", "stops", "first_seen_pull_date"
    )


def bronze_quality_profile(bronze: DataFrame) -> DataFrame:
    """Per pull day counts of raw record defects."""
    found = parse_timestamp("found_at")
    depart = parse_date("depart_date")
    v = F.col("value")
    return bronze.groupBy("pull_date").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(v <= 0).alias("non_positive_value"),
        F.count_if(v > PRICE_CEILING).alias("over_limit_value"),
        F.count_if(F.upper("currency") != "USD").alias("non_usd"),
        F.count_if(F.col("number_of_changes").isNull()).alias("null_stops"),
        F.count_if(cast_failure_flag()).alias("bad_text"),
        F.count_if(is_midnight(found)).alias("midnight_found"),
        F.count_if(depart < F.to_date(found)).alias("stale"),
    )


def pull_yield_daily(bronze: DataFrame, staging: DataFrame) -> DataFrame:
    """Per pull day: rows landed, routes served, new observations, repeats, quarantined."""
    landed = bronze.groupBy(parse_date("pull_date").alias("pull_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("origin_requested", "destination_requested").alias("routes"),
        F.count_if(cast_failure_flag()).alias("quarantined"),
    )
    new = staging.groupBy(F.col("first_seen_pull_date").alias("pull_date")).agg(
        F.count(F.lit(1)).alias("new_observations")
    )
    return (
        landed.join(new, "pull_date", "left")
        .fillna(0, subset=["new_observations"])
        .select(
            "pull_date",
            "bronze_rows",
            "routes",
            "quarantined",
            "new_observations",
            (F.col("bronze_rows") - F.col("quarantined") - F.col("new_observations")).alias(
                "repeated_rows"
            ),
        )
    )


def route_coverage_gaps(bronze: DataFrame) -> DataFrame:
    """Pull days between a route's first and last appearance on which it returned nothing.

    Pull days are numbered once over the whole table; each route's present
    days are then compared with their predecessor, so a gap is a jump of
    more than one number and its missing days are generated from the
    numbering. Days without any run are not numbered and never count.
    """
    days = bronze.select("pull_date").filter(F.col("pull_date").isNotNull()).distinct()
    numbered = broadcast_if_small(global_row_number(days, [F.col("pull_date")]))
    present = (
        bronze.select(
            F.col("origin_requested").alias("origin"),
            F.col("destination_requested").alias("dest"),
            "pull_date",
        )
        .distinct()
        .join(numbered, "pull_date")
    )
    w = Window.partitionBy("origin", "dest").orderBy("_pos")
    jumps = present.withColumn("_prev", F.lag("_pos").over(w)).filter(
        F.col("_pos") - F.col("_prev") > 1
    )
    missing = jumps.select(
        "origin",
        "dest",
        F.explode(F.sequence(F.col("_prev") + 1, F.col("_pos") - 1)).alias("_pos"),
    )
    return missing.join(numbered, "_pos").select(
        "origin", "dest", parse_date("pull_date").alias("missing_pull_date")
    )


def route_catalog(staging: DataFrame) -> DataFrame:
    """Dimension of collected routes with span, volume and reported distance."""
    return staging.groupBy("origin", "destination").agg(
        F.min("first_seen_pull_date").alias("first_seen"),
        F.max("first_seen_pull_date").alias("last_seen"),
        F.count_distinct("first_seen_pull_date").alias("pull_days"),
        F.count(F.lit(1)).alias("observations"),
        F.min("distance_km").alias("min_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
    ).select(
        "origin",
        "destination",
        route_key("origin", "destination").alias("route"),
        "first_seen",
        "last_seen",
        "pull_days",
        "observations",
        "min_distance_km",
        "max_distance_km",
    )


LATENCY_CAP_DAYS = 3


def observation_latency_daily(staging: DataFrame, cap: int = LATENCY_CAP_DAYS) -> DataFrame:
    """New observations per pull day split by days between sighting and pull (capped)."""
    lag = days_between("first_seen_pull_date", F.to_date("found_at")).cast("int")
    capped = F.when(lag >= cap, F.lit(cap)).otherwise(lag)
    return (
        staging.filter(F.col("found_at").isNotNull())
        .groupBy(F.col("first_seen_pull_date").alias("pull_date"), capped.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("observations"))
    )


# --------------------------------------------------------------------------
# Jobs over the stored tables.


def _bronze(spark, tables_dir):
    from farelake.sources.tables import bronze_fares

    return bronze_fares(spark, tables_dir)


def _staging(spark, tables_dir):
    from farelake.operators.staging import stage_observations

    return stage_observations(_bronze(spark, tables_dir), keep_raw_json=False)


def staging_quality_report_from_tables(spark, tables_dir: str) -> DataFrame:
    """The six staging checks with failure counts and flags."""
    return staging_quality_report(_staging(spark, tables_dir))


def mart_quality_report_from_tables(spark, tables_dir: str) -> DataFrame:
    """The four mart checks on freshly computed marts."""
    from farelake.operators.marts import fact_price_observations, route_daily_summary
    from farelake.sources.lake import publish_table, read_table_at
    from farelake.sources.workspace import fresh_dir

    # Both marts read it, so it is worked out once.
    staged, path = _staging(spark, tables_dir), fresh_dir(spark, "staging")
    publish_table(staged, path)
    staging = read_table_at(spark, path, staged.schema)
    return mart_quality_report(fact_price_observations(staging), route_daily_summary(staging))


def currency_violations_from_tables(spark, tables_dir: str) -> DataFrame:
    """Staged currencies other than USD with their observation counts."""
    return currency_violations(_staging(spark, tables_dir))


def price_range_violations_from_tables(spark, tables_dir: str) -> DataFrame:
    """Staged observations with an implausible price."""
    return price_range_violations(_staging(spark, tables_dir))


def bronze_quality_profile_from_tables(spark, tables_dir: str) -> DataFrame:
    """Per pull day counts of raw record defects."""
    return bronze_quality_profile(_bronze(spark, tables_dir))


def pull_yield_daily_from_tables(spark, tables_dir: str) -> DataFrame:
    """Per pull day rows, routes, new observations, repeats and quarantined rows."""
    return pull_yield_daily(_bronze(spark, tables_dir), _staging(spark, tables_dir))


def route_coverage_gaps_from_tables(spark, tables_dir: str) -> DataFrame:
    """Pull days inside a route's collection span on which it returned nothing."""
    return route_coverage_gaps(_bronze(spark, tables_dir))


def route_catalog_from_tables(spark, tables_dir: str) -> DataFrame:
    """Collected routes with span, volume and reported distance."""
    return route_catalog(_staging(spark, tables_dir))


def observation_latency_daily_from_tables(spark, tables_dir: str) -> DataFrame:
    """New observations per pull day by days between sighting and pull."""
    return observation_latency_daily(_staging(spark, tables_dir))


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used as test oracles.

STAGING_QUALITY_REPORT_SQL = with_staging(
    """
, counts AS (
    SELECT 'origin_not_null' AS check_name, count(*) FILTER (WHERE origin IS NULL) AS failures FROM staging
    UNION ALL SELECT 'destination_not_null', count(*) FILTER (WHERE destination IS NULL) FROM staging
    UNION ALL SELECT 'price_not_null', count(*) FILTER (WHERE price IS NULL) FROM staging
    UNION ALL SELECT 'depart_date_not_null', count(*) FILTER (WHERE depart_date IS NULL) FROM staging
    UNION ALL SELECT 'currency_accepted', count(DISTINCT currency) FILTER (WHERE currency <> 'USD') FROM staging
    UNION ALL SELECT 'price_sane', count(*) FILTER (WHERE price <= 0 OR price > 20000) FROM staging
)
SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM counts
"""
)

MART_QUALITY_REPORT_SQL = with_staging(
    f"""
, fact AS ({FACT_SELECT_SQL}), daily AS ({DAILY_SUMMARY_SELECT_SQL}),
counts AS (
    SELECT 'fact_route_not_null' AS check_name, count(*) FILTER (WHERE route IS NULL) AS failures FROM fact
    UNION ALL SELECT 'fact_days_before_departure_not_null', count(*) FILTER (WHERE days_before_departure IS NULL) FROM fact
    UNION ALL SELECT 'summary_route_not_null', count(*) FILTER (WHERE route IS NULL) FROM daily
    UNION ALL SELECT 'summary_min_price_not_null', count(*) FILTER (WHERE min_price IS NULL) FROM daily
)
SELECT check_name, failures, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM counts
"""
)

CURRENCY_VIOLATIONS_SQL = with_staging(
    """
SELECT currency AS value_field, count(*) AS n_records
FROM staging WHERE currency IS NOT NULL AND currency <> 'USD' GROUP BY currency
"""
)

PRICE_RANGE_VIOLATIONS_SQL = with_staging(
    """
SELECT origin, destination, depart_date, found_at, price, stops, first_seen_pull_date
FROM staging WHERE price <= 0 OR price > 20000
"""
)

_VALID_FOUND = "CASE WHEN regexp_full_match(found_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') THEN try_cast(replace(found_at, 'T', ' ') AS TIMESTAMP) END"
_VALID_DEPART = "CASE WHEN regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) END"
_BAD_TEXT = """(
    (depart_date IS NOT NULL AND (NOT regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(depart_date, '%Y-%m-%d') IS NULL))
 OR (return_date IS NOT NULL AND (NOT regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(return_date, '%Y-%m-%d') IS NULL))
 OR (found_at IS NOT NULL AND (NOT regexp_full_match(found_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?') OR try_cast(replace(found_at, 'T', ' ') AS TIMESTAMP) IS NULL))
 OR (pulled_at_utc IS NOT NULL AND (NOT regexp_full_match(pulled_at_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(\\+[0-9]{2}:[0-9]{2})?') OR try_cast(replace(regexp_replace(pulled_at_utc, '\\+[0-9]{2}:[0-9]{2}$', ''), 'T', ' ') AS TIMESTAMP) IS NULL))
)"""

BRONZE_QUALITY_PROFILE_SQL = f"""
SELECT pull_date, count(*) AS bronze_rows,
       count(*) FILTER (WHERE value IS NULL) AS null_value,
       count(*) FILTER (WHERE value <= 0) AS non_positive_value,
       count(*) FILTER (WHERE value > 20000) AS over_limit_value,
       count(*) FILTER (WHERE upper(currency) <> 'USD') AS non_usd,
       count(*) FILTER (WHERE number_of_changes IS NULL) AS null_stops,
       count(*) FILTER (WHERE {_BAD_TEXT}) AS bad_text,
       count(*) FILTER (WHERE hour({_VALID_FOUND}) = 0 AND minute({_VALID_FOUND}) = 0
                          AND second({_VALID_FOUND}) = 0) AS midnight_found,
       count(*) FILTER (WHERE {_VALID_DEPART} < CAST({_VALID_FOUND} AS DATE)) AS stale
FROM bronze_fares GROUP BY pull_date
"""

PULL_YIELD_DAILY_SQL = with_staging(
    f"""
, landed AS (
    SELECT CAST(pull_date AS DATE) AS pull_date, count(*) AS bronze_rows,
           count(DISTINCT (origin_requested, destination_requested)) AS routes,
           count(*) FILTER (WHERE {_BAD_TEXT}) AS quarantined
    FROM bronze_fares GROUP BY 1
),
new AS (SELECT first_seen_pull_date AS pull_date, count(*) AS n FROM staging GROUP BY 1)
SELECT l.pull_date, bronze_rows, routes, quarantined, coalesce(n, 0) AS new_observations,
       bronze_rows - quarantined - coalesce(n, 0) AS repeated_rows
FROM landed l LEFT JOIN new USING (pull_date)
"""
)

# Brute force: every (route, day) pair inside the route's span that has no row.
ROUTE_COVERAGE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT pull_date FROM bronze_fares WHERE pull_date IS NOT NULL),
spans AS (
    SELECT origin_requested AS origin, destination_requested AS dest,
           min(pull_date) AS first_day, max(pull_date) AS last_day
    FROM bronze_fares GROUP BY 1, 2
)
SELECT s.origin, s.dest, CAST(d.pull_date AS DATE) AS missing_pull_date
FROM spans s JOIN days d ON d.pull_date > s.first_day AND d.pull_date < s.last_day
WHERE NOT EXISTS (
    SELECT 1 FROM bronze_fares b
    WHERE b.origin_requested = s.origin AND b.destination_requested = s.dest
      AND b.pull_date = d.pull_date)
"""

ROUTE_CATALOG_SQL = with_staging(
    """
SELECT origin, destination, origin || '-' || destination AS route,
       min(first_seen_pull_date) AS first_seen, max(first_seen_pull_date) AS last_seen,
       count(DISTINCT first_seen_pull_date) AS pull_days, count(*) AS observations,
       min(distance_km) AS min_distance_km, max(distance_km) AS max_distance_km
FROM staging GROUP BY origin, destination
"""
)

OBSERVATION_LATENCY_DAILY_SQL = with_staging(
    """
SELECT first_seen_pull_date AS pull_date,
       CAST(CASE WHEN first_seen_pull_date - CAST(found_at AS DATE) >= 3 THEN 3
                 ELSE first_seen_pull_date - CAST(found_at AS DATE) END AS INTEGER) AS lag_days,
       count(*) AS observations
FROM staging WHERE found_at IS NOT NULL GROUP BY 1, 2
"""
)
