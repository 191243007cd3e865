"""Route configuration: expanding entries into routes and planning requests.

An entry names its origin side and destination side either as one code or
as a list of codes; a non-empty list wins over the single code. Its routes
are the cross product, origins outer and destinations inner. Routes are
collected once each, in the order of their first appearance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.sizing import global_row_number

AIRPORT_CODE = r"^[A-Z]{3}\z"

# Fixed parameters of the daily pull request.
REQUEST_CURRENCY = "usd"
REQUEST_PARAMETERS = {
    "one_way": "true",
    "period_type": "year",
    "record_limit": 1000,
    "page": 1,
    "sorting": "price",
}


def used_codes(single: str, many: str) -> Column:
    """The codes an entry side uses: the list when non-empty, else the single code."""
    lst = F.col(many)
    return F.when(F.size(lst) > 0, lst).when(F.col(single).isNotNull(), F.array(F.col(single)))


def expand_routes(entries: DataFrame) -> DataFrame:
    """Distinct directed routes in first-occurrence order: ``route_pos, origin, destination``.

    An entry with no usable origin or destination side fails the job.
    Codes are compared exactly as written; self pairs are kept.
    """
    missing = F.concat(
        F.lit("route entry "), F.col("entry_id").cast("string"),
        F.lit(" has no usable origin or destination"),
    )
    sides = entries.select(
        "entry_id",
        F.coalesce(used_codes("origin", "origins"), F.raise_error(missing)).alias("os"),
        F.coalesce(used_codes("destination", "destinations"), F.raise_error(missing)).alias("ds"),
    )
    pairs = sides.select("entry_id", F.posexplode("os").alias("oi", "origin"), "ds").select(
        "entry_id", "oi", "origin", F.posexplode("ds").alias("di", "destination")
    )
    first = pairs.groupBy("origin", "destination").agg(
        F.min(F.struct("entry_id", "oi", "di")).alias("_first")
    )
    numbered = global_row_number(first, [F.col("_first")])
    return numbered.select(
        F.col("_pos").cast("long").alias("route_pos"), "origin", "destination"
    )


def build_requests(routes: DataFrame, currency: str = REQUEST_CURRENCY) -> DataFrame:
    """One fare request per route with the daily pull's fixed parameters."""
    p = REQUEST_PARAMETERS
    return routes.select(
        "route_pos",
        "origin",
        "destination",
        F.lit(currency.lower()).alias("currency"),
        F.lit(p["one_way"]).alias("one_way"),
        F.lit(p["period_type"]).alias("period_type"),
        F.lit(p["record_limit"]).cast("int").alias("record_limit"),
        F.lit(p["page"]).cast("int").alias("page"),
        F.lit(p["sorting"]).alias("sorting"),
    )


def validate_route_entries(entries: DataFrame) -> DataFrame:
    """Codes an entry would request that are not three upper-case letters.

    A side with neither a non-empty list nor a single code yields one row
    with a NULL code; a code listed twice yields two rows.
    """
    def side(name: str, single: str, many: str) -> DataFrame:
        codes = F.coalesce(used_codes(single, many), F.array(F.lit(None).cast("string")))
        return entries.select(
            "entry_id", F.lit(name).alias("side"), F.explode(codes).alias("code")
        )

    both = side("origin", "origin", "origins").unionByName(
        side("destination", "destination", "destinations")
    )
    return both.filter(~F.coalesce(F.col("code").rlike(AIRPORT_CODE), F.lit(False)))


def _entries(spark, tables_dir):
    from farelake.sources.tables import route_entries

    return route_entries(spark, tables_dir)


def expand_routes_from_tables(spark, tables_dir: str) -> DataFrame:
    """Distinct configured routes in first-occurrence order."""
    return expand_routes(_entries(spark, tables_dir))


def build_requests_from_tables(spark, tables_dir: str) -> DataFrame:
    """One planned fare request per configured route."""
    return build_requests(expand_routes(_entries(spark, tables_dir)))


def validate_route_entries_from_tables(spark, tables_dir: str) -> DataFrame:
    """Configured codes that are not three upper-case letters."""
    return validate_route_entries(_entries(spark, tables_dir))


_SIDES_SQL = """
sides AS (
    SELECT entry_id,
           CASE WHEN len(origins) > 0 THEN origins WHEN origin IS NOT NULL THEN [origin] END AS os,
           CASE WHEN len(destinations) > 0 THEN destinations
                WHEN destination IS NOT NULL THEN [destination] END AS ds
    FROM route_entries
)"""

EXPAND_ROUTES_SQL = f"""
WITH {_SIDES_SQL},
o AS (SELECT entry_id, ds, unnest(os) AS origin, unnest(generate_series(1, len(os))) AS oi FROM sides),
p AS (SELECT entry_id, oi, origin, unnest(ds) AS destination,
             unnest(generate_series(1, len(ds))) AS di FROM o),
f AS (SELECT origin, destination, min((entry_id, oi, di)) AS first FROM p GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first) AS BIGINT) AS route_pos, origin, destination FROM f
"""

BUILD_REQUESTS_SQL = f"""
WITH routes AS ({EXPAND_ROUTES_SQL})
SELECT route_pos, origin, destination, 'usd' AS currency, 'true' AS one_way,
       'year' AS period_type, CAST(1000 AS INTEGER) AS record_limit, CAST(1 AS INTEGER) AS page,
       'price' AS sorting
FROM routes
"""

VALIDATE_ROUTE_ENTRIES_SQL = f"""
WITH {_SIDES_SQL},
codes AS (
    SELECT entry_id, 'origin' AS side, unnest(coalesce(os, [NULL::VARCHAR])) AS code FROM sides
    UNION ALL
    SELECT entry_id, 'destination', unnest(coalesce(ds, [NULL::VARCHAR])) FROM sides
)
SELECT entry_id, side, code FROM codes
WHERE NOT coalesce(regexp_full_match(code, '[A-Z]{{3}}'), false)
"""
