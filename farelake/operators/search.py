"""Fare search over the lake: latest prices, cheapest tickets and month matrices.

These answer from recorded observations the questions a fare service's
search endpoints answer live. Each works per (origin, destination,
currency).

Plan notes: the page query is a ``row_number`` window with an upper bound,
which Catalyst runs as a ``WindowGroupLimit`` on both sides of the shuffle,
so a route holding a third of all rows still ships at most ``page * limit``
rows per map task. Deep pages first find the prices that hold their ranks. The cheapest-ticket pick is a ``min_by`` aggregate,
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from farelake.operators.sizing import broadcast_if_small
from farelake.operators.staging import with_staging
from farelake.sources.workspace import cut_lineage

ROUTE_CURRENCY = ["origin", "destination", "currency"]
#: Up to this rank Spark drops higher ones before the shuffle.
DEEP_RANK = 1000


def _cheapest_first(groups: list[str]) -> WindowSpec:
    order = [F.col(c).asc_nulls_last() for c in ("price", "depart_date", "found_at", "stops")]
    return Window.partitionBy(*groups).orderBy(*order)


def _ts(text: str) -> Column:
    return F.lit(text.replace("T", " ")).cast("timestamp_ntz")


def _deep_ranks(cand: DataFrame, lo: int, hi: int) -> DataFrame:
    """Ranks ``lo`` to ``hi`` of each route and currency, however far down they are.

    Counts per whole price tell which prices hold these ranks. Only their rows
    are sorted, each price on its own, so a busy route is shared by many tasks.
    """
    step = [*ROUTE_CURRENCY, "_step"]
    cand = cut_lineage(cand.withColumn("_step", F.rint("price")))
    below = Window.partitionBy(*ROUTE_CURRENCY).orderBy(F.col("_step").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counts = cand.groupBy(*step).agg(F.count("*").alias("_n"))
    steps = (
        counts.withColumn("_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
        .filter((F.col("_below") < hi) & (F.col("_below") + F.col("_n") >= lo))
        .select(*(F.col(c).alias(f"{c}_of") for c in step), "_below")
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in step]
    rank = F.row_number().over(_cheapest_first(step)) + F.col("_below")
    return cand.join(broadcast_if_small(steps), same).withColumn("rank_in_route", rank.cast("int")).filter(
        F.col("rank_in_route").between(lo, hi)
    ).select(*ROUTE_CURRENCY, "rank_in_route", "price", "depart_date", "found_at", "stops")


def latest_prices_page(
    staging: DataFrame,
    as_of: str,
    hours: int = 48,
    one_way: bool = True,
    limit: int = 100,
    page: int = 1,
) -> DataFrame:
    """A page of the cheapest fares seen in the ``hours`` before ``as_of``.

    Candidates were seen after ``as_of - hours`` and at or before ``as_of``;
    one-way means no return date. Per route and currency, candidates are
    ranked by price (NULL last) and ranks ``(page-1)*limit+1 .. page*limit``
    are returned.
    """
    if limit < 1 or page < 1:
        raise ValueError("limit and page must be positive")
    end = _ts(as_of)
    start = end - F.make_dt_interval(F.lit(0), F.lit(hours))
    cand = staging.filter((F.col("found_at") > start) & (F.col("found_at") <= end))
    if one_way:
        cand = cand.filter(F.col("return_date").isNull())
    w = _cheapest_first(ROUTE_CURRENCY)
    lo, hi = (page - 1) * limit + 1, page * limit
    if hi > DEEP_RANK:
        return _deep_ranks(cand.select(*ROUTE_CURRENCY, "price", "depart_date", "found_at", "stops"), lo, hi)
    ranked = cand.withColumn("rank_in_route", F.row_number().over(w))
    return ranked.filter((F.col("rank_in_route") <= hi) & (F.col("rank_in_route") >= lo)).select(
        *ROUTE_CURRENCY, "rank_in_route", "price", "depart_date", "found_at", "stops"
    )


def _day_filter(column: str, spec: str | None) -> Column | None:
    """``YYYY-MM`` keeps that month, ``YYYY-MM-DD`` that day, ``None`` everything."""
    if spec is None:
        return None
    c = F.col(column)
    if len(spec) == 7:
        first = F.lit(f"{spec}-01").cast("date")
        return (c >= first) & (c < F.add_months(first, 1))
    if len(spec) == 10:
        return c == F.lit(spec).cast("date")
    raise ValueError(f"expected YYYY-MM or YYYY-MM-DD, got {spec!r}")


def _bookable(staging: DataFrame) -> DataFrame:
    """Priced observations seen no later than their departure day."""
    return staging.filter(
        F.col("price").isNotNull() & (F.col("depart_date") >= F.to_date("found_at"))
    )


def cheapest_tickets(staging: DataFrame, depart: str | None = None, ret: str | None = None) -> DataFrame:
    """Cheapest recorded ticket per route and currency, optionally for a month or day."""
    cand = _bookable(staging)
    for cond in (_day_filter("depart_date", depart), _day_filter("return_date", ret)):
        if cond is not None:
            cand = cand.filter(cond)
    pick = F.min_by(
        F.struct("price", "depart_date", "return_date", "found_at", "stops"),
        F.struct("price", "depart_date", "found_at", "stops"),
    )
    return (
        cand.groupBy(*ROUTE_CURRENCY)
        .agg(pick.alias("t"))
        .select(*ROUTE_CURRENCY, "t.price", "t.depart_date", "t.return_date", "t.found_at", "t.stops")
    )


def month_matrix(staging: DataFrame, month: str) -> DataFrame:
    """Cheapest recorded fare and candidate count for each departure day of a month."""
    cand = _bookable(staging).filter(_day_filter("depart_date", month[:7]))
    return cand.groupBy(*ROUTE_CURRENCY, "depart_date").agg(
        F.min("price").alias("min_price"), F.count(F.lit(1)).alias("observations")
    )


# Parameters of the registered report queries.
REPORT_AS_OF = "2026-08-31 15:00:00"
REPORT_MONTH = "2026-10"


def _staging(spark, tables_dir):
    from farelake.operators.staging import stage_observations
    from farelake.sources.tables import bronze_fares

    return stage_observations(bronze_fares(spark, tables_dir), keep_raw_json=False)


def latest_prices_page_from_tables(spark, tables_dir: str) -> DataFrame:
    """First page of 100 one-way fares seen in the 48 hours before the report moment."""
    return latest_prices_page(_staging(spark, tables_dir), REPORT_AS_OF)


def cheapest_tickets_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest ticket per route and currency departing in the report month."""
    return cheapest_tickets(_staging(spark, tables_dir), depart=REPORT_MONTH)


def month_matrix_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest fare per departure day of the report month, per route and currency."""
    return month_matrix(_staging(spark, tables_dir), REPORT_MONTH)


LATEST_PRICES_PAGE_SQL = with_staging(
    """
SELECT origin, destination, currency, CAST(rn AS INTEGER) AS rank_in_route, price,
       depart_date, found_at, stops
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY origin, destination, currency
        ORDER BY price NULLS LAST, depart_date NULLS LAST, found_at NULLS LAST, stops NULLS LAST) AS rn
    FROM staging
    WHERE found_at > TIMESTAMP '2026-08-31 15:00:00' - INTERVAL 48 HOUR
      AND found_at <= TIMESTAMP '2026-08-31 15:00:00'
      AND return_date IS NULL
) WHERE rn BETWEEN 1 AND 100
"""
)

CHEAPEST_TICKETS_SQL = with_staging(
    """
SELECT origin, destination, currency, price, depart_date, return_date, found_at, stops
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY origin, destination, currency
        ORDER BY price, depart_date, found_at, stops NULLS FIRST) AS rn
    FROM staging
    WHERE price IS NOT NULL AND depart_date >= CAST(found_at AS DATE)
      AND depart_date >= DATE '2026-10-01' AND depart_date < DATE '2026-11-01'
) WHERE rn = 1
"""
)

MONTH_MATRIX_SQL = with_staging(
    """
SELECT origin, destination, currency, depart_date, min(price) AS min_price,
       count(*) AS observations
FROM staging
WHERE price IS NOT NULL AND depart_date >= CAST(found_at AS DATE)
  AND depart_date >= DATE '2026-10-01' AND depart_date < DATE '2026-11-01'
GROUP BY origin, destination, currency, depart_date
"""
)
