"""The fare graph: airports are nodes, the cheapest fare per route and day an edge.

Split-ticket questions compare a through fare with two (or three) separately
ticketed legs through a positioning hub, where the next leg leaves on the
same day or the next morning.

Plan notes:

* Fares are aggregated to one row per (route, departure day) before any
  join, which shrinks raw records by orders of magnitude.
* The date band ("same day or next") is turned into an equi-join by
  exploding each left row into one row per allowed offset, so the join key
  is (airport, day) rather than airport alone; no band is tested per pair.
* For every through fare the joins go through-fare -> its own first legs ->
  matching second legs, so intermediates stay within |through fares| x
  |hubs| x offsets instead of every inbound x outbound pair at a hub.
* The hub list is broadcast only after its size has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import parse_date, shift_days
from farelake.operators.sizing import broadcast_if_small, join_shared
from farelake.sources.workspace import cut_lineage

# Positioning hubs the single-route comparison considers by default.
DEFAULT_HUBS = ("KEF", "DUB", "LIS", "LGW", "ICN", "TPE", "NRT", "MEX", "BOG", "LIM", "FLL")
DEFAULT_ORIGIN = "DTW"
DEFAULT_DESTINATION = "LHR"

# A leg fare outside this range is treated as a data error in itineraries.
LOWEST_SANE_FARE = 0.0
HIGHEST_SANE_FARE = 20000.0


def cheapest_per_departure(bronze: DataFrame) -> DataFrame:
    """Least fare ever recorded per route and departure-date text (NULL if all NULL)."""
    return bronze.groupBy(
        F.col("origin_requested").alias("origin"),
        F.col("destination_requested").alias("dest"),
        F.col("depart_date"),
    ).agg(F.min("value").alias("min_price"))


def dated_fares(bronze: DataFrame) -> DataFrame:
    """Least fare per route and valid departure day: ``origin, dest, day, fare``.

    Rows whose departure text is not a real ``YYYY-MM-DD`` day carry no
    fare. A group whose values are all NULL keeps a NULL fare.
    """
    return (
        bronze.select(
            F.col("origin_requested").alias("origin"),
            F.col("destination_requested").alias("dest"),
            parse_date("depart_date").alias("day"),
            F.col("value"),
        )
        .filter(F.col("day").isNotNull())
        .groupBy("origin", "dest", "day")
        .agg(F.min("value").alias("fare"))
    )


def _offsets(df: DataFrame, day: str, max_overnight: int, out: str) -> DataFrame:
    """One row per allowed next-leg day: ``day + 0 .. day + max_overnight``."""
    return df.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(max_overnight)))).withColumn(
        out, shift_days(F.col(day), F.col("_k"))
    )


def _compare(cand: DataFrame, leg2: DataFrame, max_overnight: int, join_keys: list[str],
             lead: list[str]) -> DataFrame:
    """Join through-fare candidates with second legs and compute savings."""
    joined = _offsets(cand, "day", max_overnight, "day2").join(leg2, join_keys + ["day2"])
    split_total = F.col("leg1_price") + F.col("leg2_price")
    return joined.select(
        *lead,
        F.date_format("day", "yyyy-MM-dd").alias("depart_date"),
        F.col("hub").alias("via_hub"),
        F.col("_k").cast("long").alias("overnight_days"),
        F.col("through_fare"),
        F.col("leg1_price"),
        F.col("leg2_price"),
        split_total.alias("split_total"),
        (F.col("through_fare") - split_total).alias("savings"),
    )


def split_ticket_opportunities(
    bronze: DataFrame,
    origin: str = DEFAULT_ORIGIN,
    dest: str = DEFAULT_DESTINATION,
    hubs=DEFAULT_HUBS,
    max_overnight: int = 1,
) -> DataFrame:
    """Two tickets via a hub versus the through fare, for one route.

    One row per departure day with a through fare, hub and second-leg day
    where both legs have fares. Losses are kept.
    """
    hubs = list(dict.fromkeys(hubs))
    # Only rows that leave the origin or reach the destination matter; the
    # predicate reaches the Parquet scan.
    touching = bronze.filter(
        (F.col("origin_requested") == origin) | (F.col("destination_requested") == dest)
    )
    # Aggregated once and checkpointed: the three legs below read this small
    # table instead of scanning the raw records three times.
    fares = cut_lineage(dated_fares(touching))
    through = fares.filter((F.col("origin") == origin) & (F.col("dest") == dest)).select(
        "day", F.col("fare").alias("through_fare")
    )
    leg1 = fares.filter((F.col("origin") == origin) & F.col("dest").isin(hubs)).select(
        "day", F.col("dest").alias("hub"), F.col("fare").alias("leg1_price")
    )
    leg2 = fares.filter(F.col("origin").isin(hubs) & (F.col("dest") == dest)).select(
        F.col("origin").alias("hub"), F.col("day").alias("day2"), F.col("fare").alias("leg2_price")
    )
    cand = through.join(leg1, "day")
    return _compare(cand, leg2, max_overnight, ["hub"], [])


def rank_savings(comparison: DataFrame) -> DataFrame:
    """Biggest savings first; options without a savings figure last."""
    return comparison.orderBy(
        F.col("savings").desc_nulls_last(), "depart_date", "via_hub", "overnight_days"
    )


def hub_codes(hubs: DataFrame) -> DataFrame:
    """Distinct hub codes; a hub listed twice counts once."""
    return hubs.select("hub").filter(F.col("hub").isNotNull()).distinct()


def split_tickets_all_routes(bronze: DataFrame, hubs: DataFrame, max_overnight: int = 1) -> DataFrame:
    """Split-ticket comparison for every through route and every listed hub."""
    fares = cut_lineage(dated_fares(bronze))
    hub_set = broadcast_if_small(hub_codes(hubs))
    through = fares.filter(F.col("origin") != F.col("dest")).select(
        "origin", "dest", "day", F.col("fare").alias("through_fare")
    )
    leg1 = (
        fares.join(hub_set, fares["dest"] == hub_set["hub"], "inner")
        .filter(F.col("origin") != F.col("hub"))
        .select("origin", "hub", "day", F.col("fare").alias("leg1_price"))
    )
    leg2 = fares.join(hub_set, fares["origin"] == hub_set["hub"], "inner").select(
        "hub", "dest", F.col("day").alias("day2"), F.col("fare").alias("leg2_price")
    )
    cand = through.join(leg1, ["origin", "day"]).filter(F.col("hub") != F.col("dest"))
    return _compare(cand, leg2, max_overnight, ["hub", "dest"], ["origin", "dest"])


def best_split_per_date(splits: DataFrame) -> DataFrame:
    """Best option per through route and departure day among those with savings.

    Ties on savings are resolved by the fewest nights, then the hub code.
    """
    valued = splits.filter(F.col("savings").isNotNull())
    pick = F.min_by(
        F.struct("via_hub", "overnight_days", "through_fare", "split_total", "savings"),
        F.struct(-F.col("savings"), F.col("overnight_days"), F.col("via_hub")),
    )
    return (
        valued.groupBy("origin", "dest", "depart_date")
        .agg(pick.alias("b"), F.count(F.lit(1)).alias("options"))
        .select(
            "origin",
            "dest",
            "depart_date",
            "b.via_hub",
            "b.overnight_days",
            "b.through_fare",
            "b.split_total",
            "b.savings",
            "options",
        )
    )


def hub_savings_summary(splits: DataFrame) -> DataFrame:
    """How often each hub makes a split ticket pay off, over all routes and days."""
    return splits.groupBy("via_hub").agg(
        F.count(F.lit(1)).alias("options"),
        F.count_if(F.col("savings") > 0).alias("positive_options"),
        F.count_distinct("origin", "dest").alias("through_routes"),
        F.max("savings").alias("best_savings"),
        F.avg("savings").alias("avg_savings"),
    )


def _sane_leg_fares(bronze: DataFrame) -> DataFrame:
    fares = dated_fares(bronze).filter(
        (F.col("fare") > LOWEST_SANE_FARE) & (F.col("fare") <= HIGHEST_SANE_FARE)
    )
    return fares.filter(F.col("origin") != F.col("dest"))


def cheapest_multi_hop_fares(bronze: DataFrame, hubs: DataFrame, max_overnight: int = 1) -> DataFrame:
    """Cheapest itinerary of one to three separately ticketed legs through hubs.

    Intermediate airports are distinct hubs, different from both ends; each
    leg leaves on the previous leg's day or up to ``max_overnight`` days
    later. Per (origin, destination, first-leg day) the least total wins,
    and among itineraries reaching it the fewest legs.

    Two-hub paths are pruned before the last join: for every (origin,
    second hub, start day, current day) only the two cheapest first hubs
    are kept, which is enough because the final leg can exclude at most one
    of them (the one equal to the destination).

    Where very many legs meet at one hub on one day, they are shared out over
    several tasks by their origin.
    """
    fares = cut_lineage(_sane_leg_fares(bronze))
    hub_set = broadcast_if_small(hub_codes(hubs))

    direct = fares.select(
        "origin", "dest", "day", F.col("fare").alias("total"), F.lit(1).alias("legs")
    )

    # First legs into a hub: (origin, h1, day, c1)
    into_hub = fares.join(hub_set, fares["dest"] == hub_set["hub"]).select(
        "origin", F.col("hub").alias("h1"), F.col("day"), F.col("fare").alias("c1")
    )
    # Any leg out of a hub on day e: (h, to, e, f)
    from_hub = fares.join(hub_set, fares["origin"] == hub_set["hub"]).select(
        F.col("hub").alias("h"), F.col("dest").alias("to"), F.col("day").alias("e"),
        F.col("fare").alias("f"),
    )

    step1 = _offsets(into_hub, "day", max_overnight, "e").drop("_k")
    two = (
        join_shared(step1, from_hub.withColumnRenamed("h", "h1"), ["h1", "e"], ["origin"])
        .filter(F.col("to") != F.col("origin"))
        .select(
            "origin",
            F.col("to").alias("dest"),
            "day",
            (F.col("c1") + F.col("f")).alias("total"),
            F.lit(2).alias("legs"),
        )
    )

    # Hub-to-hub second legs: (origin, h1, h2, day, e2, c2)
    hub_to_hub = from_hub.join(hub_set, from_hub["to"] == hub_set["hub"]).select(
        F.col("h").alias("h1"), F.col("to").alias("h2"), F.col("e"), F.col("f")
    )
    mid = (
        join_shared(step1, hub_to_hub, ["h1", "e"], ["origin"])
        .filter(F.col("h2") != F.col("origin"))
        .select(
            "origin", "h1", "h2", "day", F.col("e").alias("e2"),
            (F.col("c1") + F.col("f")).alias("c2"),
        )
    )
    top2 = _two_cheapest(mid)
    step2 = _offsets(top2, "e2", max_overnight, "e").drop("_k")
    three = (
        join_shared(step2, from_hub.withColumnRenamed("h", "h2"), ["h2", "e"], ["origin"])
        .filter(
            (F.col("to") != F.col("origin")) & (F.col("to") != F.col("h1")) & (F.col("to") != F.col("h2"))
        )
        .select(
            "origin",
            F.col("to").alias("dest"),
            "day",
            (F.col("c2") + F.col("f")).alias("total"),
            F.lit(3).alias("legs"),
        )
    )

    best = (
        direct.unionByName(two)
        .unionByName(three)
        .groupBy("origin", "dest", "day")
        .agg(F.min(F.struct("total", "legs")).alias("b"))
    )
    return best.select(
        "origin",
        "dest",
        F.col("day").alias("depart_date"),
        F.col("b.legs").cast("int").alias("legs"),
        F.col("b.total").alias("total_price"),
    )


def _two_cheapest(mid: DataFrame) -> DataFrame:
    """Per (origin, h2, day, e2) the cheapest and second-cheapest distinct first hub.

    A ``row_number() <= 2`` window, which Spark runs with a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group forwards at most
    two rows per map task and is never collected whole.
    """
    key = ["origin", "h2", "day", "e2"]
    w = Window.partitionBy(*key).orderBy(F.col("c2").asc(), F.col("h1").asc())
    return (
        mid.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= 2)
        .select(*key, "c2", "h1")
    )


def _bronze(spark, tables_dir):
    from farelake.sources.tables import bronze_fares

    return bronze_fares(spark, tables_dir)


def _hubs(spark, tables_dir):
    from farelake.sources.tables import hubs

    return hubs(spark, tables_dir)


def cheapest_per_departure_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest fare ever recorded per route and departure-date text."""
    return cheapest_per_departure(_bronze(spark, tables_dir))


def split_ticket_opportunities_from_tables(spark, tables_dir: str) -> DataFrame:
    """DTW to LHR through fares against two tickets via the default hubs."""
    return rank_savings(split_ticket_opportunities(_bronze(spark, tables_dir)))


def split_tickets_all_routes_from_tables(spark, tables_dir: str) -> DataFrame:
    """Split-ticket comparison for every through route and listed hub."""
    return split_tickets_all_routes(_bronze(spark, tables_dir), _hubs(spark, tables_dir))


def best_split_per_date_from_tables(spark, tables_dir: str) -> DataFrame:
    """Best split-ticket option per through route and departure day."""
    return best_split_per_date(split_tickets_all_routes_from_tables(spark, tables_dir))


def hub_savings_summary_from_tables(spark, tables_dir: str) -> DataFrame:
    """How often each hub makes a split ticket pay off."""
    return hub_savings_summary(split_tickets_all_routes_from_tables(spark, tables_dir))


def cheapest_multi_hop_fares_from_tables(spark, tables_dir: str) -> DataFrame:
    """Cheapest itinerary of up to three legs through listed hubs."""
    return cheapest_multi_hop_fares(_bronze(spark, tables_dir), _hubs(spark, tables_dir))


CHEAPEST_PER_DEPARTURE_SQL = """
SELECT origin_requested AS origin, destination_requested AS dest, depart_date,
       min(value) AS min_price
FROM bronze_fares
GROUP BY origin_requested, destination_requested, depart_date
"""

# Least fare per route and valid departure day, as a DuckDB CTE body.
_DATED_FARES_SQL = """
SELECT origin_requested AS origin, destination_requested AS dest,
       CAST(try_strptime(depart_date, '%Y-%m-%d') AS DATE) AS day, min(value) AS fare
FROM bronze_fares
WHERE regexp_full_match(depart_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(depart_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2, 3
"""

# Brute-force band join: every pair of legs whose days differ by 0 or 1.
SPLIT_TICKET_OPPORTUNITIES_SQL = f"""
WITH fares AS ({_DATED_FARES_SQL})
SELECT strftime(t.day, '%Y-%m-%d') AS depart_date, l1.dest AS via_hub,
       CAST(l2.day - l1.day AS BIGINT) AS overnight_days,
       t.fare AS through_fare, l1.fare AS leg1_price, l2.fare AS leg2_price,
       l1.fare + l2.fare AS split_total, t.fare - (l1.fare + l2.fare) AS savings
FROM fares t
JOIN fares l1 ON l1.origin = 'DTW' AND l1.day = t.day
JOIN fares l2 ON l2.origin = l1.dest AND l2.dest = 'LHR'
             AND l2.day BETWEEN l1.day AND l1.day + 1
WHERE t.origin = 'DTW' AND t.dest = 'LHR'
  AND l1.dest IN ('KEF', 'DUB', 'LIS', 'LGW', 'ICN', 'TPE', 'NRT', 'MEX', 'BOG', 'LIM', 'FLL')
ORDER BY savings DESC NULLS LAST
"""

SPLITS_CTES = f"""
WITH fares AS ({_DATED_FARES_SQL}),
hub_set AS (SELECT DISTINCT hub FROM hubs WHERE hub IS NOT NULL),
splits AS (
    SELECT t.origin, t.dest, strftime(t.day, '%Y-%m-%d') AS depart_date, h.hub AS via_hub,
           CAST(l2.day - l1.day AS BIGINT) AS overnight_days,
           t.fare AS through_fare, l1.fare AS leg1_price, l2.fare AS leg2_price,
           l1.fare + l2.fare AS split_total, t.fare - (l1.fare + l2.fare) AS savings
    FROM fares t
    JOIN fares l1 ON l1.origin = t.origin AND l1.day = t.day
    JOIN hub_set h ON h.hub = l1.dest
    JOIN fares l2 ON l2.origin = h.hub AND l2.dest = t.dest
                 AND l2.day BETWEEN l1.day AND l1.day + 1
    WHERE t.origin <> t.dest AND h.hub <> t.origin AND h.hub <> t.dest
)
"""

SPLIT_TICKETS_ALL_ROUTES_SQL = SPLITS_CTES + "SELECT * FROM splits"

HUB_SAVINGS_SUMMARY_SQL = SPLITS_CTES + """
SELECT via_hub, count(*) AS options,
       count(*) FILTER (WHERE savings > 0) AS positive_options,
       count(DISTINCT (origin, dest)) AS through_routes,
       max(savings) AS best_savings, avg(savings) AS avg_savings
FROM splits GROUP BY via_hub
"""

BEST_SPLIT_PER_DATE_SQL = SPLITS_CTES + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY origin, dest, depart_date
                                 ORDER BY savings DESC, overnight_days, via_hub) AS rn,
           count(*) OVER (PARTITION BY origin, dest, depart_date) AS options
    FROM splits WHERE savings IS NOT NULL
)
SELECT origin, dest, depart_date, via_hub, overnight_days, through_fare, split_total,
       savings, options
FROM ranked WHERE rn = 1
"""

# Exhaustive enumeration of one-, two- and three-leg itineraries.
CHEAPEST_MULTI_HOP_FARES_SQL = f"""
WITH raw AS ({_DATED_FARES_SQL}),
fares AS (SELECT * FROM raw WHERE fare > 0 AND fare <= 20000 AND origin <> dest),
hub_set AS (SELECT DISTINCT hub FROM hubs WHERE hub IS NOT NULL),
paths AS (
    SELECT origin, dest, day, fare AS total, 1 AS legs FROM fares
    UNION ALL
    SELECT a.origin, b.dest, a.day, a.fare + b.fare, 2
    FROM fares a JOIN hub_set h ON h.hub = a.dest
    JOIN fares b ON b.origin = a.dest AND b.day BETWEEN a.day AND a.day + 1
    WHERE b.dest <> a.origin
    UNION ALL
    SELECT a.origin, c.dest, a.day, a.fare + b.fare + c.fare, 3
    FROM fares a JOIN hub_set h1 ON h1.hub = a.dest
    JOIN fares b ON b.origin = a.dest AND b.day BETWEEN a.day AND a.day + 1
    JOIN hub_set h2 ON h2.hub = b.dest
    JOIN fares c ON c.origin = b.dest AND c.day BETWEEN b.day AND b.day + 1
    WHERE b.dest <> a.origin AND c.dest <> a.origin AND c.dest <> a.dest
)
SELECT origin, dest, day AS depart_date,
       CAST(arg_min(legs, (total, legs)) AS INTEGER) AS legs, min(total) AS total_price
FROM paths GROUP BY origin, dest, day
"""
