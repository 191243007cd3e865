"""What past sightings say about waiting, about split tickets and about late data.

Fares are first reduced to one row per sighting, leg or observation; what is
gathered per group afterwards is bounded by the calendar, never by raw volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import days_between, parse_date
from farelake.operators.connections import SPLITS_CTES, split_tickets_all_routes
from farelake.operators.insights import LEAD_BUCKET_DAYS
from farelake.operators.marts import FACT_SELECT_SQL
from farelake.operators.quality import PRICE_CEILING, PRICE_FLOOR
from farelake.operators.staging import STAGEABLE_CTES, type_observations, with_staging
from farelake.schemas import DEDUP_KEY


def wait_or_buy(fact: DataFrame, bucket_days: int = LEAD_BUCKET_DAYS) -> DataFrame:
    """How often a departure was seen cheaper on a later day, per route and weeks before departure.

    A sighting is the least plausible fare of one route, departure and day.
    ``avg_gain`` is what waiting for the best later fare saved on average;
    it is negative where waiting cost more. Last sightings have nothing to
    compare with and are left out.
    """
    sightings = (
        fact.filter((F.col("price") > PRICE_FLOOR) & (F.col("price") <= PRICE_CEILING))
        .groupBy("route", "depart_date", F.to_date("found_at").alias("seen_date"))
        .agg(F.min("price").alias("fare"))
    )
    later = (
        Window.partitionBy("route", "depart_date").orderBy(F.desc("seen_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    compared = sightings.withColumn("later_low", F.min("fare").over(later)).filter("later_low is not null")
    bucket = F.floor(days_between("depart_date", "seen_date") / bucket_days).cast("long")
    return (
        compared.groupBy("route", bucket.alias("lead_bucket"))
        .agg(
            F.count("*").alias("sightings"),
            F.count_if(F.col("later_low") < F.col("fare")).alias("cheaper_later"),
            F.avg(F.col("fare") - F.col("later_low")).alias("avg_gain"),
        )
        .select(
            "route", "lead_bucket", "sightings", "cheaper_later",
            (F.col("cheaper_later") / F.col("sightings")).alias("cheaper_share"), "avg_gain",
        )
    )


def hub_connection_reliability(bronze: DataFrame, hubs: DataFrame) -> DataFrame:
    """How often both legs of a split ticket are still on sale, by days since both were first seen.

    Every split-ticket option is checked on each pull day from the first one
    by which both legs had been on sale up to departure. Options meet the pull
    days inside their own row, so only counts per hub and day are shuffled.
    """
    # One value per pull day.
    days = bronze.select(parse_date("pull_date").alias("d")).distinct().filter("d is not null").collect()
    pulls = F.array(*(F.lit(r["d"]) for r in sorted(days))).cast("array<date>")
    on_sale = (
        bronze.filter(F.col("value").isNotNull())
        .groupBy(
            F.col("origin_requested").alias("from"), F.col("destination_requested").alias("to"),
            parse_date("depart_date").alias("day"),
        )
        .agg(F.collect_set(parse_date("pull_date")).alias("seen"))
        .filter("day is not null and size(seen) > 0")
    )
    first = on_sale.toDF("origin", "via_hub", "day", "seen1")
    second = on_sale.toDF("via_hub", "dest", "day2", "seen2")
    options = split_tickets_all_routes(bronze, hubs).select(
        "origin", "dest", "via_hub", F.to_date("depart_date").alias("day"),
        F.date_add(F.to_date("depart_date"), F.col("overnight_days").cast("int")).alias("day2"),
    )
    both = (
        options.join(first, ["origin", "via_hub", "day"]).join(second, ["via_hub", "dest", "day2"])
        .withColumn("start", F.greatest(F.array_min("seen1"), F.array_min("seen2")))
        .withColumn("kept", F.array_intersect("seen1", "seen2"))
    )
    checks = both.select(
        "via_hub", "start", "kept",
        F.explode(F.filter(pulls, lambda p: (p >= F.col("start")) & (p <= F.col("day")))).alias("pull"),
    )
    return (
        checks.groupBy("via_hub", F.datediff("pull", "start").alias("days_after"))
        .agg(F.count("*").alias("options"), F.count_if(F.array_contains("kept", F.col("pull"))).alias("still_on_sale"))
        .withColumn("reliability", F.col("still_on_sale") / F.col("options"))
    )


def late_observation_impact(bronze: DataFrame) -> DataFrame:
    """What changes in staging and the daily summary if one pull day's rows arrive after all others.

    Only observations that were first seen on that day are affected: those seen
    on no other day are new, the rest move there from the day they were seen
    next. So each observation's first two days tell everything. Rows whose
    pull date is not a date are left out.
    """
    typed = type_observations(bronze).drop("raw_json")
    per_key = (
        typed.filter(~F.col("_quarantined") & F.col("pull_date").isNotNull())
        .groupBy(*DEDUP_KEY).agg(F.array_sort(F.collect_set("pull_date")).alias("seen"))
    )
    # Few rows are left from here on: one per route and pair of days.
    moves = per_key.groupBy("origin", "destination", F.slice("seen", 1, 2).alias("days")).agg(F.count("*").alias("n"))
    touched = moves.select(
        F.col("days")[0].alias("pull_date"), "origin", "destination", "n", (F.size("days") == 1).alias("is_new"),
        F.posexplode("days").alias("at", "day"),
    )
    once = F.col("at") == 0
    changed = touched.groupBy("pull_date").agg(
        F.sum(F.when(once & F.col("is_new"), F.col("n"))).alias("new_observations"),
        F.sum(F.when(once & ~F.col("is_new"), F.col("n"))).alias("moved_observations"),
        F.count_distinct(F.struct("origin", "destination", "day")).alias("changed_summary_rows"),
        F.count_distinct("day").alias("changed_days"),
    )
    pulls = bronze.select(parse_date("pull_date").alias("pull_date")).distinct().filter("pull_date is not null")
    return pulls.join(changed, "pull_date", "left").fillna(0)


def wait_or_buy_from_tables(spark, tables_dir: str) -> DataFrame:
    """Book now or wait, from every stored fare."""
    from farelake.operators.insights import _fact

    return wait_or_buy(_fact(spark, tables_dir))


def hub_connection_reliability_from_tables(spark, tables_dir: str) -> DataFrame:
    """How long split tickets via each listed hub stay available."""
    from farelake.sources.tables import bronze_fares, hubs

    return hub_connection_reliability(bronze_fares(spark, tables_dir), hubs(spark, tables_dir))


def late_observation_impact_from_tables(spark, tables_dir: str) -> DataFrame:
    """How much of the daily summary each stored pull day would change if it came last."""
    from farelake.sources.tables import bronze_fares

    return late_observation_impact(bronze_fares(spark, tables_dir))


WAIT_OR_BUY_SQL = with_staging(f"""
, fact AS ({FACT_SELECT_SQL}), seen AS (
    SELECT route, depart_date, CAST(found_at AS DATE) AS day, min(price) AS fare
    FROM fact WHERE price > 0 AND price <= 20000 GROUP BY 1, 2, 3
), compared AS (
    SELECT a.route, a.depart_date, a.day, a.fare, min(b.fare) AS later_low
    FROM seen a JOIN seen b ON a.route IS NOT DISTINCT FROM b.route AND a.depart_date = b.depart_date AND b.day > a.day
    GROUP BY 1, 2, 3, 4
)
SELECT route, CAST(floor((depart_date - day) / 7) AS BIGINT) AS lead_bucket, count(*) AS sightings,
       count(*) FILTER (WHERE later_low < fare) AS cheaper_later,
       count(*) FILTER (WHERE later_low < fare) / count(*) AS cheaper_share, avg(fare - later_low) AS avg_gain
FROM compared GROUP BY 1, 2
""")

HUB_CONNECTION_RELIABILITY_SQL = SPLITS_CTES + """,
pulls AS (SELECT DISTINCT CAST(pull_date AS DATE) AS p FROM bronze_fares),
on_sale AS (
    SELECT DISTINCT origin_requested AS o, destination_requested AS d, depart_date AS day, CAST(pull_date AS DATE) AS p
    FROM bronze_fares WHERE value IS NOT NULL
),
firsts AS (SELECT o, d, day, min(p) AS f FROM on_sale GROUP BY ALL),
options AS (
    SELECT origin, dest, via_hub, depart_date AS day,
           strftime(CAST(depart_date AS DATE) + CAST(overnight_days AS INT), '%Y-%m-%d') AS day2
    FROM splits
),
started AS (
    SELECT x.*, greatest(a.f, b.f) AS f FROM options x
    JOIN firsts a ON a.o = x.origin AND a.d = x.via_hub AND a.day = x.day
    JOIN firsts b ON b.o = x.via_hub AND b.d = x.dest AND b.day = x.day2
)
SELECT via_hub, CAST(pulls.p - f AS INT) AS days_after, count(*) AS options,
       count(*) FILTER (WHERE a.p IS NOT NULL AND b.p IS NOT NULL) AS still_on_sale,
       count(*) FILTER (WHERE a.p IS NOT NULL AND b.p IS NOT NULL) / count(*) AS reliability
FROM started s JOIN pulls ON pulls.p BETWEEN f AND CAST(day AS DATE)
LEFT JOIN on_sale a ON a.o = s.origin AND a.d = via_hub AND a.day = s.day AND a.p = pulls.p
LEFT JOIN on_sale b ON b.o = via_hub AND b.d = s.dest AND b.day = s.day2 AND b.p = pulls.p
GROUP BY 1, 2
"""

# Staging is worked out anew without each pull day and compared with the whole.
LATE_OBSERVATION_IMPACT_SQL = f"""
WITH {STAGEABLE_CTES},
seen AS (SELECT DISTINCT [origin, destination]::VARCHAR[] AS route, (depart_date, found_at, price, stops)::VARCHAR AS what, pull_date AS day FROM kept),
pulls AS (SELECT DISTINCT CAST(pull_date AS DATE) AS p FROM bronze_fares),
staged AS (
    SELECT p, route, what, min(day) FILTER (WHERE day <> p) AS was, min(day) AS is_now FROM pulls, seen GROUP BY 1, 2, 3
),
moved AS (SELECT * FROM staged WHERE was IS DISTINCT FROM is_now),
days AS (SELECT p, route, was AS day FROM moved WHERE was IS NOT NULL UNION SELECT p, route, is_now FROM moved)
SELECT p AS pull_date,
       (SELECT count(*) FROM moved m WHERE m.p = pulls.p AND was IS NULL) AS new_observations,
       (SELECT count(*) FROM moved m WHERE m.p = pulls.p AND was IS NOT NULL) AS moved_observations,
       (SELECT count(*) FROM days d WHERE d.p = pulls.p) AS changed_summary_rows,
       (SELECT count(DISTINCT day) FROM days d WHERE d.p = pulls.p) AS changed_days
FROM pulls
"""
