"""Ad-hoc SQL over the lake and the marts.

The lake and the marts are registered as temporary views under the names
analysts know (``bronze_fares``, ``stg_price_observations``,
``fct_price_observations``, ``route_daily_summary``), then a SQL text or
file runs through ``spark.sql`` with optional named parameters. Views are
lazy: a query that reads only the daily summary never plans the fact.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.marts import fact_price_observations, route_daily_summary
from farelake.operators.staging import stage_observations

VIEWS = ("bronze_fares", "stg_price_observations", "fct_price_observations", "route_daily_summary")


def register_views(
    spark: SparkSession, bronze: DataFrame, marts: dict[str, DataFrame] | None = None
) -> list[str]:
    """Register bronze, staging and the two marts as temporary views.

    Published marts can be passed in ``marts`` by view name; otherwise they
    are defined from staging.
    """
    slim = stage_observations(bronze, keep_raw_json=False)
    views = {
        "bronze_fares": bronze,
        "stg_price_observations": stage_observations(bronze),
        "fct_price_observations": fact_price_observations(slim),
        "route_daily_summary": route_daily_summary(slim),
    }
    views.update(marts or {})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement (Spark dialect) against the registered views."""
    return spark.sql(text.strip().rstrip(";"), args=args) if args else spark.sql(text.strip().rstrip(";"))


def run_sql_file(spark: SparkSession, path: str, args: dict | None = None) -> DataFrame:
    with open(path, encoding="utf-8") as f:
        return run_sql(spark, f.read(), args)


def example_sql(name: str = "route_pulse.sql") -> str:
    """Text of an example query shipped with the package."""
    return resources.files("farelake.plans").joinpath("sql", name).read_text(encoding="utf-8")


def adhoc_sql_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored bronze table and its marts, then run the example route-pulse query."""
    from farelake.sources.tables import bronze_fares

    register_views(spark, bronze_fares(spark, tables_dir))
    return run_sql(spark, example_sql())
