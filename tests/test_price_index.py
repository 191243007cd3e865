import pytest
from pyspark.sql import functions as F

from farelake.operators import price_index
from farelake.operators.marts import fact_price_observations
from farelake.operators.staging import stage_observations
from farelake.sources.tables import bronze_fares
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_index_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(price_index.fare_index_weekly_from_tables(spark, d), price_index.FARE_INDEX_WEEKLY_SQL, d)


def test_one_factor_on_all_prices_changes_nothing(spark, small_dir):
    fact = fact_price_observations(stage_observations(bronze_fares(spark, small_dir), keep_raw_json=False)).filter("price BETWEEN 1 AND 5000")
    index = lambda df: [(r["origin"], r["week_start"], r["cells"], round(r["fare_index"], 6)) for r in price_index.fare_index_weekly(df).orderBy("origin", "week_start").collect()]
    plain = index(fact)
    assert plain and plain == index(fact.withColumn("price", F.col("price") * 3))
