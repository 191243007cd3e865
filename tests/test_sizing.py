from pyspark.sql import functions as F

from farelake.operators.sizing import join_shared


def test_frequent_keys_are_shared_out(spark):
    left = spark.range(400).select(F.when(F.col("id") < 300, "KEF").otherwise(F.concat(F.lit("h"), F.col("id") % 60)).alias("hub"), "id")
    right = spark.range(200).select(F.when(F.col("id") % 2 == 0, "KEF").otherwise(F.concat(F.lit("h"), F.col("id") % 60)).alias("hub"), F.col("id").alias("to"))
    rows = lambda df: sorted(map(tuple, df.select("hub", "id", "to").collect()))
    shared = join_shared(left, right, ["hub"], ["id"], rows_per_share=20)
    assert rows(shared) == rows(left.join(right, "hub"))
    assert shared.columns == ["hub", "id", "to"]
