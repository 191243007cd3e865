import pytest
from farelake.operators import routes


def test_entry_without_destination_fails_the_job(spark, odd_dir):
    with pytest.raises(Exception, match="no usable origin or destination"):
        routes.expand_routes_from_tables(spark, odd_dir).collect()
