import pytest
from delaylake.plans import warehouse_jobs as wj
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_load_route_hour_warehouse(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(wj.load_route_hour_warehouse(spark, data_dir), wj.LOAD_ROUTE_HOUR_WAREHOUSE_SQL, data_dir)


def test_load_gold_warehouse(spark, small):
    assert_matches_sql(wj.load_gold_warehouse(spark, small), wj.LOAD_GOLD_WAREHOUSE_SQL, small)
