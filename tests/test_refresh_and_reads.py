import os

from delaylake.operators import quality
from delaylake.plans import station as lake
from delaylake.plans.workspace import run_folder
from delaylake.sources.tables import read_table


def _bronze(spark, data_dir):
    paths = lake.LakePaths.under(run_folder(spark, "refresh-test"))
    lake.build_bronze(read_table(spark, data_dir, "station_messages"), paths.bronze)
    return paths


def test_failed_suite_stops_before_gold_when_asked(spark, small):
    paths = _bronze(spark, small)
    result = lake.refresh_lake(spark, paths, stop_on_failure=True)
    report = {r["rule"]: r for r in result.report.collect()}
    assert report["between"]["success"] is False and report["between"]["unexpected_count"] > 0
    assert result.gold is None and not os.path.exists(paths.gold)


def test_failed_suite_still_builds_gold_by_default(spark, small):
    paths = _bronze(spark, small)
    result = lake.refresh_lake(spark, paths)
    assert result.gold is not None and result.gold.count() == result.row_counts["gold"]
    assert result.gold_counts.where("count != 1").count() == 0


def test_passing_suite_with_wide_range(spark, small):
    paths = _bronze(spark, small)
    rules = [quality.expect_column("station"), quality.expect_between("delay_minutes", -10**9, 10**9)]
    result = lake.refresh_lake(spark, paths, rules=rules, stop_on_failure=True)
    assert all(r["suite_success"] for r in result.report.collect()) and result.gold is not None
