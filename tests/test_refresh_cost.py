"""Applying large batches to the refreshable processed table avoids unnecessary shuffles."""

from hazemill.plans.refresh import RefreshableProcessedTable
from tests.support import make_df, plans_written_to, reading


def test_large_batches_are_written_without_extra_shuffle(spark, tmp_path):
    table = RefreshableProcessedTable(spark, str(tmp_path))
    weather_df = make_df(spark, "weather_raw", [])
    with (
        plans_written_to(tmp_path / "totals") as totals_plans,
        plans_written_to(tmp_path / "processed") as processed_plans,
    ):
        for hours in (range(900), range(850, 1800)):
            table.apply(make_df(spark, "readings_raw", map(reading, hours)), weather_df)
    assert [plan.count("Exchange") for plan in totals_plans] == [0, 1]
    assert ["REBALANCE" in plan for plan in processed_plans] == [False, False]
    assert dict(table.read().groupBy("is_new").count().collect()) == {
        False: 852,
        True: 900,
    }
