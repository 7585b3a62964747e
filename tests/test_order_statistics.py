"""Check distributed quantiles and ranks against in-memory sorts, and estimates against exact values."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit

from hazemill.columns import WEATHER_MEASURES
from hazemill.operators.network import estimate_network_activity
from hazemill.operators.ordering import with_rank
from hazemill.queries import preparation
from tests.support import assert_same_rows, get_data_dir, make_df, to_records

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "most": 1.0}


def group_values_by_key(df, key, value_fn) -> dict:
    groups = defaultdict(list)
    for row in to_records(df):
        groups[tuple(row[name] for name in key)].append(value_fn(row))
    return groups


def assert_within_rank_error(estimate, values, quantile, rank_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


@pytest.mark.parametrize("within", [(), ("team",)])
def test_ranks_are_consecutive_across_range_partitions(spark, within):
    rng = random.Random(4)
    rows = [
        (rng.choice("aaaaabc"), rng.randrange(20), player_id)
        for player_id in range(2000)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        players_df = make_df(spark, "team string, score int, id int", rows)
        ranked_df = with_rank(players_df, [desc("score"), col("id")], within)
        teams = group_values_by_key(
            ranked_df, within, lambda row: (-row["score"], row["id"], row["rank"])
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(map(len, teams.values())) == len(rows)
    for members in teams.values():
        assert [rank for *_, rank in sorted(members)] == list(
            range(1, len(members) + 1)
        )


def test_approx_weather_fill_imputes_median_within_rank_error(spark):
    data_dir = get_data_dir("sf0.001")
    approx_df = preparation.approx_weather_fill(spark, data_dir)
    exact_df = preparation.merge_weather(spark, data_dir).drop("season")
    observed = exact_df.filter("NOT weather_missing").toArrow()
    assert_same_rows(approx_df.filter("NOT weather_missing"), observed)
    assert_same_rows(
        approx_df.drop(*WEATHER_MEASURES), exact_df.drop(*WEATHER_MEASURES)
    )
    [fill_values] = (
        approx_df.filter("weather_missing")
        .select(*WEATHER_MEASURES)
        .distinct()
        .collect()
    )
    for name in WEATHER_MEASURES:
        assert_within_rank_error(
            fill_values[name], observed[name].to_pylist(), 0.5, 0.001
        )


def test_large_network_activity_estimate_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    clean_df = spark.range(300_000).select(
        lit("2024-01-01").cast("date").alias("date"),
        (col("id") % 3).alias("hour"),
        floor(col("id") / 3).alias("sensor_id"),
        floor(col("id") / 6).alias("location_id"),
    )
    baseline = estimate_network_activity(clean_df).first()
    with_duplicates = estimate_network_activity(
        clean_df.union(clean_df).repartition(5)
    ).first()
    assert baseline[3:] == pytest.approx((50_000, 100_000, 300_000), rel=0.02)
    assert with_duplicates[3:] == baseline[3:]
