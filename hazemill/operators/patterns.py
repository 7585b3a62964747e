"""Descriptive statistics for processed rows: PM2.5 by time and location, and its correlations.

Locations are identified by exact station name, so stations that share a name are grouped together.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    regr_count,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from hazemill.functions import air_quality, calendar
from hazemill.functions.numeric import comparable, pearson_corr, element_at_index
from hazemill.operators.ordering import with_rank
from hazemill.operators.quantiles import estimated_quantiles, exact_quantiles
from hazemill.sources.scratch import materialize

TREND_DAYS = 30
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-6
CORRELATION_COLUMNS = (
    "pm25",
    "aqi",
    "temperature",
    "humidity",
    "wind_speed",
    "is_rush_hour",
    "is_weekend",
    "lag_pm25_24h",
    "rolling_mean_24h",
)


def compute_mean_by(processed: DataFrame, *key: str) -> DataFrame:
    """Compute `n_rows` and `mean_pm25` per key, weighting all hourly rows equally."""
    return processed.groupBy(*key).agg(
        count("*").alias("n_rows"), avg("pm25").alias("mean_pm25")
    )


def _percent(condition: Column) -> Column:
    return try_divide(100.0 * count_if(condition), count("*"))


def count_by_risk_level(df: DataFrame, level_col: str = "risk_level") -> DataFrame:
    """Count `n_rows` per observed risk level, with the overall `n_total` and `n_levels`."""
    level_counts = array(
        *(count_if(col(level_col) == level) for level in air_quality.RISK_LEVELS)
    )
    return (
        df.agg(level_counts.alias("counts"), count(level_col).alias("n_total"))
        .select(
            posexplode("counts").alias(level_col, "n_rows"),
            "n_total",
            array_size(array_remove("counts", 0)).alias("n_levels"),
        )
        .filter(col("n_rows") > 0)
    )


def compute_risk_distribution(processed: DataFrame) -> DataFrame:
    """Compute the count and percentage of rows at each risk level."""
    return count_by_risk_level(processed).select(
        "risk_level",
        air_quality.risk_label(col("risk_level")).alias("risk_label"),
        "n_rows",
        (100.0 * col("n_rows") / col("n_total")).alias("pct"),
    )


def compute_hourly_pattern(processed: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by hour of day, with a rush-hour flag."""
    return compute_mean_by(processed, "hour", "is_rush_hour")


def compute_weekly_pattern(processed: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by day of the week, with a weekend flag."""
    return compute_mean_by(processed, "day_of_week", "is_weekend").select(
        "day_of_week",
        calendar.day_name(col("day_of_week")).alias("day_name"),
        "is_weekend",
        "n_rows",
        "mean_pm25",
    )


def compute_monthly_pattern(processed: DataFrame) -> DataFrame:
    """Compute mean PM2.5 by month across all years, with season and guideline exceedance flag."""
    month = col("month")
    return compute_mean_by(processed, "month").select(
        month,
        calendar.month_name(month).alias("month_name"),
        calendar.season_short_name(calendar.season_of_month(month)).alias("season"),
        "n_rows",
        "mean_pm25",
        air_quality.exceeds_guideline(col("mean_pm25")).alias("over_guideline"),
    )


def compare_locations(processed: DataFrame) -> DataFrame:
    """Compute mean, exact median and maximum PM2.5 per location, ranked by ascending mean."""
    values = materialize(processed.select("location", "pm25"))
    summary = values.groupBy("location").agg(
        count("*").alias("n_rows"),
        avg("pm25").alias("mean_pm25"),
        F.max("pm25").alias("max_pm25"),
    )
    medians = exact_quantiles(values, ["location"], "pm25", {"median_pm25": 0.5})
    location_stats = summary.join(medians, "location").select(
        "location", "n_rows", "mean_pm25", "median_pm25", "max_pm25"
    )
    return with_rank(location_stats, [comparable(col("mean_pm25")), col("location")])


def estimate_location_quantiles(processed: DataFrame) -> DataFrame:
    """Estimate each location's PM2.5 quartiles and 95th percentile with a single-pass sketch."""
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return processed.groupBy("location").agg(
        count("*").alias("n_rows"),
        *estimated_quantiles("pm25", probabilities),
        F.max("pm25").alias("max_pm25"),
    )


def compute_correlation_matrix(processed: DataFrame) -> DataFrame:
    """Compute the lower triangle of the Pearson correlation matrix, excluding nulls pairwise.

    Each row is exploded into its value pairs before the shuffle. A narrow aggregate grouped by
    pair stays within whole-stage codegen, whereas one with columns for every pair would be too
    wide. An extra null row does not affect the statistics, but ensures that every pair appears
    even when the input is empty.
    """
    column_indices, row_indices = zip(*combinations(range(len(CORRELATION_COLUMNS)), 2))
    index_a = element_at_index(row_indices, col("pair"))
    index_b = element_at_index(column_indices, col("pair"))
    values = array(*(col(name).cast("double") for name in CORRELATION_COLUMNS))
    null_row = processed.sparkSession.range(0, 1, numPartitions=1).select(lit(None))
    return (
        processed.select(values.alias("values"))
        .union(null_row)
        .withColumn("pair", explode(sequence(lit(0), lit(len(row_indices) - 1))))
        .select(
            "pair", get("values", index_a).alias("a"), get("values", index_b).alias("b")
        )
        .groupBy("pair")
        .agg(
            element_at_index(CORRELATION_COLUMNS, index_a).alias("column_a"),
            element_at_index(CORRELATION_COLUMNS, index_b).alias("column_b"),
            regr_count("a", "b").alias("n_pairs"),
            pearson_corr(col("a"), col("b")).alias("correlation"),
        )
        .drop("pair")
    )


def compute_daily_means(processed: DataFrame) -> DataFrame:
    """Compute the mean `daily_pm25` per location and date."""
    return compute_mean_by(processed, "location", "date").withColumnRenamed(
        "mean_pm25", "daily_pm25"
    )


def compute_daily_trend(processed: DataFrame) -> DataFrame:
    """Compute daily means and their rolling mean over each location's last 30 days with data.

    The window holds one row per day, however many stations share the name.
    """
    trend_window = (
        Window.partitionBy("location").orderBy("date").rowsBetween(1 - TREND_DAYS, 0)
    )
    return compute_daily_means(processed).withColumn(
        "trend", avg("daily_pm25").over(trend_window)
    )


def count_exceedance_days(processed: DataFrame) -> DataFrame:
    """Count days whose mean exceeds the guideline, and find the worst, per location and year."""
    daily = compute_daily_means(processed).withColumns(
        {
            "is_over": air_quality.exceeds_guideline(col("daily_pm25")),
            "cleanness": -comparable(col("daily_pm25")),
        }
    )
    worst_day = F.min(struct("cleanness", "date", "daily_pm25"))
    return daily.groupBy("location", year("date").alias("year")).agg(
        count("*").alias("n_days"),
        count_if("is_over").alias("n_days_over"),
        _percent(col("is_over")).alias("pct_over"),
        worst_day["date"].alias("worst_date"),
        worst_day["daily_pm25"].alias("worst_pm25"),
    )


def compute_rush_hour_boxplot(processed: DataFrame) -> DataFrame:
    """Compute PM2.5 quartiles, whiskers and outlier counts for rush hours and normal hours."""
    key = ["is_rush_hour"]
    counts = materialize(
        processed.groupBy(*key, "pm25").agg(count("*").alias("n_rows"))
    )
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles = exact_quantiles(counts, key, "pm25", probabilities, copies="n_rows")
    pm25 = col("pm25")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = pm25.between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    # The flag has two values, so there are at most two rows to broadcast.
    return (
        counts.join(broadcast(quartiles), key)
        .groupBy(*quartiles.columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            least(F.min(when(is_inlier, pm25)), q1).alias("whisker_low"),
            greatest(F.max(when(is_inlier, pm25)), q3).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("n_rows"))).alias("n_outliers"),
        )
        .withColumn(
            "period",
            element_at_index(["Normal hours", "Rush hour"], col("is_rush_hour")),
        )
        .select(
            "period",
            "n_rows",
            q1,
            "median",
            q3,
            "whisker_low",
            "whisker_high",
            "n_outliers",
        )
    )


def _find_best_and_worst_keys(processed: DataFrame, key: str) -> Column:
    """Find the keys with the highest (`worst`) and lowest (`best`) mean; the smallest wins ties."""
    means = compute_mean_by(processed, key).withColumn(
        "mean", comparable(col("mean_pm25"))
    )
    worst = min_by(key, struct(-col("mean"), key))
    best = min_by(key, struct("mean", key))
    return means.agg(struct(worst.alias("worst"), best.alias("best"))).scalar()


def summarize_key_findings(processed: DataFrame) -> DataFrame:
    """Return one row of risk-level percentages, rush-hour lift, extremes and weather correlations."""
    level, pm25 = col("risk_level"), col("pm25")
    rush_mean, non_rush_mean = (
        avg(when(col("is_rush_hour") == flag, pm25)) for flag in (1, 0)
    )
    metrics = {
        "n_rows": count("*"),
        "pct_good": _percent(level == 0),
        "pct_moderate": _percent(level == 1),
        "pct_unhealthy": _percent(level >= air_quality.SENSITIVE_LEVEL),
        "rush_pm25": rush_mean,
        "non_rush_pm25": non_rush_mean,
        "rush_lift_pct": (try_divide(rush_mean, non_rush_mean) - 1) * 100,
    }
    correlations = {
        "wind_corr": pearson_corr(pm25, col("wind_speed")),
        "humidity_corr": pearson_corr(pm25, col("humidity")),
    }
    keys = ("month", "location")
    extremes = [
        col(key)[field].alias(f"{field}_{key}")
        for key in keys
        for field in ("worst", "best")
    ]
    return (
        processed.agg(
            *(expr.alias(name) for name, expr in (metrics | correlations).items())
        )
        .withColumns({key: _find_best_and_worst_keys(processed, key) for key in keys})
        .select(*metrics, *extremes, *correlations)
    )
