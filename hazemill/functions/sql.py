"""SQL functions for AQI and risk levels, for analysts who query stored tables in SQL."""

from pyspark.sql import SparkSession

from hazemill.functions.air_quality import BANDS, MAX_AQI, RISK_LABELS


def register_sql_functions(spark: SparkSession) -> None:
    """Define `aqi_of(pm25)`, `risk_level_of(aqi)` and `risk_label_of(level)` in the session.

    They are SQL expressions, which the optimizer inlines, and agree with the column functions.
    """
    when_clauses = " ".join(
        f"WHEN pm25 BETWEEN {band.pm25_low}D AND {band.pm25_high}D "
        f"THEN int(rint({band.slope}D * (pm25 - {band.pm25_low}D) + {band.aqi_low}))"
        for band in BANDS
    )
    aqi_expr = (
        f"CASE {when_clauses} WHEN pm25 >= 0 AND NOT isnan(pm25) THEN {MAX_AQI} END"
    )
    level_expr = " + ".join(f"int(aqi > {band.aqi_high})" for band in BANDS[:-1])
    labels = ", ".join(f"'{label}'" for label in RISK_LABELS)
    for definition in (
        f"aqi_of(pm25 DOUBLE) RETURNS INT RETURN {aqi_expr}",
        f"risk_level_of(aqi DOUBLE) RETURNS INT RETURN {level_expr}",
        f"risk_label_of(level INT) RETURNS STRING RETURN get(array({labels}), level)",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
