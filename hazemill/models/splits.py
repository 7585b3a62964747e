"""Train/test split, cross-validation folds and class weights.

Splits hash each row's key with the seed, so assignments are deterministic across runs and
independent of row order, file layout and the other rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from hazemill.columns import HOURLY_KEY
from hazemill.operators.patterns import count_by_risk_level

TEST_SPLIT_MODULUS = 5
FOLDS = range(1, 6)


def _hash_bucket(salt: str, seed: int, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *HOURLY_KEY), lit(n_buckets)).cast(
        "int"
    )


def with_split(df: DataFrame, seed: int) -> DataFrame:
    """Add `is_test`, which is true for a pseudo-random 20% of rows."""
    return df.withColumn("is_test", _hash_bucket("test", seed, TEST_SPLIT_MODULUS) == 0)


def with_fold(df: DataFrame, seed: int) -> DataFrame:
    """Add `is_test` and a `fold` from 1 to 5, which is null for test rows."""
    fold = FOLDS.start + _hash_bucket("fold", seed, len(FOLDS))
    return with_split(df, seed).withColumn("fold", when(~col("is_test"), fold))


def compute_class_weights(df: DataFrame, label_col: str = "risk_level") -> DataFrame:
    """Return each class's row count and a `weight` that gives all classes equal total weight."""
    weight = col("n_total") / (col("n_levels") * col("n_rows"))
    return count_by_risk_level(df, label_col).select(
        label_col, "n_rows", weight.alias("weight")
    )
