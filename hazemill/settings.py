"""Settings shared by all jobs."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from hazemill.errors import SettingsError

MAX_TREE_DEPTH = 30
_SPLIT_FEATURES_PATTERN = re.compile(r"all|onethird|sqrt|log2|[1-9]\d*")


@dataclass(frozen=True)
class Study:
    """The study area and date range. Both dates are inclusive and cover full UTC days."""

    latitude: float = 6.9271
    longitude: float = 79.8612
    radius_km: float = 25.0
    first_date: date = date(2023, 1, 1)
    last_date: date = date(2024, 12, 31)

    def __post_init__(self) -> None:
        if not (-90 <= self.latitude <= 90 and -180 <= self.longitude <= 180):
            raise SettingsError(
                f"The centre {self.latitude}, {self.longitude} is not on the globe"
            )
        if not self.radius_km >= 0:
            raise SettingsError("The radius must not be negative")
        if self.last_date < self.first_date:
            raise SettingsError("The study period ends before it starts")

    @property
    def n_hours(self) -> int:
        """The number of hours in the study period."""
        return (self.last_date - self.first_date + timedelta(days=1)) // timedelta(
            hours=1
        )


@dataclass(frozen=True)
class Corrections:
    """Optional overrides of the standard preprocessing rules, all disabled by default.

    `drop_repeats` deduplicates readings that were delivered more than once. `published_index`
    truncates PM2.5 to one decimal before computing AQI, so no value falls between two bands.
    `season_from_month` derives the season from the month for hours without weather data, instead
    of defaulting to code 0.
    """

    drop_repeats: bool = False
    published_index: bool = False
    season_from_month: bool = False


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, and the seed for row sampling, the test split and CV folds.

    The two `split_features` settings control how many features are considered at each split, as
    in MLlib's `featureSubsetStrategy`: `all`, `onethird`, `sqrt`, `log2` or a positive integer.
    """

    trees: int = 200
    max_depth: int = 15
    min_leaf_rows: int = 5
    seed: int = 42
    regressor_split_features: str = "all"
    classifier_split_features: str = "sqrt"

    def __post_init__(self) -> None:
        if min(self.trees, self.min_leaf_rows) < 1:
            raise SettingsError("A forest needs at least one tree and one row per leaf")
        if not 1 <= self.max_depth <= MAX_TREE_DEPTH:
            raise SettingsError(
                f"The depth of a tree must be from 1 to {MAX_TREE_DEPTH}"
            )
        for strategy in (self.regressor_split_features, self.classifier_split_features):
            if not _SPLIT_FEATURES_PATTERN.fullmatch(strategy):
                raise SettingsError(
                    f"'{strategy}' is not all, onethird, sqrt, log2 or a number"
                )


@dataclass(frozen=True)
class Settings:
    """Job configuration: I/O paths, study scope, preprocessing overrides and hyperparameters."""

    input_dir: str
    output_dir: str
    study: Study = Study()
    corrections: Corrections = Corrections()
    forest: ForestSettings = ForestSettings()
