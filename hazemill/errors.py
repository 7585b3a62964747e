"""Validation errors raised before a job starts processing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingInputError(FileNotFoundError):
    """A required table, model or upstream stage output does not exist."""


class MissingColumnsError(ValueError):
    """A table is missing required columns."""


class SettingsError(ValueError):
    """A setting is invalid or conflicts with what is already stored."""


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise `MissingColumnsError` listing any `columns` that are missing from `df`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"Columns missing from {source_name}: {', '.join(missing)}"
        )
