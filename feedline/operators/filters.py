"""Row filters on string columns. All are case-sensitive and untrimmed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Exact equality; on stored columns it reaches the Parquet scan."""
    return df.where(F.col(col) == F.lit(value))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Literal substring match (no pattern characters)."""
    return df.where(F.col(col).contains(text))


def filter_empty(df: DataFrame, col: str) -> DataFrame:
    """Zero-length values only; a space is not empty and NULL never matches."""
    return df.where(F.col(col) == "")


def filter_min_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Values at least ``n`` Unicode code points long."""
    return df.where(F.char_length(col) >= n)


def filter_all_tags(df: DataFrame, col: str, wanted: Iterable[str]) -> DataFrame:
    """Rows whose array column holds every wanted tag as a whole element."""
    for tag in wanted:
        df = df.where(F.array_contains(F.col(col), tag))
    return df
