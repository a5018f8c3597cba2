"""Delivery bookkeeping: re-delivered files, retried rows, newest records.

A landing row is one line of one delivery: rows equal in (path, offset,
arrived_at) are copies made by retried loads. A path delivered again carries
a later ``arrived_at``; a NULL ``arrived_at`` is older than any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.operators.joins import join_small

LANDING_COLUMNS = ["path", "offset", "line", "arrived_at"]


def arrival_order_key(arrived_at: str = "arrived_at") -> list[Column]:
    """Sort key placing NULL arrivals before every time."""
    return [F.col(arrived_at).isNotNull(), F.col(arrived_at)]


def newest_arrival_per_path(df: DataFrame) -> DataFrame:
    """``path, newest``: the greatest arrival per path (NULL if all are NULL)."""
    return df.groupBy("path").agg(F.max("arrived_at").alias("newest"))


def newest_delivery(df: DataFrame, newest: DataFrame | None = None) -> DataFrame:
    """Rows of the newest delivery of each path, each (path, offset) once.
    ``newest`` has the newest arrival of each path where ``df`` does not show it.

    The per-path maximum is a small aggregate (one row per file). It is
    joined back null-safely on (path, arrived_at). Rows equal in (path,
    offset, arrived_at) are copies of one line, so a keys-only ``distinct``
    leaves each (path, offset) of the newest delivery once; it is partially
    aggregated before its shuffle.
    """
    newest = (newest or newest_arrival_per_path(df)).withColumnRenamed("path", "_path")
    kept = join_small(
        df,
        newest,
        (df["path"] == F.col("_path")) & df["arrived_at"].eqNullSafe(F.col("newest")),
    ).drop("_path", "newest")
    return kept.distinct()


def line_ordinals(df: DataFrame) -> DataFrame:
    """Distinct landing rows with ``ordinal``: the 0-based line number within
    their delivery (path, arrived_at), in offset order.

    Offsets shift when a re-delivery changes a line's length; ordinals do
    not. Rows get global positions from a range-partitioned sort (so a large
    file is spread over many tasks, never one), and each delivery's first
    position, one small row per delivery, is subtracted.
    """
    from feedline.operators.aggregates import with_sorted_position

    rows = drop_repeated_rows(df)
    placed = with_sorted_position(rows, [F.col("path"), *arrival_order_key(), F.col("offset")])
    firsts = placed.groupBy("path", "arrived_at").agg(F.min("pos").alias("_first")).select(
        F.col("path").alias("_path"), F.col("arrived_at").alias("_arrived"), "_first"
    )
    joined = join_small(
        placed,
        firsts,
        (placed["path"] == F.col("_path")) & placed["arrived_at"].eqNullSafe(F.col("_arrived")),
    )
    return joined.select(*LANDING_COLUMNS, (F.col("pos") - F.col("_first")).alias("ordinal"))


def drop_repeated_rows(df: DataFrame, columns: Sequence[str] = tuple(LANDING_COLUMNS)) -> DataFrame:
    """One row per distinct combination of ``columns`` (NULLs compare equal)."""
    return df.select(*columns).distinct()


def delivery_order() -> list[Column]:
    """Sort key from the oldest record to the newest: arrival, then path, then offset."""
    return [*arrival_order_key(), F.col("path"), F.col("offset")]


def newest_record_per_key(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """For each ``key`` the values of the row that is last by ``delivery_order``.

    ``max`` over a struct whose leading fields are the order key is a
    plain aggregate, so it is partially aggregated before the shuffle and a
    key with very many rows never gathers them in one task.
    """
    order = [c.alias(f"_o{i}") for i, c in enumerate(delivery_order())]
    best = F.max(F.struct(*order, *[F.col(v) for v in values])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{v}").alias(v) for v in values])
