"""Grouped and global aggregates, ranking and ordered positions.

Every aggregate is a plain ``groupBy``/``agg`` so Spark runs a partial
aggregate before the shuffle: a key holding a third of all rows is reduced
map-side to one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.session import checkpoint_root


def count_by_key(df: DataFrame, *keys: str, out: str = "n") -> DataFrame:
    """``keys..., n``: rows per key combination (NULL keys form one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def min_by_key(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """``key, min_<value>``: the smallest value per key."""
    return df.groupBy(key).agg(F.min(value).alias(out or f"min_{value}"))


def labelled_count(df: DataFrame, label: str) -> DataFrame:
    """One row ``(label, n)`` counting the rows of ``df``; no row when zero."""
    return (
        df.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 0)
        .select(F.lit(label).alias("label"), "n")
    )


def mean_count_per_key(counts: DataFrame, n: str = "n") -> DataFrame:
    """From per-key counts: total, number of keys and floor(total / keys)."""
    return (
        counts.agg(F.sum(n).cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_keys"))
        .where(F.col("n_keys") > 0)
        .select("total", "n_keys", F.expr("total div n_keys").alias("mean_count"))
    )


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """One row per distinct key combination."""
    return df.select(*keys).distinct()


def append_summary(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Per-key rows plus summary rows, told apart by ``is_summary``."""
    return detail.withColumn("is_summary", F.lit(False)).unionByName(
        summary.withColumn("is_summary", F.lit(True))
    )


def sort_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Ascending byte order of the keys, duplicates kept."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``limit`` after ``orderBy`` plans as a per-task top-k followed by one
    merge of at most k rows per task, so nothing unbounded reaches one task.
    The final numbering runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_sorted_position(df: DataFrame, order: Sequence[Column | str], out: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in a global sort by ``order``.

    The sort is a range-partitioned shuffle. Within a sorted partition
    ``monotonically_increasing_id`` counts rows in order, and each partition's
    first position comes from a running sum over per-partition row counts
    (one small row per partition), so no step gathers the data in one task.
    Rows equal in every ``order`` column are interchangeable; a per-row
    tiebreaker lets the range partitioner split a long run of equal keys
    over several tasks instead of one.

    The sorted rows are checkpointed, as counts and rows must come from one
    and the same partitioning: sorting twice can draw other boundaries.
    """
    checkpoint_root(df.sparkSession)
    tiebreak = F.monotonically_increasing_id().alias("_tiebreak")
    sorted_rows = df.select("*", tiebreak).orderBy(*order, "_tiebreak").drop("_tiebreak").select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id")
    )
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sizes = sorted_rows.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    starts = sizes.select(
        "_part",
        "_first_id",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    positioned = sorted_rows.join(F.broadcast(starts), "_part")
    pos = (F.col("_start") + F.col("_row_id") - F.col("_first_id") + 1).cast("bigint")
    return positioned.withColumn(out, pos).drop("_part", "_row_id", "_first_id", "_start")
