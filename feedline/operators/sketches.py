"""Fixed-size summaries for frequency questions.

* ``count_min_sketch`` / ``count_min_estimates``: a count-min sketch
  (Cormode and Muthukrishnan, 2005) built with plain aggregates. Every item
  adds its count to ``depth`` cells chosen by seeded hashes; the sketch
  is at most ``depth * width`` rows whatever the input size, and estimates
  never undercount.
* ``frequent_items``: mergeable Misra-Gries summaries (Agarwal et al., 2012).
  Each task keeps at most ``capacity`` counters while it streams its Arrow
  batches; the per-task summaries are summed. Estimates undercount by at
  most ``total / (capacity + 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cells(item: Column, width: int, depth: int) -> Column:
    return F.array(
        *[
            F.struct(F.lit(row).alias("row"), F.pmod(F.xxhash64(item, F.lit(row)), F.lit(width)).alias("bucket"))
            for row in range(depth)
        ]
    )


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """Width and depth giving error <= epsilon * total with probability 1 - delta."""
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))


def count_min_sketch(counts: DataFrame, col: str, width: int, depth: int, n: str = "n") -> DataFrame:
    """``row, bucket, count`` cells of a count-min sketch over the items
    ``counts[col]``, each with its number of occurrences ``n``."""
    return (
        counts.where(F.col(col).isNotNull())
        .select(n, F.explode(_cells(F.col(col), width, depth)).alias("c"))
        .groupBy("c.row", "c.bucket")
        .agg(F.sum(n).alias("count"))
    )


def count_min_estimates(keys: DataFrame, col: str, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """``col, n_est``: the smallest of each key's cells.

    The sketch has at most ``width * depth`` rows, a bound fixed by its
    parameters, so it is broadcast and the keys are never shuffled for it.
    """
    probes = keys.select(col, F.explode(_cells(F.col(col), width, depth)).alias("c")).select(
        col, "c.row", "c.bucket"
    )
    joined = probes.join(F.broadcast(sketch), ["row", "bucket"])
    return joined.groupBy(col).agg(F.min("count").alias("n_est"))


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                # Subtract the (capacity + 1)-th largest count from every
                # counter and keep the largest ``capacity``; counters tied at
                # zero stay, so the summary never empties on flat counts.
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = (summary - cut).nlargest(capacity)
        yield pd.DataFrame({"item": summary.index.astype(object), "n": summary.values.astype("int64")})

    return summarize


def frequent_items(items: DataFrame, col: str, capacity: int) -> DataFrame:
    """``item, n_est`` candidates from per-task Misra-Gries summaries.

    Any item with more than ``total / (capacity + 1)`` occurrences is
    present, and ``n - total / (capacity + 1) <= n_est <= n``. Each task
    contributes ``min(capacity, distinct items it saw)`` rows.
    """
    per_task = items.where(F.col(col).isNotNull()).select(F.col(col).alias("item")).mapInPandas(
        _misra_gries(capacity), "item STRING, n BIGINT"
    )
    return per_task.groupBy("item").agg(F.sum("n").cast("bigint").alias("n_est"))
