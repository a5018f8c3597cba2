"""Joins against a side that is usually small, with its size checked first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.session import checkpoint_root

DEFAULT_MAX_BROADCAST_BYTES = 32 << 20


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when it is small.

    ``small`` (typically a per-file or per-year summary) is checkpointed and
    its rows are measured as text. Up to ``max_bytes`` it is broadcast and
    ``big`` is never shuffled; beyond that both sides are shuffled, where
    adaptive execution splits skewed partitions. Either way ``small`` is
    computed once for this join and from the files of the moment.
    """
    checkpoint_root(big.sparkSession)
    small = small.checkpoint(eager=True)
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= max_bytes else small, on, how)


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition treating NULL = NULL as a match on every key."""
    cond = None
    for key in keys:
        part = left[key].eqNullSafe(right[key])
        cond = part if cond is None else cond & part
    return cond
