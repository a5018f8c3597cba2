"""Token rows from a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.functions.tokens import split_tokens


def explode_tokens(df: DataFrame, col: str = "line", keep_empty: bool = True, out: str = "token") -> DataFrame:
    """One row per token of ``col`` (other columns kept); NULL text gives none.

    ``keep_empty=False`` drops the leading empty token that an empty or
    whitespace-led line produces.
    """
    rows = df.where(F.col(col).isNotNull()).select("*", F.explode(split_tokens(col)).alias(out))
    return rows if keep_empty else rows.where(F.col(out) != "")
