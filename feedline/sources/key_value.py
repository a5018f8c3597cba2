"""Key/value text reports: ``key TAB value`` lines in key order.

The writer sorts globally (a range-partitioned shuffle), so part files hold
consecutive key ranges and their names sort in key order. Writing into an
existing folder fails and leaves it untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions._cols import as_col
from feedline.operators.aggregates import sort_by_key, with_sorted_position


def key_value_lines(key: Column | str, value: Column | str | None = None) -> Column:
    """``key TAB value`` as text; a missing value still leaves the TAB."""
    key_text = F.coalesce(as_col(key).cast("string"), F.lit(""))
    value_text = F.lit("") if value is None else F.coalesce(as_col(value).cast("string"), F.lit(""))
    return F.concat(key_text, F.lit("\t"), value_text)


def write_key_value(
    df: DataFrame,
    path: str,
    key: str,
    value: str | None = None,
    order_by: Sequence[Column | str] | None = None,
    max_lines_per_file: int = 0,
) -> None:
    """Write ``df`` as sorted ``key TAB value`` text lines into a new folder.

    ``order_by`` defaults to the key, then the value, with rows marked by an
    ``is_summary`` column last. A per-row tiebreaker
    ends the sort key so that many rows with one key can still be spread
    over several range partitions. Raises if ``path`` already exists.
    ``max_lines_per_file`` bounds every part file; 0 sets no bound.
    """
    summary_last = ["is_summary"] if "is_summary" in df.columns else []
    order = list(order_by) if order_by is not None else [*summary_last, key, *([value] if value else [])]
    (
        sort_by_key(df.select("*", F.monotonically_increasing_id().alias("_tiebreak")), *order, "_tiebreak")
        .select(key_value_lines(key, value).alias("value"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_lines_per_file)
        .text(path)
    )


def read_written_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a written report in reading order: files by name, then lines.

    Returns ``pos`` (1-based) and ``line``. Files are split over tasks as any
    text is; a task reads the lines of a block in order, so a line's place
    follows from its file, its block and its number within the task.
    """
    lines = (
        spark.read.text(folder, lineSep="\n")
        .select(F.col("value").alias("line"), "_metadata.file_name", "_metadata.file_block_start")
        .withColumn("number", F.monotonically_increasing_id())
    )
    return with_sorted_position(lines, ["file_name", "file_block_start", "number"]).select("pos", "line")
