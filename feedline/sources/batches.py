"""Tables that grow by batches.

A table is a Parquet folder with one partition for each batch. Writing a batch again
replaces its partition, so a batch that is repeated after a stop counts once. What
the table says now, such as the newest row of each key, is computed when it is read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, folder: str, schema: str) -> None:
    """Make an empty table; one that exists stays as it is."""
    spark.createDataFrame([], f"{schema}, batch BIGINT").write.mode("append").partitionBy("batch").parquet(folder)


def write_batch(rows: DataFrame, folder: str, batch: int) -> None:
    """Write ``rows`` as the batch of that number, in place of an earlier attempt."""
    numbered = rows.withColumn("batch", F.lit(batch).cast("bigint"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All rows of a table with the number of their ``batch``."""
    return spark.read.schema(f"{schema}, batch BIGINT").parquet(folder)


def read_batch(spark: SparkSession, folder: str, schema: str, batch: int) -> DataFrame:
    """The rows of one batch, without looking at the others."""
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/batch={batch}")


def latest_values(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key the values that its latest batch gave it."""
    values = [name for name in table.columns if name not in (*keys, "batch")]
    latest = F.max_by(F.struct(*values), "batch").alias("latest")
    return table.groupBy(*keys).agg(latest).select(*keys, "latest.*")
