"""Reading input tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedline.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, where
    it outlives the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
