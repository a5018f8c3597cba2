"""Landing tables: one row per delivered line of one file.

Columns: ``path`` (``landing/<feed>/<yyyy>/<mm>/<dd>/<name>``), ``offset``
(byte offset of the line in that delivery), ``line`` (NULL when it could not
be decoded) and ``arrived_at`` (NULL for backfilled files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("raw_text", "raw_temperatures", "raw_voters", "raw_reviews", "raw_movies")
LANDING_COLUMNS = ("path", "offset", "line", "arrived_at")
LANDING_SCHEMA = "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"


def landing_path(root: str, table: str) -> str:
    """Path of a landing table stored under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one landing table stored as Parquet under ``root``.

    The scan is lazy: later ``select``/``where`` calls prune columns and push
    filters into the Parquet reader.
    """
    return spark.read.parquet(landing_path(root, table))
