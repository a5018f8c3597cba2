"""Plain text files read as lines, keeping each line's source file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified_root(spark: SparkSession, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(hadoop_conf)
    return fs.makeQualified(path).toString().rstrip("/") + "/"


def read_text_files(spark: SparkSession, folder: str, line_sep: str | None = "\n") -> DataFrame:
    """One row per line of every file under ``folder``, searched recursively.

    Columns: ``path`` relative to ``folder`` and ``line`` without its
    terminator. Empty lines are rows; a final terminator adds no row. With
    the default ``line_sep`` only LF ends a line, so CR, vertical tab and form
    feed stay inside lines; ``line_sep=None`` also accepts CR and CRLF.
    Large files are split across tasks by the text reader.
    """
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    root = _qualified_root(spark, folder)
    lines = reader.load(folder)
    # The reader's paths are percent-encoded, in which a plus sign stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.when(file_path.startswith(root), F.substring(file_path, len(root) + 1, 1 << 30)).otherwise(file_path)
    return lines.select(relative.alias("path"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One ``line`` row per line of a file or folder, blank lines included.

    LF, CR and CRLF all end a line, as in most delivered text, unless ``line_sep``
    names the one terminator.
    """
    return read_text_files(spark, path, line_sep).select("line")
