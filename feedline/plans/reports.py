"""The eleven line reports as written outputs, and a restartable runner.

Each report is written as ``key TAB value`` text lines sorted by key into its
own folder under an output root. A report is first written into a fresh
attempt folder under ``<output>/_attempts/`` and then renamed to its final
name, so a final folder only ever holds a complete report. A finished report
folder is never touched again: re-running the runner after a stop writes
only the missing reports.

The three prose reports all follow from the per-token counts, so the runner
tokenizes the corpus once, checkpoints the counts (vocabulary-sized) to the
session's checkpoint folder, and derives the three reports from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.plans import movies, reviews, temperatures, text, voters
from feedline.session import checkpoint_root, scratch_path
from feedline.sources.key_value import read_written_lines, write_key_value
from feedline.sources.landing import read_landing
from feedline.sources.text_files import read_lines


@dataclass(frozen=True)
class Report:
    name: str
    table: str
    build: Callable[[DataFrame], DataFrame]
    key: str
    value: str | None
    order: tuple[str, ...]
    # Built from the per-token counts of the table rather than from its lines.
    from_token_counts: Callable[[DataFrame], DataFrame] | None = None


def _same(counts: DataFrame) -> DataFrame:
    return counts


REPORTS = (
    Report("token_count", "raw_text", text.count_tokens, "token", "n", ("token",), _same),
    Report("min_temperature_by_year", "raw_temperatures", temperatures.yearly_minimum, "year", "min_temperature", ("year",)),
    Report(
        "token_count_with_average", "raw_text", text.count_tokens_with_average, "token", "n",
        ("is_summary", "token"), text.with_average_row,
    ),
    Report("long_token_count", "raw_text", text.count_long_tokens, "label", "n", ("label",), text.long_token_total),
    Report("female_voter_count", "raw_voters", voters.count_gender, "label", "n", ("label",)),
    Report("reviews_per_user", "raw_reviews", reviews.count_per_user, "user_id", "n", ("user_id",)),
    Report("comedy_movies", "raw_movies", movies.movies_in_genre, "title", "record", ("title", "record")),
    Report("documentary_count_1995", "raw_movies", movies.genre_year_count, "label", "n", ("label",)),
    Report("missing_genre_count", "raw_movies", movies.missing_genres, "label", "n", ("label",)),
    Report("gold_titles", "raw_movies", movies.titles_containing, "title", None, ("title",)),
    Report("drama_romantic_count", "raw_movies", movies.all_tags_count, "label", "n", ("label",)),
)


def report_rows_sql() -> str:
    """SQL for ``report, rows``: the row count of every report's own SQL."""
    folder = Path(__file__).resolve().parent
    parts = [
        f"SELECT '{r.name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM (\n"
        + (folder / f"{r.name}.sql").read_text().strip()
        + "\n)"
        for r in REPORTS
    ]
    return "\nUNION ALL\n".join(parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def report_done(spark: SparkSession, report: Report, output_root: str) -> bool:
    fs, final_path = _fs(spark, f"{output_root.rstrip('/')}/{report.name}")
    return bool(fs.exists(final_path))


def write_report(spark: SparkSession, report: Report, result: DataFrame, output_root: str) -> bool:
    """Write one report's ``result`` unless its folder exists; True when written now."""
    final = f"{output_root.rstrip('/')}/{report.name}"
    fs, final_path = _fs(spark, final)
    if fs.exists(final_path):
        return False
    attempt = f"{output_root.rstrip('/')}/_attempts/{report.name}-{uuid.uuid4().hex}"
    write_key_value(result, attempt, report.key, report.value, order_by=list(report.order))
    _, attempt_path = _fs(spark, attempt)
    if not fs.rename(attempt_path, final_path) and not fs.exists(final_path):
        raise RuntimeError(f"could not publish report {report.name} to {final}")
    return True


def run_all_reports(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Write every missing report, then return ``report, rows`` for all of them.

    ``rows`` counts the lines in each report folder (0 for a labelled count
    with no matches), read back lazily as one union.
    """
    token_counts: dict[str, DataFrame] = {}
    for report in REPORTS:
        if report_done(spark, report, output_root):
            continue
        lines = read_landing(spark, input_root, report.table).select("line")
        if report.from_token_counts is None:
            result = report.build(lines)
        else:
            if report.table not in token_counts:
                checkpoint_root(spark)
                token_counts[report.table] = text.count_tokens(lines).checkpoint(eager=True)
            result = report.from_token_counts(token_counts[report.table])
        write_report(spark, report, result, output_root)
    counts = [
        read_lines(spark, f"{output_root.rstrip('/')}/{r.name}", line_sep="\n")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(r.name).alias("report"), "rows")
        for r in REPORTS
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def all_reports(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the eleven line reports under a new scratch folder (or ``output_root``) and count their rows."""
    return run_all_reports(spark, root, output_root or scratch_path(spark, "reports"))


def write_key_value_roundtrip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write per-user review counts as sorted key/value text and read the lines back."""
    folder = folder or scratch_path(spark, "reviews-per-user")
    counts = reviews.count_per_user(read_landing(spark, root, "raw_reviews").select("line"))
    write_key_value(counts, folder, "user_id", "n")
    return read_written_lines(spark, folder)


def write_token_count_with_average(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the token counts as sorted key/value text, the average last, and read the lines back."""
    folder = folder or scratch_path(spark, "token-count-with-average")
    write_key_value(text.token_count_with_average(spark, root), folder, "token", "n")
    return read_written_lines(spark, folder)
