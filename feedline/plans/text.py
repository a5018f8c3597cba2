"""Token statistics over the prose feed (``raw_text``).

Tokens follow ``feedline.functions.tokens``: ASCII-whitespace splitting after
dropping trailing whitespace, with a leading empty token for empty or
whitespace-led lines. Repeated rows and re-delivered files count each time
unless a job says otherwise; NULL lines give nothing.

All counts are ``explode`` + ``groupBy``: the partial aggregate before the
shuffle absorbs hot tokens such as ``the``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.tokens import is_blank, split_tokens
from feedline.operators.aggregates import append_summary, count_by_key, labelled_count, top_k
from feedline.operators.deliveries import newest_delivery
from feedline.operators.filters import filter_min_length
from feedline.operators.records import compute_once
from feedline.operators.sketches import count_min_estimates, count_min_sketch, frequent_items, sketch_shape
from feedline.operators.tokens import explode_tokens
from feedline.session import checkpoint_root
from feedline.sources.landing import read_landing

LONG_TOKEN_LABEL = "Total count for token"
SUMMARY_TOKEN = "AverageCount"


def tokens(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``token`` row per token occurrence of non-NULL ``text`` values."""
    return explode_tokens(lines.select(*keep, text), text).select(*keep, "token")


def count_tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """``token, n``: occurrences of each distinct token."""
    return count_by_key(tokens(lines, text), "token")


def count_tokens_with_average(lines: DataFrame, text: str = "line") -> DataFrame:
    """Token counts plus one ``AverageCount`` row: floor(total / distinct tokens).

    The summary is a global aggregate over the per-token counts, so Spark
    reuses the counting shuffle instead of scanning twice. No tokens, no rows.
    """
    return with_average_row(count_tokens(lines, text))


def with_average_row(counts: DataFrame) -> DataFrame:
    """Per-token ``counts`` plus their ``AverageCount`` summary row."""
    summary = (
        counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("keys"))
        .where(F.col("keys") > 0)
        .select(F.lit(SUMMARY_TOKEN).alias("token"), F.expr("total div keys").alias("n"))
    )
    return append_summary(counts, summary)


def count_long_tokens(lines: DataFrame, min_length: int = 4, label: str = LONG_TOKEN_LABEL, text: str = "line") -> DataFrame:
    """``label, n``: token occurrences at least ``min_length`` code points long."""
    return labelled_count(tokens(lines, text).where(F.char_length("token") >= min_length), label)


def long_token_total(counts: DataFrame, min_length: int = 4, label: str = LONG_TOKEN_LABEL) -> DataFrame:
    """``label, n`` from per-token counts: occurrences of tokens at least
    ``min_length`` code points long; no row when there are none."""
    total = filter_min_length(counts, "token", min_length).agg(F.sum("n").cast("bigint").alias("n"))
    return total.where(F.col("n") > 0).select(F.lit(label).alias("label"), "n")


def positioned_tokens(lines: DataFrame) -> DataFrame:
    """``path, offset, arrived_at, position, token`` for every token occurrence."""
    return lines.where(F.col("line").isNotNull()).select(
        "path", "offset", "arrived_at", F.posexplode(split_tokens("line")).alias("position", "token")
    ).select("path", "offset", "arrived_at", F.col("position").cast("int").alias("position"), "token")


def most_frequent_tokens(lines: DataFrame, k: int = 100) -> DataFrame:
    """``rank, token, n`` for the ``k`` most frequent tokens (ties by token)."""
    counts = count_tokens(lines)
    ranked = top_k(counts, k, [F.col("n").desc(), F.col("token").asc()])
    return ranked.select("rank", "token", "n")


def token_file_frequency(lines: DataFrame) -> DataFrame:
    """``token, n_files, n``: distinct paths holding a token, and its occurrences.

    Counting first per (token, path) keeps the second aggregate to one row
    per pair instead of a distinct-count over raw occurrences.
    """
    per_file = count_by_key(tokens(lines, keep=("path",)), "token", "path")
    return per_file.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n")
    )


def token_length_distribution(lines: DataFrame) -> DataFrame:
    """``length, n, n_distinct`` over code-point lengths of tokens."""
    counts = count_tokens(lines)
    return counts.groupBy(F.char_length("token").cast("int").alias("length")).agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_distinct")
    )


def count_bigrams(lines: DataFrame) -> DataFrame:
    """``first, second, n``: adjacent token pairs within one line."""
    lines = compute_once(lines.where(F.col("line").isNotNull()), toks=split_tokens("line"))
    toks = F.col("toks")
    size = F.size(toks)
    pairs = F.when(
        size >= 2,
        F.zip_with(
            F.slice(toks, 1, size - 1),
            F.slice(toks, 2, size - 1),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        ),
    )
    exploded = lines.select(F.explode(pairs).alias("pair"))
    return count_by_key(exploded.select("pair.first", "pair.second"), "first", "second")


def count_tokens_case_folded(lines: DataFrame) -> DataFrame:
    """``token, n`` after lower-casing each token (no other normalization).

    Lower-casing happens after the per-token count, so the case mapping
    runs once per distinct token rather than per occurrence.
    """
    counts = count_tokens(lines)
    return counts.groupBy(F.lower("token").alias("token")).agg(F.sum("n").cast("bigint").alias("n"))


def line_stats_per_file(lines: DataFrame) -> DataFrame:
    """Per path: lines, NULL lines, blank lines, tokens and longest line."""
    present = F.col("line").isNotNull()
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~present, 1)).alias("n_null"),
        F.count(F.when(present & is_blank("line"), 1)).alias("n_blank"),
        F.coalesce(F.sum(F.when(present, F.size(split_tokens("line")))), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.max(F.char_length("line")).cast("int").alias("max_chars"),
    )


def lines_repeated_across_files(lines: DataFrame, min_paths: int = 2) -> DataFrame:
    """``line, n_paths, n`` for non-blank lines found under several paths."""
    kept = lines.where(F.col("line").isNotNull() & ~is_blank("line"))
    per_path = count_by_key(kept, "line", "path")
    return (
        per_path.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.sum("n").cast("bigint").alias("n"))
        .where(F.col("n_paths") >= min_paths)
    )


def estimate_distinct_tokens(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """``distinct_tokens``: HyperLogLog estimate of the distinct-token count.

    Each task builds a fixed-size sketch (2^lg_k four-bit registers, about
    0.4% relative error at the default) and the sketches are unioned, so the
    estimate needs no shuffle of tokens. A sketch skips empty strings, so
    every token goes in behind a fixed character.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "token"), lg_k)
    return tokens(lines).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_tokens"))


def sketched_token_counts(lines: DataFrame, epsilon: float = 0.0002, delta: float = 0.001) -> DataFrame:
    """``token, n_est`` for every distinct token, read from a count-min sketch.

    Estimates never undercount; with probability ``1 - delta`` a token's
    estimate exceeds its count by at most ``epsilon`` times all occurrences.
    The sketch itself has ``width * depth`` cells whatever the corpus size, and
    each distinct token fills its cells once.
    """
    width, depth = sketch_shape(epsilon, delta)
    checkpoint_root(lines.sparkSession)
    counts = count_tokens(lines).checkpoint(eager=True)
    sketch = count_min_sketch(counts, "token", width, depth)
    return count_min_estimates(counts, "token", sketch, width, depth)


def approximate_top_tokens(lines: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """``token, n_est`` for about the ``k`` most frequent tokens.

    Each task streams its tokens through a Misra-Gries summary of at most
    ``capacity`` counters; estimates undercount by at most
    ``total / (capacity + 1)``, so every token far enough above the k-th
    count is returned.
    """
    candidates = frequent_items(tokens(lines), "token", capacity)
    ranked = top_k(candidates, k, [F.col("n_est").desc(), F.col("item").asc()])
    return ranked.select(F.col("item").alias("token"), "n_est")


# Jobs over the landing table -------------------------------------------------


def _text(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return read_landing(spark, root, "raw_text").select(*(cols or ("line",)))


def token_count(spark: SparkSession, root: str) -> DataFrame:
    """``token, n``: occurrences of each token over every prose row (repeats and re-deliveries count)."""
    return count_tokens(_text(spark, root))


def token_count_with_average(spark: SparkSession, root: str) -> DataFrame:
    """``token, n, is_summary``: token counts plus one ``AverageCount`` row, floor(total / distinct tokens)."""
    return count_tokens_with_average(_text(spark, root))


def long_token_count(spark: SparkSession, root: str) -> DataFrame:
    """``label, n``: token occurrences of at least four code points; no row when there are none."""
    return count_long_tokens(_text(spark, root))


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``path, offset, arrived_at, position, token``: every token occurrence with its 0-based position in the line."""
    return positioned_tokens(_text(spark, root, "path", "offset", "line", "arrived_at"))


def top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``rank, token, n``: the hundred most frequent tokens, ties broken by token in byte order."""
    return most_frequent_tokens(_text(spark, root), k=100)


def token_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``token, n_files, n``: distinct paths holding each token and its total occurrences."""
    return token_file_frequency(_text(spark, root, "path", "line"))


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """``length, n, n_distinct``: occurrences and distinct tokens per code-point length."""
    return token_length_distribution(_text(spark, root))


def bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """``first, second, n``: adjacent token pairs within one line."""
    return count_bigrams(_text(spark, root))


def case_folded_token_count(spark: SparkSession, root: str) -> DataFrame:
    """``token, n``: counts after the full Unicode lower-case mapping of each token."""
    return count_tokens_case_folded(_text(spark, root))


def file_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """``path, n_lines, n_null, n_blank, n_tokens, max_chars`` over the newest delivery of each prose file."""
    return line_stats_per_file(newest_delivery(read_landing(spark, root, "raw_text")))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``line, n_paths, n``: non-blank lines found under at least two paths, such as boilerplate."""
    return lines_repeated_across_files(_text(spark, root, "path", "line"))


def approx_distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``distinct_tokens``: estimated number of distinct tokens (about 0.4% relative error)."""
    return estimate_distinct_tokens(_text(spark, root))


def sketch_token_count(spark: SparkSession, root: str) -> DataFrame:
    """``token, n_est``: every distinct token with a count-min estimate that never undercounts."""
    return sketched_token_counts(_text(spark, root))


def approx_top_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``token, n_est``: about the twenty most frequent tokens, from bounded per-task summaries."""
    return approximate_top_tokens(_text(spark, root), k=20)
