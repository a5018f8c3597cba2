"""Reports over the review feed: ``review_id,user_id,review`` lines.

A well-formed review line is non-NULL and splits into exactly 3 fields, so a
review holding a comma (4+ fields) or an empty review (2 fields) is skipped.
``user_id`` is field 1 exactly as written; the empty string is a user too.
One user may write a tenth of all rows: every per-user aggregate is a plain
``groupBy``, reduced map-side before the shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.functions.tokens import WHITESPACE_RUN
from feedline.operators.aggregates import count_by_key, mean_count_per_key, top_k
from feedline.operators.deliveries import newest_delivery, newest_record_per_key
from feedline.operators.records import compute_once, split_records
from feedline.plans.text import count_tokens
from feedline.session import checkpoint_root
from feedline.sources.landing import read_landing

#: ASCII punctuation around words.
PUNCTUATION = string.punctuation


def well_formed_reviews(lines: DataFrame) -> DataFrame:
    """Non-NULL 3-field review lines with ``review_id, user_id, review`` as written."""
    recs = split_records(lines)
    return recs.where(F.col("line").isNotNull() & (F.col("n_fields") == 3)).select(
        "*",
        fx.field("fields", 0).alias("review_id"),
        fx.field("fields", 1).alias("user_id"),
        fx.field("fields", 2).alias("review"),
    )


def whole_reviews(lines: DataFrame) -> DataFrame:
    """``review_id, user_id, review, path, offset, arrived_at``, commas in the review kept.

    A line is a review if it has two commas and only digits before the first; the
    review is all that follows the second, as written.
    """
    parts = compute_once(lines.where(F.col("line").isNotNull()), parts=F.split("line", ",", 3))
    whole = parts.where((F.size("parts") == 3) & F.col("parts")[0].rlike(r"\A[0-9]+\z"))
    names = ("review_id", "user_id", "review")
    return whole.select(*(F.col("parts")[i].alias(name) for i, name in enumerate(names)), "path", "offset", "arrived_at")


def first_records(lines: DataFrame) -> DataFrame:
    """``review_id, user_id, arrived_at, path, offset`` of the row with which each review first arrived."""
    dated = whole_reviews(lines.where(F.col("arrived_at").isNotNull()))
    first = F.min(F.struct("arrived_at", "path", "offset", "user_id")).alias("first")
    return dated.groupBy("review_id").agg(first).select("review_id", "first.*")


def bursts_of_reviews(firsts: DataFrame) -> DataFrame:
    """``user_id, first_at, last_at, n``: each user's reviews, parted by more than a week of silence.

    ``firsts`` has one row for each review. Reviews of one user in the same week always
    belong together, so a user with very many is reduced to one row a week, and only
    these are put in order.
    """
    week = F.floor(F.unix_date(F.to_date("arrived_at")) / 7)
    weekly = firsts.where(F.col("user_id") != "").groupBy("user_id", week.alias("week")).agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"), F.count(F.lit(1)).alias("n")
    )
    of_user = Window.partitionBy("user_id").orderBy("week")
    silent = F.col("first_at") > F.lag("last_at").over(of_user) + F.expr("INTERVAL 7 DAYS")
    opened = weekly.withColumn("opens", F.coalesce(silent, F.lit(True)).cast("int"))
    numbered = opened.withColumn("burst", F.sum("opens").over(of_user))
    return numbered.groupBy("user_id", "burst").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").cast("bigint").alias("n")
    ).drop("burst")


def rising_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """``year, rank, word, n, n_before, score``: the words whose share of the year's reviews
    rose most over the year before, by the two-proportion z score.

    ``year`` is that in the path of a review's newest record. The best of each year are
    taken from a table of words, not of reviews.
    """
    checkpoint_root(lines.sparkSession)
    newest = newest_record_per_key(whole_reviews(lines), "review_id", ["review", "path"])
    year = F.get(F.split("path", "/"), F.lit(2)).try_cast("int")
    words = F.transform(F.split(F.lower("review"), WHITESPACE_RUN), lambda word: F.btrim(word, F.lit(PUNCTUATION)))
    dated = newest.select(year.alias("year"), F.array_distinct(F.filter(words, lambda word: word != "")).alias("words"))
    dated = dated.where(F.col("year").isNotNull()).checkpoint()
    totals = count_by_key(dated, "year", out="total")
    used = count_by_key(dated.select("year", F.explode("words").alias("word")), "year", "word")
    before = used.select((F.col("year") + 1).alias("year"), "word", F.col("n").alias("n_before"))
    totals_before = totals.select((F.col("year") + 1).alias("year"), F.col("total").alias("total_before"))
    compared = used.join(before, ["year", "word"], "left").na.fill(0, ["n_before"]).join(totals.join(totals_before, "year"), "year")
    share = F.expr("(n + n_before) / (total + total_before)")
    error = F.sqrt(share * (1 - share) * F.expr("1 / total + 1 / total_before"))
    score = F.when(share < 1, F.expr("n / total - n_before / total_before") / error).otherwise(F.lit(0.0))
    scored = compared.withColumn("score", F.round(score, 9)).where(F.col("score") > 0)
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("year", "rank", "word", "n", "n_before", "score")


def count_per_user(lines: DataFrame) -> DataFrame:
    """``user_id, n``: well-formed review lines per user."""
    return count_by_key(well_formed_reviews(lines), "user_id")


def mean_per_user(lines: DataFrame) -> DataFrame:
    """``total, n_keys, mean_count`` over per-user review counts."""
    return mean_count_per_key(count_per_user(lines))


def busiest_users(lines: DataFrame, k: int = 10) -> DataFrame:
    """``rank, user_id, n`` for the ``k`` users with the most reviews (ties by user id)."""
    ranked = top_k(count_per_user(lines), k, [F.col("n").desc(), F.col("user_id").asc()])
    return ranked.select("rank", "user_id", "n")


def users_with_at_least(lines: DataFrame, min_reviews: int = 5) -> DataFrame:
    """``user_id, n`` for users with at least ``min_reviews`` reviews."""
    return count_per_user(lines).where(F.col("n") >= min_reviews)


def mentions_per_user(lines: DataFrame, term: str = "guitar") -> DataFrame:
    """``user_id, n``: reviews whose text contains ``term`` (case-sensitive)."""
    return count_by_key(well_formed_reviews(lines).where(F.col("review").contains(term)), "user_id")


def length_stats_per_user(lines: DataFrame) -> DataFrame:
    """``user_id, n, max_chars, mean_chars`` over review lengths in code points."""
    length = F.char_length("review")
    return well_formed_reviews(lines).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(length).cast("int").alias("max_chars"),
        F.avg(length.cast("double")).alias("mean_chars"),
    )


def reviews_with_empty_user(lines: DataFrame) -> DataFrame:
    """``path, offset, review_id, review`` of reviews whose user id field is empty."""
    return well_formed_reviews(lines).where(F.col("user_id") == "").select(
        "path", "offset", "review_id", "review"
    )


def estimate_distinct_users(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """``distinct_users``: HyperLogLog estimate from per-task fixed-size sketches."""
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "user_id"), lg_k)
    return well_formed_reviews(lines).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_users"))


def review_word_counts(lines: DataFrame) -> DataFrame:
    """``token, n`` over the review text, tokenized like the prose corpus."""
    return count_tokens(well_formed_reviews(lines).select("review"), text="review")


def count_per_normalized_user(lines: DataFrame) -> DataFrame:
    """``user_id, n, n_variants``: reviews per user id after trimming spaces
    and upper-casing, so ``' A1B2'`` and ``'a1b2'`` count with ``'A1B2'``.

    ``n_variants`` is the number of distinct spellings merged into the id.
    Counting per spelling first keeps the merge to one row per spelling.
    """
    per_spelling = count_per_user(lines)
    return per_spelling.groupBy(F.upper(F.btrim("user_id")).alias("user_id")).agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_variants")
    )


def activity_spans(lines: DataFrame) -> DataFrame:
    """``user_id, first_day, last_day, active_days, n`` per reviewer.

    Over well-formed reviews with an arrival time: the first and last arrival
    date, the number of distinct arrival dates and the number of reviews.
    Counting per (user, day) first keeps the second aggregate to one row per
    active day, so the busiest reviewer is reduced map-side.
    """
    per_day = count_by_key(
        well_formed_reviews(lines.where(F.col("arrived_at").isNotNull())).withColumn("day", F.to_date("arrived_at")),
        "user_id",
        "day",
    )
    return per_day.groupBy("user_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("n"),
    )


def sample_file_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of a DataFrame read from Parquet files.

    A hash of the seed, the file's name and the row's number in it decides on
    each row, so the sample does not depend on how the files are split.
    """
    row = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.where(F.pmod(row, F.lit(1 << 40)) < int(fraction * (1 << 40)))


# Jobs over the landing table -------------------------------------------------


def _reviews(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_landing(spark, root, "raw_reviews")
    return df.select(*cols) if cols else df


def reviews_per_user(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n``: well-formed review lines per user id as written."""
    return count_per_user(_reviews(spark, root, "line"))


def reviews_per_user_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n`` over the newest delivery of each file, each offset once."""
    return count_per_user(newest_delivery(_reviews(spark, root)))


def mean_reviews_per_user(spark: SparkSession, root: str) -> DataFrame:
    """``total, n_keys, mean_count``: reviews, users and floor(reviews / users)."""
    return mean_per_user(_reviews(spark, root, "line"))


def top_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """``rank, user_id, n`` for the ten busiest reviewers."""
    return busiest_users(_reviews(spark, root, "line"), k=10)


def users_with_min_reviews(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n`` for users with at least five well-formed reviews."""
    return users_with_at_least(_reviews(spark, root, "line"), min_reviews=5)


def reviews_mentioning_term(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n``: well-formed reviews mentioning ``guitar`` per user."""
    return mentions_per_user(_reviews(spark, root, "line"), term="guitar")


def review_length_stats_by_user(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n, max_chars, mean_chars`` per user."""
    return length_stats_per_user(_reviews(spark, root, "line"))


def reviews_without_user(spark: SparkSession, root: str) -> DataFrame:
    """``path, offset, review_id, review`` of reviews with an empty user id."""
    return reviews_with_empty_user(_reviews(spark, root, "path", "offset", "line"))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """``distinct_users``: estimated number of distinct user ids in well-formed lines."""
    return estimate_distinct_users(_reviews(spark, root, "line"))


def review_token_count(spark: SparkSession, root: str) -> DataFrame:
    """``token, n``: word counts over well-formed review text."""
    return review_word_counts(_reviews(spark, root, "line"))


def reviews_per_normalized_user(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, n, n_variants`` with user ids trimmed and upper-cased."""
    return count_per_normalized_user(_reviews(spark, root, "line"))


def review_user_activity_spans(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_day, last_day, active_days, n``: when each reviewer was active."""
    return activity_spans(_reviews(spark, root, "line", "arrived_at"))


def sample_lines(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the review rows, the same for the same seed and files."""
    return sample_file_rows(read_landing(spark, root, "raw_reviews"), fraction, seed)


def trending_review_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words of each year whose use in reviews rose most."""
    return rising_words(_reviews(spark, root))
