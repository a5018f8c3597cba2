"""Reports over the movie catalogue feed: ``title,movie_id,genres,year`` lines.

Fields are positional: title 0, movie id 1, genres 2 (``|``-separated
tags), year 3 (text). A title with a comma shifts later fields, as in the
raw feed. Substring filters are case-sensitive; tag filters compare whole
tags after stripping U+0000..U+0020 from both ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.operators.aggregates import count_by_key, distinct_keys, labelled_count, with_sorted_position
from feedline.operators.deliveries import newest_record_per_key
from feedline.operators.filters import filter_all_tags, filter_contains, filter_empty, filter_equals
from feedline.operators.graph import connected_components
from feedline.operators.records import (
    compute_once,
    filter_field_count,
    guard_aborts,
    project_fields,
    split_records,
    with_joined_fields,
    with_tag_set,
)
from feedline.session import scratch_path
from feedline.sources.landing import read_landing

DOCUMENTARY_LABEL = "Documentary movies count in 1995"
MISSING_GENRE_LABEL = "Missing genres count"
DRAMA_ROMANTIC_LABEL = "Count of movies belonging to both Drama and Romantic genres"


def movie_records(lines: DataFrame, min_fields: int = 1) -> DataFrame:
    """Non-NULL lines with at least ``min_fields`` fields, with named fields."""
    recs = filter_field_count(split_records(lines), at_least=min_fields)
    return project_fields(recs, title=0, movie_id=1, genres=2, year=3)


def _guarded(lines: DataFrame, abort_fields: int, on_error: str, job: str) -> DataFrame:
    """Records, failing (``on_error='fail'``) on lines of ``abort_fields`` fields:
    those name a genre or year position the line does not have."""
    recs = split_records(lines)
    aborts = F.col("line").isNotNull() & (F.col("n_fields") == abort_fields)
    return guard_aborts(recs, aborts, on_error, job)


def movies_in_genre(lines: DataFrame, genre: str = "Comedy", on_error: str = "drop") -> DataFrame:
    """``title, record`` of every record whose genres field contains ``genre``."""
    recs = _guarded(lines, 2, on_error, "comedy_movies")
    named = project_fields(filter_field_count(recs, at_least=3), title=0, genres=2)
    return with_joined_fields(filter_contains(named, "genres", genre)).select("title", "record")


def genre_year_count(
    lines: DataFrame,
    genre: str = "Documentary",
    year: str = "1995",
    label: str = DOCUMENTARY_LABEL,
    on_error: str = "drop",
) -> DataFrame:
    """``label, n``: records whose genres contain ``genre`` and whose year is ``year``."""
    recs = _guarded(lines, 3, on_error, "documentary_count_1995")
    named = project_fields(filter_field_count(recs, at_least=4), genres=2, year=3)
    return labelled_count(filter_equals(filter_contains(named, "genres", genre), "year", year), label)


def missing_genres(lines: DataFrame, label: str = MISSING_GENRE_LABEL) -> DataFrame:
    """``label, n``: records with at least 3 fields whose genres field is empty."""
    return labelled_count(filter_empty(movie_records(lines, 3), "genres"), label)


def titles_containing(lines: DataFrame, text: str = "Gold") -> DataFrame:
    """Distinct titles containing ``text``."""
    return distinct_keys(filter_contains(movie_records(lines, 1), "title", text), "title")


def all_tags_count(
    lines: DataFrame,
    wanted: Sequence[str] = ("Drama", "Romantic"),
    label: str = DRAMA_ROMANTIC_LABEL,
    on_error: str = "drop",
) -> DataFrame:
    """``label, n``: records whose trimmed tag set holds every wanted tag."""
    recs = _guarded(lines, 2, on_error, "drama_romantic_count")
    tagged = with_tag_set(project_fields(filter_field_count(recs, at_least=3), genres=2), "genres")
    return labelled_count(filter_all_tags(tagged, "tags", wanted), label)


def with_all_tags(lines: DataFrame, wanted: Sequence[str] = ("Comedy", "Drama")) -> DataFrame:
    """``title, record`` of records whose tag set holds every wanted tag."""
    tagged = with_tag_set(movie_records(lines, 3), "genres")
    return with_joined_fields(filter_all_tags(tagged, "tags", wanted)).select("title", "record")


def named_fields(lines: DataFrame) -> DataFrame:
    """``title, movie_id, genres, year`` of records with at least four fields."""
    return movie_records(lines, 4).select("title", "movie_id", "genres", "year")


def genre_sets(lines: DataFrame) -> DataFrame:
    """``title, movie_id, tags``: trimmed, de-duplicated, byte-sorted tags joined with ``|``."""
    tagged = with_tag_set(movie_records(lines, 3), "genres")
    return tagged.select("title", "movie_id", F.array_join(F.array_sort("tags"), "|").alias("tags"))


def tagged_movies(lines: DataFrame, min_fields: int = 3) -> DataFrame:
    """Movie records with ``tags``, the distinct non-empty tags of each."""
    return with_tag_set(movie_records(lines, min_fields), "genres", drop_empty=True)


def tag_counts(lines: DataFrame) -> DataFrame:
    """``tag, n``: records carrying each non-empty tag, once per record."""
    tagged = tagged_movies(lines).select(F.explode("tags").alias("tag"))
    return count_by_key(tagged, "tag")


def tag_year_counts(lines: DataFrame) -> DataFrame:
    """``tag, year, n`` over records with at least four fields."""
    tagged = tagged_movies(lines, 4).select(F.explode("tags").alias("tag"), "year")
    return count_by_key(tagged, "tag", "year")


def tag_pair_counts(lines: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n``: unordered pairs of distinct tags on one record.

    Pairs are formed inside each record's own (small) tag set, then counted
    with a partially aggregated ``groupBy``.
    """
    tags = F.col("tags")
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(
                F.slice(tags, i + 2, F.greatest(F.size(tags) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    tagged = tagged_movies(lines).withColumn("tags", F.array_sort("tags"))
    exploded = tagged.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")
    return count_by_key(exploded, "tag_a", "tag_b")


def repeated_records(lines: DataFrame) -> DataFrame:
    """``record, n``: rejoined records occurring at least twice."""
    return count_by_key(with_joined_fields(movie_records(lines, 0)), "record").where(F.col("n") >= 2)


def titles_under_several_ids(lines: DataFrame) -> DataFrame:
    """``title, n_ids`` for titles seen under at least two movie ids."""
    pairs = movie_records(lines, 2).select("title", "movie_id").distinct()
    return pairs.groupBy("title").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2)


def records_per_year(lines: DataFrame) -> DataFrame:
    """``year, n``: records per year field as text."""
    return count_by_key(movie_records(lines, 4), "year")


def sorted_catalogue(lines: DataFrame) -> DataFrame:
    """``pos, title, record`` in ascending (title, record) byte order."""
    recs = with_joined_fields(movie_records(lines, 1)).select("title", "record")
    return with_sorted_position(recs, ["title", "record"]).select("pos", "title", "record")


def aborting_lines(lines: DataFrame) -> DataFrame:
    """Rows on which a positional movie report cannot read its fields."""
    recs = split_records(lines).where(F.col("line").isNotNull())
    jobs = (
        F.when(F.col("n_fields") == 2, "comedy_movies,drama_romantic_count")
        .when(F.col("n_fields") == 3, "documentary_count_1995")
    )
    return recs.where(jobs.isNotNull()).select("path", "offset", "line", "n_fields", jobs.alias("jobs"))


def delimited_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``path, offset, line, fields, n_fields`` for every non-NULL line."""
    return split_records(lines.where(F.col("line").isNotNull()), sep).select(
        "path", "offset", "line", "fields", "n_fields"
    )


def tag_components(lines: DataFrame) -> DataFrame:
    """``tag, component``: tags linked by sharing a record, labelled by their
    smallest tag. Each record links its tags to its own smallest tag (a star,
    not all pairs), which connects the same tags."""
    tag_sets = tagged_movies(lines).select(F.array_sort("tags").alias("tags"))
    vertices = tag_sets.select(F.explode("tags").alias("vertex"))
    edges = tag_sets.where(F.size("tags") >= 2).select(
        F.col("tags")[0].alias("src"), F.explode(F.slice("tags", 2, F.size("tags") - 1)).alias("dst")
    )
    labels = connected_components(vertices, edges.distinct())
    return labels.select(F.col("vertex").alias("tag"), "component")


def whole_movies(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres, year, path, offset, arrived_at`` of every line with a movie id.

    The id is the first field after the title's first that has digits only, so
    commas inside a title do no harm.
    """
    parts = compute_once(lines.where(F.col("line").isNotNull()), parts=F.split("line", ",", -1))
    later = F.transform(F.slice("parts", F.lit(2), F.size("parts")), lambda part: part.rlike(r"\A[0-9]+\z"))
    placed = compute_once(parts, at=F.array_position(later, True).cast("int")).where("at > 0")
    after = lambda n: F.coalesce(F.get("parts", F.col("at") + n), F.lit(""))
    year = F.btrim(after(2), F.lit(fx.CONTROL_AND_SPACE))
    named = placed.select(
        F.get("parts", F.col("at")).alias("movie_id"),
        F.array_join(F.slice("parts", F.lit(1), F.col("at")), ",").alias("title"),
        after(1).alias("written_genres"),
        F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")).alias("year"),
        "path", "offset", "arrived_at",
    )
    tagged = with_tag_set(named, "written_genres", out="genres", drop_empty=True)
    return tagged.withColumn("genres", F.array_sort("genres")).drop("written_genres")


def newest_movies(lines: DataFrame) -> DataFrame:
    """``movie_id, title, genres, year``: the newest record of each movie id."""
    return newest_record_per_key(whole_movies(lines), "movie_id", ["title", "genres", "year"])


# Jobs over the landing table -------------------------------------------------


def _movies(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_landing(spark, root, "raw_movies")
    return df.select(*cols) if cols else df


def comedy_movies(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """``title, record`` of every record whose genres field contains ``Comedy``."""
    return movies_in_genre(_movies(spark, root, "line"), on_error=on_error)


def documentary_count_1995(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """``label, n``: Documentary records whose year field is exactly ``1995``."""
    return genre_year_count(_movies(spark, root, "line"), on_error=on_error)


def missing_genre_count(spark: SparkSession, root: str) -> DataFrame:
    """``label, n``: records whose genres field is empty."""
    return missing_genres(_movies(spark, root, "line"))


def gold_titles(spark: SparkSession, root: str) -> DataFrame:
    """``title``: distinct titles containing ``Gold`` (case-sensitive)."""
    return titles_containing(_movies(spark, root, "line"))


def drama_romantic_count(spark: SparkSession, root: str, on_error: str = "drop") -> DataFrame:
    """``label, n``: records whose tag set holds both ``Drama`` and ``Romantic``."""
    return all_tags_count(_movies(spark, root, "line"), on_error=on_error)


def movies_with_all_genres(spark: SparkSession, root: str) -> DataFrame:
    """``title, record`` of records tagged both ``Comedy`` and ``Drama``."""
    return with_all_tags(_movies(spark, root, "line"))


def project_movie_fields(spark: SparkSession, root: str) -> DataFrame:
    """``title, movie_id, genres, year`` as written."""
    return named_fields(_movies(spark, root, "line"))


def movie_genre_sets(spark: SparkSession, root: str) -> DataFrame:
    """``title, movie_id, tags`` with normalised tag sets."""
    return genre_sets(_movies(spark, root, "line"))


def genre_counts(spark: SparkSession, root: str) -> DataFrame:
    """``tag, n``: records per genre tag."""
    return tag_counts(_movies(spark, root, "line"))


def genre_year_counts(spark: SparkSession, root: str) -> DataFrame:
    """``tag, year, n``: records per genre tag and year field."""
    return tag_year_counts(_movies(spark, root, "line"))


def genre_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """``tag_a, tag_b, n``: records holding each pair of distinct tags."""
    return tag_pair_counts(_movies(spark, root, "line"))


def duplicate_movie_records(spark: SparkSession, root: str) -> DataFrame:
    """``record, n`` for records occurring more than once."""
    return repeated_records(_movies(spark, root, "line"))


def titles_with_multiple_ids(spark: SparkSession, root: str) -> DataFrame:
    """``title, n_ids`` for titles under more than one movie id."""
    return titles_under_several_ids(_movies(spark, root, "line"))


def movies_per_year(spark: SparkSession, root: str) -> DataFrame:
    """``year, n``: records per year field."""
    return records_per_year(_movies(spark, root, "line"))


def movie_titles_sorted(spark: SparkSession, root: str) -> DataFrame:
    """``pos, title, record`` in ascending title, then record, byte order."""
    return sorted_catalogue(_movies(spark, root, "line"))


def movie_line_check(spark: SparkSession, root: str) -> DataFrame:
    """``path, offset, line, n_fields, jobs``: lines a positional movie report would abort on."""
    return aborting_lines(_movies(spark, root, "path", "offset", "line"))


def split_movie_records(spark: SparkSession, root: str) -> DataFrame:
    """``path, offset, line, fields, n_fields`` for every movie line."""
    return delimited_fields(_movies(spark, root, "path", "offset", "line"))


def genre_components(spark: SparkSession, root: str) -> DataFrame:
    """``tag, component``: connected components of tags that share a record."""
    return tag_components(_movies(spark, root, "line"))


def movie_catalogue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current catalogue, written as a typed table and read back."""
    folder = folder or scratch_path(spark, "movie-catalogue")
    newest_movies(_movies(spark, root)).write.parquet(folder)
    return spark.read.parquet(folder)
