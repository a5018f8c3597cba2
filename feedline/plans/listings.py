"""Which catalogue film a cinema means by what it typed.

Titles are compared by edit distance. A film fits if its year is the same and at most
a fifth of the longer title would have to change. Most listings repeat a film's title,
and for these an equality join is enough. For the rest, films are cut into one more
part than any fitting title has edits: however the edits fall, one part is left whole and
stands in the listing's title, hardly shifted. A join on these parts finds all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import fields as fx
from feedline.operators.deliveries import newest_delivery
from feedline.operators.records import compute_once
from feedline.plans import movies
from feedline.session import checkpoint_root
from feedline.sources.landing import read_landing

#: What cinemas put around fields: characters up to U+0020 and the no-break space.
AROUND = fx.CONTROL_AND_SPACE + "\u00a0"


def plain_title(title: Column) -> Column:
    """A title as it is compared: stripped, in lower case, with single spaces."""
    return F.regexp_replace(F.lower(F.btrim(title, F.lit(AROUND))), r"[\x00-\x20\xa0]+", " ")


def typed_listings(lines: DataFrame) -> DataFrame:
    """``path, offset, movie_id, title, year`` of every line with a movie id, from the
    newest delivery of each file."""
    parts = compute_once(newest_delivery(lines).where(F.col("line").isNotNull()), parts=F.split("line", ",", -1))
    stripped = compute_once(parts, fields=F.transform("parts", lambda part: F.btrim(part, F.lit(AROUND))))
    later = F.transform(F.slice("fields", F.lit(2), F.size("fields")), lambda field: field.rlike(r"\A[0-9]+\z"))
    placed = compute_once(stripped, at=F.array_position(later, True).cast("int")).where("at > 0")
    year = F.get("fields", F.col("at") + 2)
    return placed.select(
        "path", "offset", F.get("fields", F.col("at")).alias("movie_id"),
        F.array_join(F.slice("parts", F.lit(1), F.col("at")), ",").alias("title"),
        F.when(year.rlike(r"\A[0-9]{4}\z"), year.try_cast("int")).alias("year"),
    )


def _fifth(length: Column) -> Column:
    return F.floor(length / 5).cast("int")


def most_edits(length: Column) -> Column:
    """The edits between a film's title of that length and the longest title that it fits."""
    return _fifth(F.floor(length * 5 / 4))


def title_parts(length: Column, most: Column) -> Column:
    """``part, start, size`` of the parts into which a film's title of that length is cut:
    one more than ``most``, its ``most_edits``."""
    cut = lambda part: F.floor(part * length / (most + 1))
    return F.transform(
        F.sequence(F.lit(0), most),
        lambda part: F.struct(part.alias("part"), cut(part).cast("int").alias("start"), (cut(part + 1) - cut(part)).cast("int").alias("size")),
    )


def _known_by(start: Column) -> Column:
    """A short number for a part's text and place. Different parts may share one, as the
    titles are compared afterwards."""
    return F.hash("length", "cut.part", F.substr("key", start + 1, F.col("cut.size"))).alias("known_by")


def film_parts(films: DataFrame) -> DataFrame:
    """``year, key, known_by``: each part of each film's title."""
    length = F.length("key")
    cut = films.select("year", "key", length.alias("length"), most_edits(length).alias("most"))
    cut = cut.select("*", F.explode(title_parts(F.col("length"), F.col("most"))).alias("cut"))
    return cut.select("year", "key", _known_by(F.col("cut.start")))


def sought_parts(wanted: DataFrame) -> DataFrame:
    """``year, key, known_by``: the parts of fitting films that can stand in each wanted title.

    Take the first part up to which there are fewer edits than parts. It is whole, has as
    many edits before it as parts, and the rest after it. So no more parts than edits come
    before it, and it can have moved no further than its number from the start, and than
    the edits left from the end.
    """
    length = F.length("key")
    shortest, longest = F.ceil(length * 4 / 5).cast("int"), F.floor(length * 5 / 4).cast("int")
    lengths = wanted.select("year", "key", F.explode(F.sequence(shortest, longest)).alias("length"))
    lengths = lengths.withColumns({"edits": _fifth(F.greatest(length, F.col("length"))), "most": most_edits(F.col("length"))})
    cut = lengths.select("*", F.explode(title_parts(F.col("length"), F.col("most"))).alias("cut")).where("cut.part <= edits")
    start, before, after = F.col("cut.start"), F.col("cut.part"), F.col("edits") - F.col("cut.part")
    longer = length - F.col("length")
    first = F.greatest(start - before, start + longer - after, F.lit(0))
    last = F.least(start + before, start + longer + after, length - F.col("cut.size"))
    placed = cut.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("start"))
    return placed.select("year", "key", _known_by(F.col("start")))


def close_titles(wanted: DataFrame, films: DataFrame) -> DataFrame:
    """``year, key, film_key, distance`` for titles of equal ``year`` that differ by at most a
    fifth of the longer one. Both tables have distinct rows of ``year`` and ``key``, the plain title."""
    pairs = sought_parts(wanted).join(film_parts(films).withColumnRenamed("key", "film_key"), ["year", "known_by"])
    most = _fifth(F.greatest(F.length("key"), F.length("film_key")))
    # With a limit the comparison ends early, and gives -1 for titles that differ more.
    distance = F.call_function("levenshtein", F.col("key"), F.col("film_key"), most)
    return pairs.select("year", "key", "film_key", distance.alias("distance")).where("distance >= 0").distinct()


def matched_listings(listings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``path, offset, movie_id, title, year, matches, distance`` for every listing.

    ``matches`` are the ids of the fitting films of ``catalogue`` with the least edit
    distance; where none fits the list is empty and the distance null. Titles are
    compared once, however many listings and films share them.
    """
    checkpoint_root(listings.sparkSession)
    # A missing year equals another one.
    keyed = lambda rows: rows.withColumns({"shown": F.col("year"), "year": F.coalesce("year", F.lit(-1)), "key": plain_title(F.col("title"))})
    typed, films = keyed(typed_listings(listings)).checkpoint(), keyed(catalogue).select("movie_id", "year", "key").checkpoint()
    wanted, known = typed.select("year", "key").distinct(), films.select("year", "key").distinct()
    equal = wanted.join(known, ["year", "key"]).select("year", "key", F.col("key").alias("film_key"), F.lit(0).alias("distance"))
    fitting = equal.unionByName(close_titles(wanted.join(known, ["year", "key"], "left_anti"), known))
    nearest = fitting.groupBy("year", "key").agg(F.min("distance").alias("distance"))
    best = fitting.join(nearest, ["year", "key", "distance"]).join(films.withColumnRenamed("key", "film_key"), ["year", "film_key"])
    found = best.groupBy("year", "key", "distance").agg(F.sort_array(F.collect_list("movie_id")).alias("matches"))
    return typed.join(found, ["year", "key"], "left").select(
        "path", "offset", "movie_id", "title", F.col("shown").alias("year"),
        F.coalesce("matches", fx.empty_string_array()).alias("matches"), "distance",
    )


def listing_matches(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue films that each cinema listing fits best."""
    catalogue = movies.newest_movies(read_landing(spark, root, "raw_movies"))
    return matched_listings(read_landing(spark, root, "raw_listings"), catalogue)
