"""The eleven line reports on small hand-traced inputs."""

import pytest

from feedline.plans import movies, reviews, temperatures, text, voters
from tests.conftest import landing_rows

# Made-up lines for the tests, including deliberately malformed ones.
TEXT_BASIC = ["Train To Town at Midnight", "Train To Town at Sunrise", "Train To Town at AM"]
TEXT_EDGE = [" lead word", "", "   ", "word\tWord word,  ", "AverageCount", None]
TEMPERATURES = [
    "1990-01-05,S1,-3", "1990-07-01,S2,+25", "19910203,S1,007", "1991-03-01,S1,4,",
    "1991-04-01,S1,-40,x", "1992-01-01,S1,",
    "date,station,temp", "1993-01-01,S1, 5", "1993-01-02,S1,2.5", "93,S1,1", None,
]
VOTERS = ["1,v1,F,30", "2,v2,M,41", "3,v3,f,22", "4,v4, F,35", "5,v5,F,", "6,v6,F,28,x", "7,v7,F,50,", None]
REVIEWS = ["ID,USER_ID,REVIEW", "1,u1,good", "2,u1,fine", '3,u2,"loud, clear"', "4,u3,", "5,,ok", None]
MOVIES = [
    "Gold Coast,1,Comedy|Drama,1995", "Gold Coast,1,Comedy|Drama,1995",
    "Gold Coast,2,Documentary,1995", "Golden Hour,3,Romantic | Drama,2001",
    "Marigold,4,Drama|Romance,1995", "Late Bus,5,Romantic Comedy|Drama,1999,,",
    "Blank,6,,1995", "Old Reel,7,Documentary, 1995", '"Mine, The",8,Comedy,1995',
    "No Year,9,Documentary", "Cut Gold,10,", None,
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_token_count(spark):
    got = rows(text.count_tokens(landing_rows(spark, TEXT_BASIC)))
    assert got == [("AM", 1), ("Midnight", 1), ("Sunrise", 1), ("To", 3), ("Town", 3), ("Train", 3), ("at", 3)]
    got = rows(text.count_tokens(landing_rows(spark, TEXT_EDGE)))
    assert got == [("", 2), ("AverageCount", 1), ("Word", 1), ("lead", 1), ("word", 2), ("word,", 1)]


def test_token_count_with_average(spark):
    got = rows(text.count_tokens_with_average(landing_rows(spark, TEXT_BASIC)))
    assert ("AverageCount", 2, True) in got and len(got) == 8
    got = rows(text.count_tokens_with_average(landing_rows(spark, TEXT_EDGE)))
    assert ("AverageCount", 1, False) in got and ("AverageCount", 1, True) in got
    assert rows(text.count_tokens_with_average(landing_rows(spark, []))) == []


def test_long_token_count(spark):
    assert rows(text.count_long_tokens(landing_rows(spark, TEXT_BASIC))) == [("Total count for token", 8)]
    assert rows(text.count_long_tokens(landing_rows(spark, TEXT_EDGE))) == [("Total count for token", 6)]
    assert rows(text.count_long_tokens(landing_rows(spark, ["a bc"]))) == []


def test_min_temperature_by_year(spark):
    got = rows(temperatures.yearly_minimum(landing_rows(spark, TEMPERATURES)))
    assert got == [("1990", -3), ("1991", 4)]


@pytest.mark.parametrize("bad", ["date,station,temp", "1993-01-01,S1, 5", "1993-01-02,S1,2.5", "93,S1,1"])
def test_min_temperature_fails_on_request(spark, bad):
    df = landing_rows(spark, ["1990-01-05,S1,-3", bad])
    with pytest.raises(Exception, match="cannot process line"):
        temperatures.yearly_minimum(df, on_error="fail").collect()


def test_female_voter_count(spark):
    assert rows(voters.count_gender(landing_rows(spark, VOTERS))) == [("No. of female voters are", 2)]
    assert rows(voters.count_gender(landing_rows(spark, ["1,a,M,3"]))) == []


def test_reviews_per_user(spark):
    got = rows(reviews.count_per_user(landing_rows(spark, REVIEWS)))
    assert got == [("", 1), ("USER_ID", 1), ("u1", 2)]


def test_comedy_movies(spark):
    got = rows(movies.movies_in_genre(landing_rows(spark, MOVIES)))
    assert got == [
        ("Gold Coast", "Gold Coast,1,Comedy|Drama,1995"),
        ("Gold Coast", "Gold Coast,1,Comedy|Drama,1995"),
        ("Late Bus", "Late Bus,5,Romantic Comedy|Drama,1999"),
    ]


def test_documentary_count(spark):
    assert rows(movies.genre_year_count(landing_rows(spark, MOVIES))) == [("Documentary movies count in 1995", 1)]


def test_missing_genre_count(spark):
    assert rows(movies.missing_genres(landing_rows(spark, MOVIES))) == [("Missing genres count", 1)]


def test_gold_titles(spark):
    assert rows(movies.titles_containing(landing_rows(spark, MOVIES))) == [("Cut Gold",), ("Gold Coast",), ("Golden Hour",)]


def test_drama_romantic_count(spark):
    got = rows(movies.all_tags_count(landing_rows(spark, MOVIES)))
    assert got == [("Count of movies belonging to both Drama and Romantic genres", 1)]


@pytest.mark.parametrize(
    "report, bad",
    [
        (movies.movies_in_genre, "Cut Gold,10,"),
        (movies.all_tags_count, "Cut Gold,10,"),
        (movies.genre_year_count, "No Year,9,Documentary"),
    ],
)
def test_movie_reports_fail_on_request(spark, report, bad):
    df = landing_rows(spark, ["Gold Coast,1,Comedy|Drama,1995", bad])
    assert report(df).count() >= 0
    with pytest.raises(Exception, match="cannot process line"):
        report(df, on_error="fail").collect()


def test_empty_input_gives_no_rows(spark):
    empty = landing_rows(spark, [])
    for report in (
        text.count_tokens, text.count_tokens_with_average, text.count_long_tokens,
        temperatures.yearly_minimum, voters.count_gender, reviews.count_per_user,
        movies.movies_in_genre, movies.genre_year_count, movies.missing_genres,
        movies.titles_containing, movies.all_tags_count,
    ):
        assert report(empty).count() == 0


def test_prose_reports_from_token_counts_match_direct_ones(spark):
    for lines in (TEXT_BASIC, TEXT_EDGE, ["a bc"], []):
        df = landing_rows(spark, lines)
        counts = text.count_tokens(df)
        assert rows(text.with_average_row(counts)) == rows(text.count_tokens_with_average(df))
        assert rows(text.long_token_total(counts)) == rows(text.count_long_tokens(df))
