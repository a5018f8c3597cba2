"""Cinema listings against a comparison of every listing with every film."""

import random
import re
from datetime import datetime

import pytest

from feedline.plans import listings, movies
from feedline.sources.landing import read_landing

SPACE = "".join(map(chr, range(33))) + "\u00a0"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(title):
    return re.sub(f"[{re.escape(SPACE)}]+", " ", title.strip(SPACE).lower())


def check(spark, typed_lines, film_lines):
    catalogue = movies.newest_movies(film_lines)
    films = {}
    for film in catalogue.collect():
        films.setdefault(film["year"], {}).setdefault(plain(film["title"]), []).append(film["movie_id"])
    found = listings.matched_listings(typed_lines, catalogue).collect()
    known = {}
    for row in found:
        key = plain(row["title"])
        if (row["year"], key) not in known:
            near = [(distance(key, other), other) for other in films.get(row["year"], {}) if 5 * abs(len(key) - len(other)) <= max(len(key), len(other))]
            near = [(d, other) for d, other in near if 5 * d <= max(len(key), len(other))]
            least = min((d for d, _ in near), default=None)
            known[row["year"], key] = (sorted(i for d, other in near if d == least for i in films[row["year"]][other]), least)
        assert (row["matches"], row["distance"]) == known[row["year"], key], row
    return found


def test_sample_listings(spark, data_dir):
    found = check(spark, *(read_landing(spark, f"{data_dir}/odd", name) for name in ("raw_listings", "raw_movies")))
    assert sum(bool(row["distance"]) for row in found) > 3


@pytest.mark.parametrize("seed", range(2))
def test_edited_titles(spark, seed):
    # Made-up titles of few letters, so that many are close to each other.
    pick = random.Random(seed)
    word = lambda n: "".join(pick.choice("ab c") for _ in range(n))
    titles = [word(pick.randrange(0, 24)) for _ in range(150)]
    year = lambda: pick.choice(["1990", "1991", ""])

    def edited(title):
        letters = list(title)
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(letters) + 1)
            letters[at : at + pick.randrange(2)] = pick.choice(["", "a", "b", "c "])
        return "".join(letters)

    def landed(lines):
        rows = [("landing/x", i, line, datetime(2020, 1, 1)) for i, line in enumerate(lines)]
        return spark.createDataFrame(rows, "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ")

    films = landed([f"{title},{i},War,{year()}" for i, title in enumerate(titles)])
    typed = landed([f"{edited(pick.choice(titles))}, {i} ,War,{year()}" for i in range(200)] + ["no id,x", None])
    assert len(check(spark, typed, films)) == 200


def test_titles_are_sought_by_few_parts(spark):
    # Each of these rows is shuffled, so their number decides how much disk a large catalogue needs.
    title = spark.createDataFrame([(1990, "abcdefghijklmnopqrst")], "year INT, key STRING")
    assert listings.sought_parts(title).count() < 150
    # One part more than the edits to the longest title that fits, which has 25 letters.
    assert listings.film_parts(title).count() == 6


def test_titles_that_fit_by_a_hair(spark):
    # Every length up to 45 with as many edits as just fit, and with one more.
    pick = random.Random(9)
    letters = lambda n: [pick.choice("abcdef") for _ in range(n)]
    wanted, films = set(), set()
    for length in range(46):
        for _ in range(12):
            film = letters(length)
            title, edits = film[:], max(length // 5, 5 * length // 4 // 5) + pick.randrange(2)
            kind = pick.choice(["change", "add", "drop", "mixed"])
            for _ in range(edits):
                at = pick.randrange(len(title) + 1)
                how = pick.choice(["change", "add", "drop"]) if kind == "mixed" else kind
                title[at : at + (how != "add")] = letters(how != "drop")
            wanted.add("".join(title))
            films.add("".join(film))
    rows = lambda titles: spark.createDataFrame([(1990, title) for title in sorted(titles)], "year INT, key STRING")
    found = {(r["key"], r["film_key"]): r["distance"] for r in listings.close_titles(rows(wanted), rows(films)).collect()}
    near = ((a, b) for a in wanted for b in films if 5 * abs(len(a) - len(b)) <= max(len(a), len(b)))
    assert found == {(a, b): d for a, b in near if 5 * (d := distance(a, b)) <= max(len(a), len(b))}
    assert len(found) > 200
