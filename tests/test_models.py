"""Model jobs on built inputs whose right answer is known."""

import random

from feedline.plans import models
from tests.conftest import landing_rows


def test_genre_suggestions_learn_title_words(spark):
    rng = random.Random(11)
    # Made-up catalogue for the test: title words are tied to genres.
    cues = {"Comedy": ["laugh", "jest"], "Romantic": ["love", "kiss"], "War": ["battle", "siege"], "Horror": ["ghost", "crypt"]}
    filler = ["the", "of", "night", "river", "stone", "blue"]
    lines = ["title,movieId,genres,year"]
    for i in range(1200):
        genre = rng.choice(sorted(cues))
        title = " ".join([rng.choice(cues[genre]).capitalize(), rng.choice(filler), rng.choice(filler)])
        lines.append(f"{title} {i},{i},{genre}|Drama,{1990 + i % 30}")
    lines += ["No genres,9999,", "Short,1", None]
    out = models.suggest_genres(landing_rows(spark, lines), suggestions=2).collect()
    assert len(out) > 100
    hit_rate = sum(r.hit for r in out) / len(out)
    exact = sum(1 for r in out if set(r.suggested.split("|")) == set(r.tags.split("|"))) / len(out)
    # Every record carries Drama, so suggesting the two most frequent tags
    # matches a record's tag set exactly about a quarter of the time.
    assert hit_rate > 0.98
    assert exact > 0.9


def test_rare_tags_and_unknown_genres_get_suggestions(spark):
    # Made-up catalogue: sixty tags, each tied to one title word.
    lines = [f"Word{i % 60} film,{i},Tag{i % 60},1990" for i in range(1800)]
    lines += ["Word59 unseen,5000,,1990", "Nothing alike,5001,,1990"]
    found = {r["title"]: r for r in models.suggest_genres(landing_rows(spark, lines), suggestions=1).collect()}
    assert all(r["suggested"] == r["tags"] and r["hit"] for r in found.values() if r["tags"])
    assert found["Word59 unseen"]["suggested"] == "Tag59" and found["Word59 unseen"]["hit"] is None
    assert found["Nothing alike"]["suggested"]
    assert models.suggest_genres(landing_rows(spark, ["A,1,,1990", "B,2,,1991"])).count() == 0


def test_tags_of_single_films_are_not_paired_with_every_title(spark, monkeypatch):
    # Made-up catalogue: one word stands in all titles, and each film has a tag of its own.
    lines = landing_rows(spark, [f"The word{i},{i},Comedy|Drama|War|Tag{i},1990" for i in range(600)])
    paired, score = [], models._rarer_tags
    monkeypatch.setattr(models, "_rarer_tags", lambda titles, *rest: paired.append(titles.count()) or score(titles, *rest))
    found = models.suggest_genres(lines, common_tags=3).collect()
    assert len(found) > 80 and all(row["suggested"] == "Comedy|Drama|War" for row in found)
    assert paired == [0]


def test_suggestions_do_not_depend_on_which_tags_count_as_common(spark):
    # Made-up titles of few words, with tags from very common to unique ones.
    rng = random.Random(5)
    words = lambda: " ".join(f"w{int(rng.paretovariate(0.6)) % 90}" for _ in range(rng.randrange(1, 9)))
    tags = lambda: "|".join(f"t{int(rng.paretovariate(0.5)) % 400}" for _ in range(rng.randrange(4)))
    lines = landing_rows(spark, [f"{words()},{i},{tags()},1990" for i in range(1500)] + [",1,,1990", "...,2,,1990"]).cache()
    # Tags of equal scores may change places where sums differ in their last digits.
    suggested = lambda n: {row["title"]: row["suggested"] for row in models.suggest_genres(lines, common_tags=n).collect()}
    every, few, one = suggested(400), suggested(5), suggested(1)
    assert len(every) > 300 and every.keys() == few.keys() == one.keys()
    for found in (few, one):
        assert sum(found[title] != tags for title, tags in every.items()) <= len(every) // 100


def test_station_clusters_separate_distinct_climates(spark):
    lines = ["date,station,temp"]
    # Made-up readings for the test: two mild coastal stations, two continental ones.
    profiles = {
        "STCOAST01": lambda m: 12 + (m in (6, 7, 8)) * 4,
        "STCOAST02": lambda m: 13 + (m in (6, 7, 8)) * 4,
        "STINLAND1": lambda m: -15 + m * 5 if m <= 7 else 20 - (m - 7) * 7,
        "STINLAND2": lambda m: -14 + m * 5 if m <= 7 else 21 - (m - 7) * 7,
    }
    for station, f in profiles.items():
        for month in range(1, 13):
            for day in (3, 17):
                lines.append(f"2021-{month:02d}-{day:02d},{station},{f(month)}")
    lines += ["2021-05-05,STCOAST01,+9999", "20210505,STCOAST01,1", "2021-05-05,STCOAST01,1.5"]
    rows = {r.station: r for r in models.cluster_stations(landing_rows(spark, lines), k=2).collect()}
    assert rows["STCOAST01"].cluster == rows["STCOAST02"].cluster
    assert rows["STINLAND1"].cluster == rows["STINLAND2"].cluster
    assert rows["STCOAST01"].cluster != rows["STINLAND1"].cluster
    assert rows["STCOAST01"].n == 24 and len(rows["STCOAST01"].profile) == 12
