"""Audits and searches on small made-up deliveries with answers worked out by hand."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedline.plans import audits, movies, reports, search
from feedline.session import sorted_aggregates

SCHEMA = "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"
T1, T2 = datetime(2020, 1, 1), datetime(2020, 2, 1)


def landed(spark, *rows):
    """Rows of ``(path, line)`` or ``(path, line, arrival)`` with rising offsets."""
    full = [(row[0], i, row[1], row[2] if len(row) > 2 else T1) for i, row in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_missing_days(spark):
    paths = ["landing/f/2020/02/27/a", "landing/f/2020/03/01/b", "landing/f/2020/03/01/c", "landing/f/2020/02/31/x", "odd"]
    found = audits.missing_days(landed(spark, *[(p, None) for p in paths]).withColumn("table_name", F.lit("t")))
    assert [tuple(r) for r in found.collect()] == [("t", date(2020, 2, 28), date(2020, 2, 29), 2)]


def test_frost_runs_end_at_days_without_frost_or_readings(spark):
    lines = ["2019-12-31,S,-1", "2020-01-01,S,-5,", "2020-01-01,S,7", "2020-01-02,S,0", "2020-01-04,S,-2", "2020-01-04,,-9", "2020-02-30,S,-9", "x", None]
    rows = [("a", line) for line in lines] + [("b", "2020-01-03,S,-3", T1), ("b", "2020-01-09,S,-4", T2)]
    found = sorted(tuple(r) for r in audits.frost_runs(landed(spark, *rows)).select("station", "first_day", "last_day", "n_days", "min_temperature").collect())
    assert found == [
        ("S", date(2019, 12, 31), date(2020, 1, 1), 2, -5),
        ("S", date(2020, 1, 4), date(2020, 1, 4), 1, -2),
        ("S", date(2020, 1, 9), date(2020, 1, 9), 1, -4),
    ]


def test_voters_sharing_names(spark):
    lines = ["1, Ann  LEE,F,40", "2,ann lee,F,40", "3,Ann Lee ,M,NA", "4,Bo Ek,M,40", "5,,F,1", "6, ,F,1", "4,Bo Ek,M,40", "id,name,gender,age"]
    found = audits.voters_sharing_names(landed(spark, *[("a", line) for line in lines])).orderBy("voter_id").collect()
    assert [(r["voter_id"], r["match_name"], r["n_same_name"], r["n_same_age"]) for r in found] == [
        ("1", "ann lee", 3, 2), ("2", "ann lee", 3, 2), ("3", "ann lee", 3, 0),
    ]


def test_records_typed_alike(spark):
    lines = ["Up,1,War,1990", "UP, 1,War,1990,", "up ,1,war,1990", "up ,1,war,1990", "Up!,1,War,1990", "Ab,2", "Ab,2,", "Ab,2, ,", None]
    found = sorted(map(tuple, audits.records_typed_alike(landed(spark, *[("a", line) for line in lines])).collect()))
    assert found == [
        ("ab,2", "Ab,2", 2), ("ab,2", "Ab,2, ", 1),
        ("up,1,war,1990", "UP, 1,War,1990", 1), ("up,1,war,1990", "Up,1,War,1990", 1), ("up,1,war,1990", "up ,1,war,1990", 2),
    ]


def test_newest_movies_keep_titles_whole(spark):
    rows = [
        ("a", '"Bay, The",7,War | Art|War,1990'), ("a", "12,8,,"), ("a", "title,movieId,genres,year"),
        ("a", "Old,9,Art,1950", T1), ("a", "New,9", T2), ("a", "Lost,9,Art,1951", None), ("a", None),
    ]
    found = sorted((tuple(r) for r in movies.newest_movies(landed(spark, *rows)).collect()))
    assert found == [("7", '"Bay, The"', ["Art", "War"], 1990), ("8", "12", [], None), ("9", "New", [], None)]


def test_index_and_keywords_use_the_newest_delivery(spark, tmp_path):
    rows = landed(spark, ("a", "old words", T1), ("a", "x y x", T2), ("a", " y", T2), ("b", "y z", None), ("c", None), ("c", " "))
    folder = str(tmp_path / "index")
    search.write_index(rows, folder)
    everything = sorted(map(tuple, search.read_index(spark, folder).drop("bucket").collect()))
    assert everything == [("x", "a", 2, [1]), ("y", "a", 2, [1, 2]), ("y", "b", 1, [3]), ("z", "b", 1, [3])]
    assert [tuple(r) for r in search.look_up(spark, folder, "x").collect()] == [("x", "a", 2, [1])]
    found = search.keywords_per_file(rows, k=1).orderBy("path").collect()
    assert [(r["path"], r["rank"], r["token"], r["n"], round(r["score"], 6)) for r in found] == [
        ("a", 1, "x", 2, 1.386294), ("b", 1, "z", 1, 0.693147),
    ]


def test_index_is_grouped_and_stored_by_one_sort(spark):
    # Every further sort or shuffle of single words is one more that can spill.
    rows = landed(spark, ("a", "x y x"), ("a", None), ("b", "x"))
    with sorted_aggregates(spark):
        index = search.index_rows(rows.unionByName(rows))
        plan = index._jdf.queryExecution().executedPlan().toString()
        found = sorted(map(tuple, index.drop("bucket").collect()))
    assert "ObjectHashAggregate" not in plan
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert len(re.findall(r"\bExchange (?:hash|range)partitioning", plan)) == 2
    assert found == [("x", "a", 2, [0]), ("x", "b", 1, [2]), ("y", "a", 1, [0])]


def test_sorted_aggregates_end_with_their_block(spark):
    key = "spark.sql.execution.useObjectHashAggregateExec"
    before = spark.conf.get(key)
    with pytest.raises(ValueError), sorted_aggregates(spark):
        assert spark.conf.get(key) == "false"
        raise ValueError
    assert spark.conf.get(key) == before


def test_average_is_the_last_line(spark, tmp_path):
    landed(spark, ("a", "zeta AverageCount zeta"), ("a", "beta ")).write.parquet(str(tmp_path / "raw_text.parquet"))
    found = reports.write_token_count_with_average(spark, str(tmp_path), str(tmp_path / "out")).orderBy("pos").collect()
    assert [tuple(r) for r in found] == [(1, "AverageCount\t1"), (2, "beta\t1"), (3, "zeta\t2"), (4, "AverageCount\t1")]
    with pytest.raises(Exception, match="(?i)exist"):
        reports.write_token_count_with_average(spark, str(tmp_path), str(tmp_path / "out"))


@pytest.mark.parametrize("block", [7, 4096])
def test_shared_passages_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_WORDS", block)
    pick = random.Random(6)
    # Made-up files of few words, so that many passages occur in several of them.
    files = {name: [pick.choice("abc") for _ in range(pick.randrange(120))] for name in "pqrst"}
    files["t"] += files["p"][10:60]
    rows, lines = [], {}
    for name, words in files.items():
        while words:
            n = pick.randrange(1, 9)
            lines.setdefault(name, []).extend([len(rows)] * len(words[:n]))
            rows.append((name, " " * pick.randrange(2) + "  ".join(words[:n])))
            words = words[n:]
    files = {name: " ".join(line for path, line in rows if path == name).split() for name in files}
    grams = lambda name: [tuple(files[name][i : i + 5]) for i in range(len(files[name]) - 4)]
    expected = set()
    for name in files:
        holders = [sorted(other for other in files if gram in grams(other)) for gram in grams(name)]
        start = None
        for i, found in enumerate([*holders, []]):
            if len(found) > 1 and start is None:
                start = i
            elif len(found) < 2 and start is not None:
                expected.add((name, lines[name][start], lines[name][i + 3], i - start + 4, holders[start][0]))
                start = None
    found = search.shared_passages(landed(spark, *rows, ("p", "old", None), ("u", None)), 5).collect()
    assert len(found) == len(expected) > 5 and set(map(tuple, found)) == expected
