"""Randomised checks of the splitting rules and partition independence."""

import random
import re

import pytest
from pyspark.sql import functions as F

from feedline.functions import split_fields, split_tokens, tag_list
from feedline.plans import movies, reviews, temperatures, text, voters

WHITESPACE = " \t\n\x0b\f\r"


def split_rule(s, sep):
    """Split at every separator, then drop trailing empty pieces; '' is one field."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def token_rule(s):
    if s == "":
        return [""]
    parts = re.split("[ \t\n\x0b\f\r]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_strings(alphabet, n, max_len, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


@pytest.mark.parametrize("sep", [",", "|", ".", "::", "a"])
def test_split_fields_follow_the_rule(spark, sep):
    alphabet = ["a", "b", " ", "\t", "é", ",", "|", ".", ":", "\\", "$"]
    values = random_strings(alphabet, 600, 12, seed=len(sep) + ord(sep[0]))
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(split_fields("v", sep)).collect()]
    assert got == [split_rule(v, sep) for v in values]


def test_tokens_follow_the_rule(spark):
    alphabet = ["a", "B", ",", "é", " ", "​"] + list(WHITESPACE)
    values = random_strings(alphabet, 800, 10, seed=7)
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(split_tokens("v")).collect()]
    assert got == [token_rule(v) for v in values]


def test_tags_strip_control_characters_and_spaces(spark):
    alphabet = ["D", "r", "|", " ", "\t", "\x00", "\x1f", "\x7f", " "]
    values = random_strings(alphabet, 400, 10, seed=3)
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r[0] for r in df.select(tag_list("v")).collect()]
    control = "".join(chr(c) for c in range(0x21))
    assert got == [[p.strip(control) for p in v.split("|")] for v in values]


REPORTS = [
    ("raw_text", text.count_tokens), ("raw_text", text.count_tokens_with_average), ("raw_text", text.count_long_tokens),
    ("raw_temperatures", temperatures.yearly_minimum), ("raw_voters", voters.count_gender),
    ("raw_reviews", reviews.count_per_user), ("raw_movies", movies.movies_in_genre),
    ("raw_movies", movies.genre_year_count), ("raw_movies", movies.missing_genres),
    ("raw_movies", movies.titles_containing), ("raw_movies", movies.all_tags_count),
]


@pytest.mark.parametrize("table, report", REPORTS)
def test_reports_do_not_depend_on_partitioning(spark, data_dir, table, report):
    lines = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    one = report(lines.coalesce(1)).collect()
    many = report(lines.repartition(7, F.col("offset"))).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
