"""Each building-block operator on small built inputs."""

from pyspark.sql import functions as F

from feedline.operators import aggregates as agg
from feedline.operators import filters as flt
from feedline.operators import records as rec
from feedline.operators.tokens import explode_tokens
from feedline.sources.text_files import read_lines
from tests.conftest import landing_rows


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_read_lines_accepts_every_line_ending(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\ntwo\rthree\n\nfour")
    assert rows(read_lines(spark, str(tmp_path))) == sorted([("one",), ("two",), ("three",), ("",), ("four",)])


def test_record_operators(spark):
    lines = landing_rows(spark, ["a,b,", ",,", "", "1990-01-05,S1,+7", "x,y,z,w", None])
    recs = rec.split_records(lines)
    assert rows(recs, "line", "n_fields") == sorted(
        [("a,b,", 2), (",,", 0), ("", 1), ("1990-01-05,S1,+7", 3), ("x,y,z,w", 4), (None, None)], key=repr
    )
    three = rec.filter_field_count(recs, exactly=3)
    assert rows(three, "line") == [("1990-01-05,S1,+7",)]
    assert len(rows(rec.filter_field_count(recs, at_least=2), "line")) == 3
    named = rec.project_fields(three, date=0, station=1, temp=2, missing=7)
    assert rows(named, "date", "station", "temp", "missing") == [("1990-01-05", "S1", "+7", None)]
    typed = rec.with_parsed_int(rec.with_year_prefix(named, "date"), "temp", "t")
    assert rows(typed, "year", "t") == [("1990", 7)]
    joined = rec.with_joined_fields(rec.filter_field_count(recs, at_least=1))
    assert rows(joined, "line", "record") == sorted(
        [("a,b,", "a,b"), ("", ""), ("1990-01-05,S1,+7", "1990-01-05,S1,+7"), ("x,y,z,w", "x,y,z,w")], key=repr
    )


def test_tag_set_and_filters(spark):
    df = spark.createDataFrame([("Drama | Romantic|Drama",), ("Romantic Comedy",), ("",), (None,)], "genres STRING")
    tagged = rec.with_tag_set(df, "genres")
    assert rows(tagged, "tags") == sorted([(["Drama", "Romantic"],), (["Romantic Comedy"],), ([""],), (None,)], key=repr)
    assert rows(rec.with_tag_set(df, "genres", drop_empty=True).where(F.size("tags") == 0), "genres") == [("",)]
    assert rows(flt.filter_all_tags(tagged, "tags", ["Romantic", "Drama"]), "genres") == [("Drama | Romantic|Drama",)]
    assert rows(flt.filter_contains(df, "genres", "Comedy"), "genres") == [("Romantic Comedy",)]
    assert rows(flt.filter_empty(df, "genres"), "genres") == [("",)]
    assert rows(flt.filter_equals(df, "genres", "Romantic Comedy"), "genres") == [("Romantic Comedy",)]
    assert rows(flt.filter_min_length(df, "genres", 15), "genres") == sorted(
        [("Drama | Romantic|Drama",), ("Romantic Comedy",)]
    )


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("👍🏽ab",), ("abc",)], "t STRING")
    assert rows(flt.filter_min_length(df, "t", 4), "t") == [("👍🏽ab",)]


def test_explode_tokens(spark):
    df = landing_rows(spark, [" a b", "", "  ", None])
    assert rows(explode_tokens(df), "token") == sorted([("",), ("a",), ("b",), ("",)])
    assert rows(explode_tokens(df, keep_empty=False), "token") == [("a",), ("b",)]


def test_aggregate_operators(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", -2), (None, 5)], "k STRING, v INT")
    assert rows(agg.count_by_key(df, "k")) == sorted([("a", 2), ("b", 1), (None, 1)], key=repr)
    assert rows(agg.min_by_key(df, "k", "v")) == sorted([("a", -2), ("b", 1), (None, 5)], key=repr)
    assert agg.min_by_key(df, "k", "v").columns == ["k", "min_v"]
    assert rows(agg.labelled_count(df, "rows")) == [("rows", 4)]
    assert rows(agg.labelled_count(df.where("v > 100"), "rows")) == []
    counts = agg.count_by_key(df, "k")
    assert rows(agg.mean_count_per_key(counts)) == [(4, 3, 1)]
    assert rows(agg.mean_count_per_key(counts.where("n > 9"))) == []
    assert rows(agg.distinct_keys(df, "k")) == sorted([("a",), ("b",), (None,)], key=repr)
    assert [r.k for r in agg.sort_by_key(df.where("k IS NOT NULL"), "k", "v").collect()] == ["a", "a", "b"]
    summary = spark.createDataFrame([("AverageCount", 1)], "k STRING, n BIGINT")
    both = agg.append_summary(counts, summary)
    assert rows(both.where("is_summary")) == [("AverageCount", 1, True)]
    assert both.where("NOT is_summary").count() == 3


def test_value_operators_on_error_modes(spark):
    import pytest

    df = spark.createDataFrame([("2020-01-01", "+5"), ("93", "x"), (None, None)], "d STRING, t STRING")
    assert rows(rec.with_year_prefix(df, "d"), "d", "year") == sorted([("2020-01-01", "2020"), (None, None)], key=repr)
    assert len(rec.with_year_prefix(df, "d", on_error="null").collect()) == 3
    with pytest.raises(Exception, match="cannot process line"):
        rec.with_year_prefix(df, "d", on_error="fail").collect()
    assert rows(rec.with_parsed_int(df, "t", "v"), "t", "v") == sorted([("+5", 5), (None, None)], key=repr)
    assert rows(rec.with_parsed_int(df, "t", "v", on_error="null"), "t", "v") == sorted(
        [("+5", 5), ("x", None), (None, None)], key=repr
    )
    with pytest.raises(Exception, match="cannot process line"):
        rec.with_parsed_int(df.withColumn("line", F.col("t")), "t", "v", on_error="fail").collect()
