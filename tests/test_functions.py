from pyspark.sql import functions as F

from feedline.functions import split_fields, split_tokens, strict_int, tag_list, year_prefix


def _eval(spark, values, expr, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_split_drops_trailing_empty_fields(spark):
    got = _eval(spark, ["a,b,", ",,", "", "abc", "a,,b", ",a", None, "a,b,,,"], split_fields)
    assert got == [["a", "b"], [], [""], ["abc"], ["a", "", "b"], ["", "a"], None, ["a", "b"]]


def test_split_multi_character_separator_matches_java_split(spark):
    got = _eval(spark, ["a::b::", "a:::", "::::", "", "x"], lambda c: split_fields(c, "::"))
    assert got == [["a", "b"], ["a", ":"], [], [""], ["x"]]


def test_split_separator_is_literal(spark):
    assert _eval(spark, ["a|b|", "a.b"], lambda c: split_fields(c, "|")) == [["a", "b"], ["a.b"]]
    assert _eval(spark, ["a.b"], lambda c: split_fields(c, ".")) == [["a", "b"]]


def test_tokens_follow_whitespace_rules(spark):
    values = [" lead word", "", "   ", "word\tWord word,  ", "a\x0bb\x0cc", "x y", "\t\x0b\x0c", None]
    got = _eval(spark, values, split_tokens)
    assert got == [
        ["", "lead", "word"],
        [""],
        [],
        ["word", "Word", "word,"],
        ["a", "b", "c"],
        ["x y"],
        [],
        None,
    ]


def test_strict_int(spark):
    values = ["-3", "+25", "007", "2147483647", "2147483648", "-2147483648", " 5", "2.5", "", "M", "+", "5\n", "٥"]
    got = _eval(spark, values, strict_int)
    assert got == [-3, 25, 7, 2147483647, None, -2147483648, None, None, None, None, None, None, None]


def test_year_prefix(spark):
    assert _eval(spark, ["2023-01-05", "20230105", "93", "2023"], year_prefix) == ["2023", "2023", None, "2023"]


def test_tag_list_strips_control_characters(spark):
    got = _eval(spark, ["\tDrama | Romantic\x1f", "", "A||B"], tag_list)
    assert got == [["Drama", "Romantic"], [""], ["A", "", "B"]]
