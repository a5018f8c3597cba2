"""Line-first cleaning of documents.

Pages mix prose with menus, notices and debris, which stand on lines of their
own. Each line is judged by itself: by its punctuation (prose ends in a full stop
or the like and has few symbols), as navigation (parts held apart by bars or
arrows, or a few words without punctuation) and as boilerplate (phrases that sites
put on every page, lines in capitals, repeats of an earlier line). Lines that fail are removed. A
document that loses too much of its text in this way is rejected as a whole.

Counts over the whole document (words, symbols, repeated lines and passages) are
returned beside it. Everything is a Spark SQL expression on one row: nothing is
shuffled, and no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions.tokens import ASCII_WHITESPACE, WHITESPACE_RUN
from feedline.llm.tables import table
from feedline.operators.records import compute_once

SYMBOLS = "#*$%&|<>"
#: A line of prose ends in one of these, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?:;…。！？]["'”’»)\]]*[ \t\r]*$"""
#: Parts of menus and paths: "Home | News | About", "Shop > Shoes".
SEPARATOR = r"[|>»›•·/](?=[ \t])"
#: Eight words or more; shorter lines need punctuation to count as prose.
EIGHT_WORDS = r"^[ \t-\r]*(?:[^ \t-\r]+[ \t-\r]+){7}[^ \t-\r]"
#: Phrases that sites put on every page, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "terms and conditions", "privacy policy",
    "cookie policy", "accept cookies", "uses cookies", "enable javascript", "lorem ipsum", "sign up for",
    "subscribe to our", "click here", "read more", "share this", "follow us", "skip to content", "powered by",
)
#: Largest share of symbols among the characters of a line.
SYMBOL_SHARE = 0.05
#: Largest share of its text that an accepted document loses.
MAX_LOST = 0.3
#: Words in a passage that counts as repeated.
PASSAGE_WORDS = 3


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(ASCII_WHITESPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE_RUN, -1))


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(ASCII_WHITESPACE)) != ""


def n_symbols(text: Column) -> Column:
    """How many characters of a text are symbols."""
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def has_boilerplate(lower: Column) -> Column:
    """Whether a text in lower case holds a phrase of boilerplate."""
    return reduce(Column.__or__, (lower.contains(phrase) for phrase in BOILERPLATE))


def line_fault(line: Column, may_have_boilerplate: Column | None = None) -> Column:
    """The first rule that a line fails: ``navigation``, ``boilerplate`` or
    ``punctuation``; null for a line of prose. The phrases of boilerplate are looked
    for only where ``may_have_boilerplate`` is not false."""
    n_separators = F.when(line.rlike(SEPARATOR), F.regexp_count(line, F.lit(SEPARATOR))).otherwise(0)
    few_words = ~line.rlike(EIGHT_WORDS)
    unfinished = ~F.substring(line, -8, 8).rlike(SENTENCE_END)
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}") & ~few_words
    phrase = has_boilerplate(F.lower(line))
    return (
        F.when((n_separators >= 2) & (10 * n_separators >= F.size(words_of(line))), "navigation")
        .when(few_words & unfinished, "navigation")
        .when(shouted | (phrase if may_have_boilerplate is None else may_have_boilerplate & phrase), "boilerplate")
        .when(n_symbols(line) > SYMBOL_SHARE * F.length(line), "punctuation")
    )


def repeated_words(passages: str) -> Column:
    """How many words lie in passages that occur more than once.

    ``passages`` names an array of structs of a passage's hash and place, sorted, so
    that equal passages stand side by side.
    """
    same = lambda one, at: F.coalesce(F.get(passages, at)["hash"] == one["hash"], F.lit(False))
    again = F.filter(passages, lambda one, at: same(one, at + 1) | ((at > 0) & same(one, F.greatest(at - 1, F.lit(0)))))
    places = F.sort_array(F.transform(again, lambda one: one["place"]))
    start = F.struct(F.lit(-PASSAGE_WORDS).alias("last"), F.lit(0).alias("covered"))
    step = lambda seen, place: F.struct(
        place.alias("last"), (seen["covered"] + F.least(place - seen["last"], F.lit(PASSAGE_WORDS))).alias("covered")
    )
    return F.aggregate(places, start, step, lambda seen: seen["covered"])


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a word
    that equal an earlier one, ``n_repeat_words`` the words in passages of three
    words that occur again. All are 0 for a null text. Columns with these names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(text_col, F.lit(""))
    split = compute_once(docs.drop(*new), _words=words_of(text), _lines=F.filter(F.split(text, "\n", -1), has_word))
    long = lambda count: count.cast("bigint")
    counted = compute_once(
        split,
        n_words=long(F.size("_words")),
        word_chars=long(F.length(F.array_join("_words", ""))),
        n_symbols=long(n_symbols(text)),
        n_dup_lines=long(F.size("_lines") - F.size(F.array_distinct("_lines"))),
        _word_hashes=F.transform("_words", lambda word: F.xxhash64(word)),
    ).drop("_words", "_lines")
    passage = lambda word, at: F.xxhash64(word, *(F.get("_word_hashes", at + n) for n in range(1, PASSAGE_WORDS)))
    n_passages = F.greatest(F.size("_word_hashes") - (PASSAGE_WORDS - 1), F.lit(0))
    hashes = F.slice(F.transform("_word_hashes", passage), F.lit(1), n_passages)
    hashed = compute_once(counted, _hashes=hashes).drop("_word_hashes")
    placed = F.transform("_hashes", lambda hash, at: F.struct(hash.alias("hash"), at.alias("place")))
    some_repeat = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = compute_once(hashed, _passages=F.when(some_repeat, F.sort_array(placed))).drop("_hashes")
    repeated = F.coalesce(repeated_words("_passages"), F.lit(0))
    return ordered.withColumn("n_repeat_words", long(repeated)).drop("_passages")


def clean_documents(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """``docs`` with ``clean_text``, ``lost`` and ``accepted``.

    ``clean_text`` has the lines that pass all rules, each once, without blank ones.
    ``lost`` is the share of the characters on filled lines that were removed, and
    up to ``max_lost`` the document is accepted. A null or blank text loses nothing.
    Rows are judged one by one, repeated ones included. Columns with the names of
    the new ones are replaced, others stay as they are.
    """
    new = ["clean_text", "lost", "accepted"]
    text = F.coalesce(text_col, F.lit(""))
    lower = compute_once(docs.drop(*new), _lower=F.lower(text))
    lines = compute_once(
        lower, _lines=F.filter(F.split(text, "\n", -1), has_word), _phrases=has_boilerplate(F.col("_lower"))
    ).drop("_lower")
    fit = F.filter("_lines", lambda line: line_fault(line, F.col("_phrases")).isNull())
    kept = compute_once(lines, _kept=F.array_distinct(fit))
    length = lambda lines: F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))
    lost = F.coalesce(F.try_divide(length("_lines") - length("_kept"), length("_lines")), F.lit(0.0))
    cleaned = compute_once(kept, clean_text=F.array_join("_kept", "\n"), lost=lost).drop("_lines", "_phrases", "_kept")
    return cleaned.withColumn("accepted", F.col("lost") <= max_lost)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts for all documents.

    ``base_failed`` documents have fewer than 50 words or repeat more than half of
    them; the others are ``kept`` if line-first cleaning accepts them.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = count_words(clean_documents(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), "lost",
    )
