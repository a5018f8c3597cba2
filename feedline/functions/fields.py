"""Delimited-record expressions.

Lines are split the way ``String.split`` with a literal separator does:
trailing empty fields vanish, so ``a,b,`` has two fields, ``,,`` has none
and the empty line has one empty field. Quotes are ordinary characters and
nothing is trimmed. Every helper returns a Column, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions._cols import as_col

def empty_string_array() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")

# Characters U+0000 to U+0020: what a Java-style trim() strips from tags.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optional sign then ASCII digits, anchored at both ends of the value.
INT_TEXT = r"\A[+-]?[0-9]+\z"


# Characters with a meaning in Java regular expressions.
REGEX_META = ".$|()[]{}^?*+\\"


def literal_pattern(sep: str) -> str:
    """Java regex that matches ``sep`` literally (``split`` takes a regex).

    A one-character separator is written as itself, or as a backslash and
    itself when it is a regex metacharacter: Java's ``String.split`` splits
    such patterns without compiling a regex for every row.
    """
    if not sep:
        raise ValueError("separator must not be empty")
    if len(sep) == 1:
        if sep in REGEX_META:
            return "\\" + sep
        if sep.isalnum():
            return "\\Q" + sep + "\\E"
        return sep
    if "\\E" in sep:
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Fields of ``line`` with trailing empty fields removed; NULL stays NULL."""
    line = as_col(line)
    pattern = literal_pattern(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(line, F.lit(sep))
        return F.when((line != "") & (trimmed == ""), empty_string_array()).otherwise(
            F.split(trimmed, pattern, -1)
        )
    parts = F.split(line, pattern, -1)
    trailing = F.array_position(F.reverse(F.transform(parts, lambda p: p != "")), True)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trailing == 0, empty_string_array())
        .otherwise(F.slice(parts, F.lit(1), F.size(parts) - trailing + 1))
    )


def field(fields: Column | str, index: int) -> Column:
    """0-based field access; NULL when the record is shorter."""
    return F.get(as_col(fields), index)


def joined_fields(fields: Column | str, sep: str = ",") -> Column:
    """The fields joined again: the line without its trailing separators."""
    return F.array_join(as_col(fields), sep)


def strict_int(text: Column | str) -> Column:
    """A signed 32-bit integer written as optional sign and ASCII digits.

    ``'+25'`` is 25 and ``'007'`` is 7; padding, decimals, other digits and
    values outside the 32-bit range give NULL.
    """
    text = as_col(text)
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def year_prefix(date: Column | str) -> Column:
    """The first four characters of a date field, NULL when it is shorter."""
    date = as_col(date)
    return F.when(F.char_length(date) >= 4, F.substring(date, 1, 4))


def tag_list(genres: Column | str, sep: str = "|") -> Column:
    """``genres`` split at ``sep`` with U+0000..U+0020 stripped from each end.

    Duplicates and empty tags are kept; callers choose what to drop.
    """
    pieces = F.split(as_col(genres), literal_pattern(sep), -1)
    return F.transform(pieces, lambda piece: F.btrim(piece, F.lit(CONTROL_AND_SPACE)))
