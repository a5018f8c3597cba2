"""Whitespace tokenizing of prose lines.

A line loses its trailing ASCII whitespace and is then split at every run of
it. An empty line, or one that starts with whitespace, yields a leading empty
token; a whitespace-only line yields none. Only ASCII whitespace separates
tokens: no-break and zero-width spaces stay inside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedline.functions._cols import as_col
from feedline.functions.fields import empty_string_array

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def split_tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``; NULL text gives NULL."""
    text = as_col(text)
    trimmed = F.rtrim(text, F.lit(ASCII_WHITESPACE))
    return F.when((text != "") & (trimmed == ""), empty_string_array()).otherwise(
        F.split(trimmed, WHITESPACE_RUN, -1)
    )


def is_blank(text: Column | str) -> Column:
    """True for the empty string and for ASCII-whitespace-only text."""
    return F.rtrim(as_col(text), F.lit(ASCII_WHITESPACE)) == ""
