"""Column expressions shared by every job."""

from feedline.functions.fields import (
    CONTROL_AND_SPACE,
    empty_string_array,
    field,
    joined_fields,
    split_fields,
    strict_int,
    tag_list,
    year_prefix,
)
from feedline.functions.tokens import ASCII_WHITESPACE, split_tokens

__all__ = [
    "ASCII_WHITESPACE",
    "CONTROL_AND_SPACE",
    "empty_string_array",
    "field",
    "joined_fields",
    "split_fields",
    "split_tokens",
    "strict_int",
    "tag_list",
    "year_prefix",
]
