"""Readers and writers."""

from feedline.sources.landing import LANDING_TABLES, landing_path, read_landing
from feedline.sources.text_files import read_lines, read_text_files
from feedline.sources.key_value import key_value_lines, read_written_lines, write_key_value

__all__ = [
    "LANDING_TABLES",
    "key_value_lines",
    "landing_path",
    "read_landing",
    "read_lines",
    "read_text_files",
    "read_written_lines",
    "write_key_value",
]
