"""Turning lines into positional records and typed fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions import fields as fx

ON_ERROR_CHOICES = ("drop", "fail")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that references it, so a ``split`` used by four predicates
    runs four times per row. Producing the values through a one-element
    ``inline`` generator keeps them as real columns: later predicates read
    them instead of recomputing them. The generator stays inside code
    generation and emits exactly one row per input row.
    """
    structs = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(structs)))


def split_records(df: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields`` (its size, INT)."""
    return compute_once(df, fields=fx.split_fields(line, sep)).withColumn(
        "n_fields", F.when(F.col("fields").isNotNull(), F.size("fields")).cast("int")
    )


def filter_field_count(df: DataFrame, exactly: int | None = None, at_least: int | None = None) -> DataFrame:
    """Keep records with exactly, or at least, the given number of fields."""
    cond = F.col("line").isNotNull() if "line" in df.columns else F.lit(True)
    if exactly is not None:
        cond = cond & (F.col("n_fields") == exactly)
    if at_least is not None:
        cond = cond & (F.col("n_fields") >= at_least)
    return df.where(cond)


def project_fields(df: DataFrame, **positions: int) -> DataFrame:
    """Add one named column per 0-based field position, e.g. ``title=0``."""
    return df.withColumns({name: fx.field("fields", index) for name, index in positions.items()})


def _invalid_values(df: DataFrame, bad: Column, on_error: str, job: str) -> DataFrame:
    """Rows whose value is invalid: ``'drop'`` removes them, ``'fail'`` raises,
    ``'null'`` keeps them with a NULL result. NULL input is never invalid."""
    if on_error == "null":
        return df
    bad = F.coalesce(bad, F.lit(False))
    if on_error == "drop":
        return df.where(~bad)
    return guard_aborts(df, bad, on_error, job)


def with_year_prefix(df: DataFrame, col: str, out: str = "year", on_error: str = "drop") -> DataFrame:
    """Add the first four characters of ``col``; a value shorter than four
    characters is handled by ``on_error`` (``'drop'``, ``'fail'`` or ``'null'``)."""
    bad = F.col(col).isNotNull() & (F.char_length(col) < 4)
    return _invalid_values(df.withColumn(out, fx.year_prefix(col)), bad, on_error, "with_year_prefix")


def with_parsed_int(df: DataFrame, col: str, out: str, on_error: str = "drop") -> DataFrame:
    """Add ``col`` parsed as a strict signed 32-bit integer; an invalid value
    is handled by ``on_error`` (``'drop'``, ``'fail'`` or ``'null'``)."""
    parsed = compute_once(df, **{out: fx.strict_int(col)})
    bad = F.col(col).isNotNull() & F.col(out).isNull()
    return _invalid_values(parsed, bad, on_error, "with_parsed_int")


def with_joined_fields(df: DataFrame, sep: str = ",", out: str = "record") -> DataFrame:
    """Add ``record``: the fields joined again with ``sep``."""
    return df.withColumn(out, fx.joined_fields("fields", sep))


def with_tag_set(df: DataFrame, col: str, out: str = "tags", drop_empty: bool = False) -> DataFrame:
    """Add the de-duplicated trimmed tags of ``col`` (first-seen order)."""
    tags = F.array_distinct(fx.tag_list(col))
    if drop_empty:
        tags = F.filter(tags, lambda t: t != "")
    return compute_once(df, **{out: tags})


def guard_aborts(df: DataFrame, aborts: Column, on_error: str, job: str) -> DataFrame:
    """Handle rows on which a report cannot produce a value.

    ``on_error='drop'`` leaves them to the report's own filters, which skip
    them; ``'fail'`` raises on the first one, naming the job and the line.
    The check is a filter, so column pruning cannot remove it.
    """
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, not {on_error!r}")
    if on_error == "drop":
        return df
    if "line" in df.columns:
        message = F.concat(F.lit(f"{job}: cannot process line: "), F.coalesce(F.col("line"), F.lit("NULL")))
    else:
        message = F.lit(f"{job}: cannot process line")
    return df.where(F.when(aborts, F.raise_error(message)).otherwise(F.lit(True)))
