"""Reports over the voter feed: ``voter_id,name,gender,age`` lines.

Raw counts use every 4-field line as written. The current roll keeps, per
voter id, the newest well-formed record: a non-NULL 4-field line with an
all-digit id, last by arrival time (NULL first), then path, then offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators.aggregates import count_by_key, labelled_count, with_sorted_position
from feedline.operators.deliveries import delivery_order, newest_record_per_key
from feedline.operators.filters import filter_equals
from feedline.operators.records import filter_field_count, project_fields, split_records
from feedline.sources.landing import read_landing

FEMALE_LABEL = "No. of female voters are"
ROLL_COLUMNS = ["voter_id", "name", "gender", "age", "arrived_at"]


def four_field_records(lines: DataFrame) -> DataFrame:
    """Non-NULL 4-field voter lines with ``voter_id, name, gender, age`` as written."""
    recs = split_records(lines)
    return project_fields(filter_field_count(recs, exactly=4), voter_id=0, name=1, gender=2, age=3)


def count_gender(lines: DataFrame, gender: str = "F", label: str = FEMALE_LABEL) -> DataFrame:
    """``label, n``: 4-field records whose gender field equals ``gender``."""
    return labelled_count(filter_equals(four_field_records(lines), "gender", gender), label)


def gender_counts(lines: DataFrame) -> DataFrame:
    """``gender, n``: 4-field records per exact gender value."""
    return count_by_key(four_field_records(lines), "gender")


def well_formed_voters(lines: DataFrame) -> DataFrame:
    """4-field voter records whose id is one or more ASCII digits."""
    return four_field_records(lines).where(F.col("voter_id").rlike(r"\A[0-9]+\z"))


def current_roll(lines: DataFrame) -> DataFrame:
    """``voter_id, name, gender, age, arrived_at`` of each voter's newest record."""
    return newest_record_per_key(well_formed_voters(lines), "voter_id", ROLL_COLUMNS[1:])


def record_history(lines: DataFrame) -> DataFrame:
    """Every change to each voter's record, with its validity interval.

    ``voter_id, name, gender, age, valid_from, valid_to, is_current``: the
    well-formed records of a voter in roll order (arrival with NULL first,
    then path, then offset), keeping a record only when its name, gender or
    age differs from the one before. ``valid_from`` is its arrival,
    ``valid_to`` the arrival of the next change (NULL for the current one).

    Neighbours are found without a per-voter window, which would put a
    voter with very many records into one task: rows get global positions
    from a range-partitioned sort and are joined to the row at position
    ``pos - 1`` (or ``pos + 1``), a join on a unique key.
    """
    values = ["name", "gender", "age"]
    rows = well_formed_voters(lines).select("voter_id", *values, "arrived_at", "path", "offset").distinct()
    order = [F.col("voter_id"), *delivery_order()]
    placed = with_sorted_position(rows, order)
    before = placed.select(
        (F.col("pos") + 1).alias("pos"), F.col("voter_id").alias("_voter"), *[F.col(v).alias(f"_{v}") for v in values]
    )
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"_{v}"))
    changes = placed.join(before, "pos", "left").where(
        F.col("_voter").isNull() | (F.col("_voter") != F.col("voter_id")) | ~same
    )
    versions = with_sorted_position(changes.select("voter_id", *values, "arrived_at", "path", "offset"), order)
    after = versions.select(
        (F.col("pos") - 1).alias("pos"), F.col("voter_id").alias("_next_voter"), F.col("arrived_at").alias("_next_arrival")
    )
    linked = versions.join(after, "pos", "left")
    has_next = F.coalesce(F.col("_next_voter") == F.col("voter_id"), F.lit(False))
    return linked.select(
        "voter_id",
        *values,
        F.col("arrived_at").alias("valid_from"),
        F.when(has_next, F.col("_next_arrival")).alias("valid_to"),
        (~has_next).alias("is_current"),
    )


def roll_female_count(roll: DataFrame, gender: str = "F") -> DataFrame:
    """``n_voters, n_female`` over a current roll."""
    return roll.agg(
        F.count(F.lit(1)).alias("n_voters"),
        F.count(F.when(F.col("gender") == gender, 1)).alias("n_female"),
    )


def roll_by_gender_decade(roll: DataFrame) -> DataFrame:
    """``gender, decade, n`` over a current roll; NULL decade for a non-digit age."""
    decade = F.when(
        F.col("age").rlike(r"\A[0-9]+\z"),
        (F.floor(F.col("age").try_cast("decimal(38,0)") / 10) * 10).try_cast("int"),
    )
    return roll.groupBy("gender", decade.alias("decade")).agg(F.count(F.lit(1)).alias("n"))


# Jobs over the landing table -------------------------------------------------


def _voters(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = read_landing(spark, root, "raw_voters")
    return df.select(*cols) if cols else df


def female_voter_count(spark: SparkSession, root: str) -> DataFrame:
    """``label, n``: 4-field voter records whose gender field is exactly ``F``."""
    return count_gender(_voters(spark, root, "line"))


def voter_gender_counts(spark: SparkSession, root: str) -> DataFrame:
    """``gender, n``: 4-field voter records per exact gender value."""
    return gender_counts(_voters(spark, root, "line"))


def voter_roll(spark: SparkSession, root: str) -> DataFrame:
    """The current roll computed from the whole landing table."""
    return current_roll(_voters(spark, root))


def voter_roll_history(spark: SparkSession, root: str) -> DataFrame:
    """``voter_id, name, gender, age, valid_from, valid_to, is_current`` per change."""
    return record_history(_voters(spark, root))


def current_female_voter_count(spark: SparkSession, root: str) -> DataFrame:
    """``n_voters, n_female`` on the current roll rather than in raw records."""
    return roll_female_count(current_roll(_voters(spark, root)))


def current_voters_by_gender_age(spark: SparkSession, root: str) -> DataFrame:
    """``gender, decade, n`` on the current roll."""
    return roll_by_gender_decade(current_roll(_voters(spark, root)))
