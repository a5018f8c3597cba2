"""Near-duplicate documents by the distance of their SimHash fingerprints.

A fingerprint has eight bytes. Two fingerprints that differ in at most ``d``
bits agree in at least ``8 - d`` bytes at their positions, so an inverted
index from positional bytes to fingerprints finds every such pair: count the
positional bytes a pair shares, keep pairs with ``8 - d`` or more, and check
the bits of those.

A list for one single byte would hold a 256th of all documents. The index
therefore combines bytes: the eight positions fall into ``d + 2`` groups, of
which at least two agree whole in any pair sought, and each list is keyed by
two groups. Equal fingerprints are one entry of the index.

Heavily edited copies of one text can still crowd a list. For ``d = 2``,
fingerprints of crowded lists are linked through the points between them:
two fingerprints are within two bits exactly if both are within one bit of
some third value. Every fingerprint names its 65 such values, and those that
name the same value form one group of at most 65, without listing pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.tables import keep, table
from feedline.operators.graph import component_roots

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Hash seed of a shingle.
SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for long texts.
SHINGLE_BLOCK = 1 << 16
#: Entries up to which the pairs of an index list are compared one by one.
CROWDED = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Words are separated by ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words is 0.
    """
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(ends) - size] + 1)).tolist()
    stops = ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), SHINGLE_BLOCK):
        block = zip(starts[at : at + SHINGLE_BLOCK], stops[at : at + SHINGLE_BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in block], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.pandas_udf("bigint")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(F.col(text).cast("binary"))


def _byte_groups(n: int) -> list[int]:
    """Bit masks of the eight byte positions dealt into ``n`` groups."""
    groups = [0] * n
    for position in range(8):
        groups[position * n // 8] |= 0xFF << (8 * position)
    return groups


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def _index(prints: DataFrame, max_distance: int) -> DataFrame:
    """``slot, bytes, print``: each fingerprint under every two byte groups,
    with ``n``, the length of that list, if it has more than one entry."""
    masks = [a | b for a, b in combinations(_byte_groups(max_distance + 2), 2)]
    slots = [F.struct(F.lit(i).alias("slot"), F.col("print").bitwiseAND(_signed(m)).alias("bytes")) for i, m in enumerate(masks)]
    entries = prints.select("print", F.explode(F.array(*slots)).alias("at")).select("print", "at.*")
    lengths = entries.groupBy("slot", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(lengths, ["slot", "bytes"])


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    same = [(difference.bitwiseAND(_signed(0xFF << (8 * i))) == 0).cast("int") for i in range(8)]
    return reduce(Column.__add__, same)


def _pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.select("slot", "bytes", F.col("print").alias("a"))
    right = entries.select("slot", "bytes", F.col("print").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    return (
        left.join(right, ["slot", "bytes"])
        .where("a < b")
        .where(_shared_bytes(difference) >= 8 - max_distance)
        .where(F.bit_count(difference) <= max_distance)
        .select("a", "b")
    )


def _through_midpoints(prints: DataFrame) -> DataFrame:
    """Links that join exactly the fingerprints within two bits of each other."""
    flips = [F.col("print").bitwiseXOR(_signed(1 << i)) for i in range(64)]
    near = prints.select("print", F.explode(F.array(F.col("print"), *flips)).alias("point"))
    lowest = F.min("print").over(Window.partitionBy("point"))
    return near.select(F.col("print").alias("a"), lowest.alias("b")).where("a != b")


def fingerprint_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: links whose components are those of all pairs of distinct
    values in ``print`` that differ in at most ``max_distance`` bits (0 to 6)."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must lie between 0 and 6")
    entries = _index(prints, max_distance)
    if max_distance != 2:
        return _pairs(entries, max_distance)
    entries = keep(entries)
    crowded = entries.where(F.col("n") > CROWDED).select("print").distinct()
    return _pairs(entries.where(F.col("n") <= CROWDED), 2).unionByName(_through_midpoints(crowded))


def _with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``distinct``, whose ``print`` values are unique, with the ``root`` of each one's component."""
    roots = component_roots(fingerprint_links(distinct.select("print"), max_distance))
    joined = distinct.join(roots, F.col("print") == F.col("node"), "left")
    return joined.select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over documents
    whose fingerprints differ in at most ``max_distance`` bits. Null and empty
    texts have fingerprint 0 and are linked like any other. Repeated rows come
    back as often as they went in; a row without an id gets the component of
    its copies, or null. Other columns are ignored.
    """
    prints = keep(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("print")))
    distinct = keep(prints.groupBy("print").agg(F.min("id").alias("first")))
    rooted = _with_roots(distinct, max_distance)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("print", "component_id"), "print").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest id.

    Rows are judged by their texts: different texts under one id are different
    documents. A row without an id stays only where no row of its group has one.
    """
    # Rows with the same key have the same text, so any of them can stand for the others.
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    name = "near_duplicate_key"
    prints = keep(docs.select(key.alias(name), fingerprint_column(text_col, shingle_words).alias("print")))
    distinct = keep(prints.groupBy("print").agg(F.min(name).alias("first")))
    firsts = _with_roots(distinct, max_distance).groupBy("root").agg(F.min("first").alias(name))
    rows = prints.groupBy(name).agg(F.count("*").alias("rows"))
    counted = keep(rows.join(firsts.select(name, F.lit(True).alias("first")), name, "left"))
    copies = counted.where("first is null").select(name)
    repeated = counted.where("first and rows > 1").select(name)
    kept = docs.withColumn(name, key).join(copies, name, "left_anti")
    once = kept.join(repeated, name, "left_anti")
    again = kept.join(repeated, name, "left_semi").dropDuplicates([name])
    return once.unionByName(again).select(docs.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, two bits."""
    return near_duplicates(table(spark, folder, "documents"))
