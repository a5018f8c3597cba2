"""Finding things in the prose corpus: a token index, keywords per file and passages
that several files share.

All read the newest delivery of each file, each line once, and leave empty
tokens out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions.tokens import split_tokens
from feedline.operators.aggregates import with_sorted_position
from feedline.operators.deliveries import newest_delivery
from feedline.plans.text import tokens
from feedline.session import checkpoint_root, scratch_path, sorted_aggregates
from feedline.sources.landing import read_landing

#: Folders that an index is dealt over; a lookup reads one of them.
INDEX_BUCKETS = 64
#: Words that are searched for shared passages at once.
BLOCK_WORDS = 4096


def _bucket(token):
    return F.pmod(F.xxhash64(token), F.lit(INDEX_BUCKETS)).cast("int")


def file_tokens(lines: DataFrame) -> DataFrame:
    """``token, path, offset`` of every non-empty token in the newest deliveries."""
    return tokens(newest_delivery(lines), keep=("path", "offset")).where(F.col("token") != "")


def index_rows(lines: DataFrame) -> DataFrame:
    """``bucket, token, path, n, offsets``, dealt and sorted as an index is stored.

    Occurrences are dealt by the index's own order before they are grouped. With
    ``sorted_aggregates`` one sort then serves both the grouping and the files.
    """
    dealt = file_tokens(lines).withColumn("bucket", _bucket(F.col("token"))).repartitionByRange("bucket", "token", "path")
    index = dealt.groupBy("bucket", "token", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("offset")).alias("offsets")
    )
    return index.sortWithinPartitions("bucket", "token")


def write_index(lines: DataFrame, folder: str) -> None:
    """Write ``token, path, n, offsets`` so that one token's rows lie together."""
    with sorted_aggregates(lines.sparkSession):
        index_rows(lines).write.partitionBy("bucket").parquet(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a written index."""
    schema = "token STRING, path STRING, n BIGINT, offsets ARRAY<BIGINT>, bucket INT"
    return spark.read.schema(schema).parquet(folder)


def look_up(spark: SparkSession, folder: str, token: str) -> DataFrame:
    """``token, path, n, offsets`` of one token, from its bucket alone."""
    bucket = spark.range(1).select(_bucket(F.lit(token))).first()[0]
    return read_index(spark, folder).where((F.col("bucket") == bucket) & (F.col("token") == token)).drop("bucket")


def keywords_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """``path, rank, token, n, score``: the ``k`` tokens most typical of each file.

    The score is the token's count in the file times the logarithm of all
    files over those that hold the token.
    """
    checkpoint_root(lines.sparkSession)
    counts = file_tokens(lines).groupBy("path", "token").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    n_files = counts.select("path").distinct().count()
    holders = counts.groupBy("token").agg(F.count(F.lit(1)).alias("files"))
    scored = counts.join(holders, "token").withColumn("score", F.col("n") * F.log(F.lit(float(n_files)) / F.col("files")))
    order = Window.partitionBy("path").orderBy(F.round("score", 9).desc(), "token")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("path", "rank", "token", "n", "score")


def shared_passages(lines: DataFrame, min_words: int = 20) -> DataFrame:
    """``path, first_offset, last_offset, n_words, first_path``: every longest run of words
    in a file of which each ``min_words`` in a row also stand in another file.

    ``first_path`` is the first file in byte order that holds the run's beginning, and the
    offsets are those of the lines on which the run begins and ends. Line breaks and
    spacing make no difference.

    Words are numbered through the whole corpus and cut into overlapping blocks, so a
    huge file is spread over many tasks. A passage is reduced to the first and last file
    that hold it before files are compared, and no pairs of files are formed.
    """
    checkpoint_root(lines.sparkSession)
    each = newest_delivery(lines).where(F.col("line").isNotNull()).select("path", "offset", F.posexplode(split_tokens("line")).alias("at", "word"))
    placed = with_sorted_position(each.where(F.col("word") != ""), ["path", "offset", "at"])
    # The first words of a block also end the one before it.
    block, before = F.floor(F.col("pos") / BLOCK_WORDS), F.floor((F.col("pos") - min_words + 1) / BLOCK_WORDS)
    dealt = placed.select("path", "offset", "pos", "word", F.explode(F.array_distinct(F.array(block, before))).alias("block"))
    blocks = dealt.groupBy("path", "block").agg(F.sort_array(F.collect_list(F.struct("pos", "offset", "word"))).alias("words"))
    last = F.size("words") - min_words
    run = lambda at: F.struct(
        F.get("words", at)["pos"].alias("start"),
        F.get("words", at)["offset"].alias("first_offset"),
        F.get("words", at + min_words - 1)["offset"].alias("last_offset"),
        F.xxhash64(F.slice("texts", at + 1, min_words)).alias("hash"),
    )
    long_enough = blocks.where(last >= 0).select("path", "words", F.col("words.word").alias("texts"), last.alias("last"))
    grams = long_enough.select("path", F.inline(F.transform(F.sequence(F.lit(0), F.col("last")), run))).distinct().checkpoint()
    files = grams.groupBy("hash").agg(F.min("path").alias("first_path"), F.max("path").alias("last_path"))
    shared = grams.join(files.where("first_path != last_path"), "hash")
    # Within a run both the place in the corpus and the place among shared passages grow by one.
    numbered = with_sorted_position(shared, ["start"]).withColumn("run", F.col("start") - F.col("pos"))
    return numbered.groupBy("path", "run").agg(
        F.min_by("first_offset", "start").alias("first_offset"),
        F.max_by("last_offset", "start").alias("last_offset"),
        (F.count(F.lit(1)) + min_words - 1).alias("n_words"),
        F.min_by("first_path", "start").alias("first_path"),
    ).drop("run")


def copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of twenty words and more that stand in several prose files."""
    return shared_passages(read_landing(spark, root, "raw_text"))


def inverted_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """``token, path, n, offsets``: write the corpus index as a table and read it."""
    folder = folder or scratch_path(spark, "inverted-index")
    write_index(read_landing(spark, root, "raw_text"), folder)
    return read_index(spark, folder).drop("bucket")


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """``path, rank, token, n, score``: ten keywords of each prose file."""
    return keywords_per_file(read_landing(spark, root, "raw_text"))
