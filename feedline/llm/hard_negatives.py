"""Hard negatives for contrastive training: rows of another label that score close to,
but clearly below, an anchor's positives.

Scores are inner products of whole numbers, so that every comparison is exact. The
search is BOND's vertical scan. A shard of vectors is stored by dimension, and each
anchor reads the dimensions in the order of its own largest components. After every
few of them the smallest and largest amount that the remaining dimensions can still
add, which follows from their minima and maxima, bounds the score of each candidate.
Candidates that cannot be among the best, or cannot fall into any window of wanted
scores, leave the bitmap, and those that are left at the end have exact scores.

Vectors are dealt over shards and anchors over blocks of a fixed size. A first scan
finds the positives of each anchor and a second one the negatives in the windows
that follow from them; the best of all shards are merged after each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import keep

SHARD_ROWS, BLOCK_ANCHORS = 16_384, 4096
#: Dimensions that are read before candidates are looked through again.
STEP = 8


def whole_numbers(vector: Column, scale: int) -> Column:
    """The components times ``scale``, rounded down; null where one is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class Columns:
    """A shard of vectors, stored by dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.most = vectors.min(axis=0), vectors.max(axis=0)

    def scan(self, point: np.ndarray, rows: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that stay possible, and their scores.

        ``possible`` gets the lowest and highest score of each candidate and says which stay.
        """
        order = np.argsort(-np.abs(point), kind="stable")
        ends = np.sort(np.stack((point * self.least, point * self.most)), axis=0)[:, order]
        # What the dimensions from each place in the order on can still add.
        rest = np.zeros((2, len(order) + 1), np.int64)
        rest[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        scores = np.zeros(len(rows), np.int64)
        every = len(rows) == self.columns.shape[1]
        for done, dimension in enumerate(order, 1):
            column = self.columns[dimension]
            scores += point[dimension] * (column if every else column[rows])
            if done % STEP == 0 or done == len(order):
                stay = possible(scores + rest[0, done], scores + rest[1, done])
                if not stay.all():
                    rows, scores, every = rows[stay], scores[stay], False
                if not len(rows):
                    break
        return rows, scores


def at_least_kth(k: int) -> Callable:
    """Keeps candidates that can be among the ``k`` best."""

    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if len(low) <= k:
            return np.ones(len(low), bool)
        return high >= np.partition(low, len(low) - k)[len(low) - k]

    return possible


def within_windows(windows: list[tuple[int, int]], k: int) -> Callable:
    """Keeps candidates that can be among the ``k`` best of a window of scores."""

    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in windows:
            inside = low[(low >= least) & (high <= most)]
            if len(inside) > k:
                least = max(least, np.partition(inside, len(inside) - k)[len(inside) - k])
            stay |= (high >= least) & (low <= most)
        return stay

    return possible


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _positives(k: int) -> Callable:
    def find(columns: Columns, ids, labels, anchor: dict, point: np.ndarray) -> Iterator[tuple]:
        same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        rows, scores = columns.scan(point, same, at_least_kth(k))
        for i in _best(ids[rows], scores, k):
            yield anchor["id"], 0, ids[rows[i]], scores[i]

    return find


def _negatives(k: int, share: tuple[int, int]) -> Callable:
    def find(columns: Columns, ids, labels, anchor: dict, point: np.ndarray) -> Iterator[tuple]:
        # 100 * score lies between both shares of the positive's score.
        windows = {at: (-(-share[0] * s // 100), share[1] * s // 100) for at, s in enumerate(anchor["scores"])}
        wanted = [window for window in windows.values() if window[0] <= window[1]]
        if not wanted:
            return
        rows, scores = columns.scan(point, np.flatnonzero(labels != anchor["label"]), within_windows(wanted, k))
        for at, (least, most) in windows.items():
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_best(ids[rows[inside]], scores[inside], k)]:
                yield anchor["id"], at, ids[rows[i]], scores[i]

    return find


def _search(vectors: DataFrame, anchors: DataFrame, find: Callable, k: int) -> DataFrame:
    """``anchor_id, at, id, score, rank``: the ``k`` best that ``find`` yields over all shards
    for each anchor and window ``at``."""
    shards, blocks = 1 + vectors.count() // SHARD_ROWS, 1 + anchors.count() // BLOCK_ANCHORS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    stored = vectors.select("*", dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = anchors.select("*", dealt(blocks).alias("block"), every(shards).alias("shard"))

    def scan(shard: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if shard.num_rows and block.num_rows:
            columns, ids, labels = Columns(_matrix(shard["vector"])), shard["id"].to_numpy(), shard["label"].to_numpy()
            points = _matrix(block["vector"])
            for anchor, point in zip(block.drop_columns(["vector"]).to_pylist(), points):
                found += find(columns, ids, labels, anchor, point)
        parts = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(part, pa.int64()) for part in parts], ["anchor_id", "at", "id", "score"])

    local = (
        stored.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInArrow(scan, "anchor_id bigint, at bigint, id bigint, score bigint")
    )
    order = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``id`` (a whole number), ``label`` and ``vector``; ``anchors`` is a
    condition on them. An anchor's positives are the best ``positives`` others of its
    label. For each of them the ``negatives`` best rows of other labels are returned
    whose score lies between both percentages ``share`` of the positive's; equal scores go
    by the smaller id. Components count ``scale``-fold and rounded down.

    Rows with a null id, label or vector, with a null or non-finite component or with
    another length than most take no part. Of rows that share an id, the one with the
    least label and vector does. An anchor without a positive, or a positive without a
    fitting negative, has no rows. Other columns are ignored.
    """
    whole = vectors.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), whole_numbers(F.col("vector"), scale).alias("vector"))
    usable = whole.where("id is not null and label is not null and vector is not null")
    single = keep(usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    usual = single.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = single.where(F.size("vector") == (usual["length"] if usual else 0))
    asked = keep(rows.where(anchors))

    best = keep(_search(rows, asked, _positives(positives), positives))
    listed = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    windows = asked.join(listed.select("id", F.col("found.score").alias("scores")), "id")
    found = _search(rows, keep(windows), _negatives(negatives, share), negatives)
    positive = best.select("anchor_id", (F.col("rank") - 1).cast("bigint").alias("at"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "at"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
