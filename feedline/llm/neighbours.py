"""Nearest vectors by inner product, from a hash-prefix forest.

Each tree hashes a vector to a long bit string, one bit for each of its random
hyperplanes, and keeps the strings as a sorted array, in which the vectors that
share a prefix lie side by side. A query descends every tree to its longest
matching prefix. Then all trees ascend together, one bit at a time, which widens
the runs, until these hold enough candidates. The candidates are ranked by
their exact inner products.

Vectors of unequal length are first completed to one length by an extra
component, so that the smallest angle belongs to the largest inner product.

The vectors are dealt over shards of a fixed size with a forest each, which all
queries search; the best of all shards are merged. Queries come in blocks that fit a
worker's memory, so a forest is built again only for each further block. A crowd of
equal vectors is spread over the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.llm.tables import keep, table

#: Vectors in a shard, and vector components that the queries of a block have together.
SHARD_ROWS, BLOCK_COMPONENTS = 8192, 1 << 22
TREES, BITS = 64, 32
#: The runs of all trees hold this many candidates, repeats included, times a power of
#: the shard's rows. The nearest share longer prefixes in larger shards, so with this
#: power the recall is the same in all of them: 0.95 for vectors without any structure,
#: of which about half are ranked in a shard of 8,192. Clustered ones get by with fewer.
CANDIDATES, GROWTH = 5.0, 0.8
#: Queries that descend the trees at once.
DESCENT = 512


class PrefixForest:
    """Sorted hash strings of the rows of a matrix, for several trees."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7):
        self.vectors, self.bits = vectors, bits
        norms = np.einsum("ij,ij->i", vectors, vectors)
        extra = np.sqrt(np.maximum(norms.max(initial=0.0) - norms, 0.0))
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1] + 1, bits))
        hashes = self.hash(np.column_stack((vectors, extra)))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hash(self, completed: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.bits, dtype=np.int64)[::-1]
        return np.stack([(completed @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query the rows that share its prefixes, at least ``wanted``
        over all trees if there are as many."""
        for start in range(0, len(queries), DESCENT):
            yield from self._descend(queries[start : start + DESCENT], wanted)

    def _descend(self, queries: np.ndarray, wanted: int):
        hashes = self.hash(np.column_stack((queries, np.zeros(len(queries)))))
        runs = np.empty((self.bits + 1, 2, *hashes.shape), np.int64)
        sizes = np.zeros((self.bits + 1, *hashes.shape), np.int64)
        for shared in range(self.bits + 1):
            low = hashes >> (self.bits - shared) << (self.bits - shared)
            high = low + (1 << (self.bits - shared))
            for tree, ordered in enumerate(self.sorted):
                runs[shared, 0, tree] = np.searchsorted(ordered, low[tree])
                runs[shared, 1, tree] = np.searchsorted(ordered, high[tree])
            sizes[shared] = runs[shared, 1] - runs[shared, 0]
            # Runs only shrink further down. Below the first bit at which none hold enough, none are used.
            if shared and (sizes[shared].sum(axis=0) < wanted).all():
                break
        enough = sizes[: shared + 1].sum(axis=1) >= wanted
        depth = np.maximum(enough.sum(axis=0) - 1, 0)
        deeper, query = np.minimum(depth + 1, self.bits), np.arange(len(queries))
        # From the deeper runs, one tree after another goes up by a bit until all together hold enough.
        least = sizes[deeper, :, query]
        more = sizes[depth, :, query] - least
        held = least.sum(axis=1, keepdims=True) + more.cumsum(axis=1) - more
        ends = np.where((held < wanted)[:, None], runs[depth, :, :, query], runs[deeper, :, :, query])
        for lows, highs in ends.tolist():
            chosen = np.zeros(len(self.vectors), bool)
            for order, low, high in zip(self.order, lows, highs):
                chosen[order[low:high]] = True
            yield np.flatnonzero(chosen)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, candidates: float = CANDIDATES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found nearest to each query.

    Both tables have ``id`` and ``vector``. A vector with the query's own id is
    no neighbour of it. Null and zero vectors, those with null or non-finite
    components, those of another length than most and rows without an id take no
    part; of rows that share an id, one does. Equal scores go by the smaller id.
    Other columns are ignored.
    """
    parts = [t.select("id", F.col("vector").cast("array<double>")).where("id is not null").where(usable(F.col("vector"))) for t in (vectors, queries)]
    lengths = parts[0].groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    length, n_rows = (usual["length"], usual["count"]) if usual else (0, 0)
    rows, asked = (keep(t.where(F.size("vector") == length)) for t in parts)
    shards, blocks = 1 + n_rows // SHARD_ROWS, 1 + asked.count() * length // BLOCK_COMPONENTS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    index = rows.select("*", dealt(shards).alias("shard"), every(blocks).alias("block"))
    search = asked.select("*", F.pmod(F.hash("id"), F.lit(blocks)).alias("block"), every(shards).alias("shard"))
    id_type = rows.schema["id"].dataType.simpleString()

    def find(stored: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if stored.num_rows and wanted.num_rows:
            stored = stored.sort_by("id")
            ids, first = np.unique(stored["id"].to_numpy(), return_index=True)
            matrix, points = _matrix(stored["vector"])[first], _matrix(wanted["vector"])
            forest = PrefixForest(matrix)
            # With k rows for each tree, at least one tree holds k different ones, or all there are.
            least = max(int(candidates * len(ids) ** GROWTH), TREES * min(len(ids), k + 1))
            for own, point, rows in zip(wanted["id"].to_numpy(), points, forest.candidates(points, least)):
                rows = rows[ids[rows] != own]
                scores = np.einsum("ij,j->i", matrix[rows], point)
                if len(rows) > k:
                    best = scores >= np.partition(scores, len(rows) - k)[len(rows) - k]
                    rows, scores = rows[best], scores[best]
                top = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(top), own), ids[rows[top]], scores[top]))
        columns = [np.concatenate(parts) for parts in zip(*found)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    local = (
        index.groupBy("shard", "block")
        .cogroup(search.groupBy("shard", "block"))
        .applyInArrow(find, f"query_id {id_type}, vec_id {id_type}, score double")
        .distinct()
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth vector id."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 20 = 0"))
