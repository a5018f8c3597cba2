"""Documents that hold passages of a benchmark, edited ones included.

Texts are compared as runs of lower-case letters and digits. Every benchmark
item is cut into overlapping passages of two lengths, and a document is
contaminated where it holds one of them within an edit budget. The long ones
allow edits that crowd in one place; the short ones begin so close to each other
that any excerpt of 60 letters, about 12 words, holds one whole. The q-gram lemma finds the places: a
passage of ``m`` characters with ``e`` edits still shares ``m - q + 1 - q * e``
character q-grams with its copy, and these lie within ``e`` diagonals of each
other. Shared q-grams are counted in overlapping bands of diagonals, regions
that reach the bound are kept, and an alignment within the band decides.

Only the benchmark travels to the executors, in blocks of a fixed size, with
one pass over the documents for each block. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import keep, table

#: Characters of a document that are searched at once, which bounds memory.
SLICE = 1 << 19
#: Shared q-grams that are counted at once, which bounds memory for phrases common to many items.
SHARED_GRAMS = 1 << 23
#: Benchmark characters that one pass over the documents looks for.
BENCHMARK_BLOCK = 1_000_000
#: Length of the short passages and the distance between their starts.
EXCERPT_LENGTH, EXCERPT_STEP = 50, 10
#: Odd multipliers of the rolling and the table hash.
BASE, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@cache
def letters_and_digits() -> np.ndarray:
    """Whether a code point is a letter or digit, for all of them."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def read_codes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of all texts as code points in lower case, and
    where each text begins and ends in them."""
    lower = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    kept = np.flatnonzero(letters_and_digits()[codes])
    return codes[kept], np.searchsorted(kept, np.cumsum([0, *map(len, lower)]))


def rolling_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of each q-gram, by doubling the length that a hash covers."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    power, covered, result, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if q & covered:
            if result is None:
                result = power
            else:
                weight = np.uint64(pow(BASE, covered, 1 << 64))
                n = len(codes) - done - covered + 1
                result = result[:n] * weight + power[done : done + n]
            done += covered
        if 2 * covered > q:
            return result
        weight = np.uint64(pow(BASE, covered, 1 << 64))
        power = power[:-covered] * weight + power[covered:]
        covered *= 2


def banded_distance(passage: np.ndarray, region: np.ndarray) -> int:
    """Fewest edits between ``passage`` and a run of ``region``.

    Row ``i`` of the alignment covers the columns from ``i`` on, as many as the
    region is longer than the passage; the run may begin and end on any of them.
    """
    width = len(region) - len(passage) + 1
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, code in enumerate(passage):
        other = row + (region[i : i + width] != code)
        other[:-1] = np.minimum(other[:-1], row[1:] + 1)
        row = np.minimum.accumulate(other - steps) + steps
    return int(row.min())


def passage_spans(length: int, passage_length: int) -> list[tuple[int, int]]:
    """Where the long and the short passages of an item begin and end."""
    spans = set()
    for size, step in ((passage_length, max(passage_length // 2, 1)), (min(EXCERPT_LENGTH, passage_length), EXCERPT_STEP)):
        last = max(length - size, 0)
        spans.update((start, min(start + size, length)) for start in (*range(0, last, step), last))
    return sorted(spans)


class PassageIndex:
    """The q-grams of a block of benchmark items and where they stand."""

    def __init__(self, items: list[tuple], q: int, passage_length: int, edit_share: float):
        self.q = q
        self.items, self.passages, self.edits, needed, grams = [], [], [], [], []
        for item, text in items:
            codes, _ = read_codes([text])
            for start, stop in passage_spans(len(codes), passage_length):
                passage = codes[start:stop]
                # As many edits as leave at least one q-gram whole.
                edits = min(int(edit_share * len(passage)), (len(passage) - q) // q)
                bound = len(passage) - q + 1 - q * edits
                if len(passage) >= q:
                    self.items.append(item)
                    self.passages.append(passage)
                    self.edits.append(edits)
                    needed.append(bound)
                    grams.append(rolling_hashes(passage, q))
        lengths = [len(g) for g in grams]
        every = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams = every[order]
        self.owner = np.repeat(np.arange(len(grams)), lengths)[order]
        self.place = np.concatenate([*map(np.arange, lengths), np.empty(0, np.int64)]).astype(np.int64)[order]
        self.needed = np.array(needed, np.int64)
        self.shift = np.uint64(64 - max(20, min(28, 4 + len(every).bit_length())))
        self.maybe = np.zeros(1 << (64 - int(self.shift)), bool)
        self.maybe[(self.grams * np.uint64(SPREAD)) >> self.shift] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """``(passage, first diagonal)`` of the bands that reach the bound."""
        hashes = rolling_hashes(codes, self.q)
        at = np.flatnonzero(self.maybe[(hashes * np.uint64(SPREAD)) >> self.shift])
        hashes = hashes[at]
        low, high = (np.searchsorted(self.grams, hashes, side) for side in ("left", "right"))
        each = high - low
        overlap = 2 * max(map(len, self.passages), default=0)
        if each.sum() > SHARED_GRAMS and len(codes) > 4 * overlap:
            half = len(codes) // 2
            yield from self.regions(codes[: half + overlap])
            yield from ((owner, half + diagonal) for owner, diagonal in self.regions(codes[half:]))
            return
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(each)[:-1])) if len(each) else low, each) + np.arange(each.sum())
        passage, diagonal = self.owner[entry], np.repeat(at, each) - self.place[entry]
        band = np.array(self.edits, np.int64)[passage] + 1
        # Bands are two steps wide and begin at every step, so any drift of one step lies whole in one.
        step = np.floor_divide(diagonal, band)
        keys = np.concatenate((step, step - 1)) + len(codes)
        both = np.concatenate((passage, passage)) * (4 * len(codes) + 4) + keys
        found, shared = np.unique(both, return_counts=True)
        owner, step = np.divmod(found, 4 * len(codes) + 4)
        for i in np.flatnonzero(shared >= self.needed[owner]):
            yield int(owner[i]), int(step[i] - len(codes)) * (self.edits[owner[i]] + 1)

    def search(self, texts: Iterable[str | None]) -> list[dict[int, int]]:
        """For each text the passages that it holds, with their fewest edits."""
        codes, edges = read_codes(texts)
        found: list[dict[int, int]] = [{} for _ in edges[1:]]
        for owner, diagonal in self.regions(codes):
            passage, edits = self.passages[owner], self.edits[owner]
            start, stop = diagonal - edits, diagonal + 2 * (edits + 1) + len(passage) + edits
            first = max(np.searchsorted(edges, max(start, 0), "right") - 1, 0)
            for text in range(first, min(np.searchsorted(edges, stop), len(found))):
                low, high = max(start, edges[text]), min(stop, edges[text + 1])
                if high - low < len(passage) - edits or found[text].get(owner) == 0:
                    continue
                region = np.pad(codes[low:high], (low - start, stop - high))
                distance = banded_distance(passage, region)
                if distance <= edits:
                    found[text][owner] = min(distance, found[text].get(owner, distance))
        return found


def search_texts(index: PassageIndex, texts: Iterable[str | None], overlap: int) -> Iterator[dict[int, int]]:
    """The passages of each text with their fewest edits. Short texts are
    searched together, long ones in overlapping parts of ``SLICE`` characters."""
    waiting: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if waiting and size + len(text) > SLICE:  # in the order of the texts
            yield from index.search(waiting)
            waiting, size = [], 0
        if len(text) <= SLICE:
            waiting.append(text)
            size += len(text)
            continue
        found: dict[int, int] = {}
        for at in range(0, len(text), SLICE):
            for owner, edits in index.search([text[at : at + SLICE + overlap]])[0].items():
                found[owner] = min(edits, found.get(owner, edits))
        yield found
    if waiting:
        yield from index.search(waiting)


def passage_finders(
    benchmark: DataFrame,
    item_col: str = "item_id",
    q: int = 10,
    passage_length: int = 100,
    edit_share: float = 0.06,
) -> Iterator[Callable[[str], Column]]:
    """For each block of the benchmark a function from a text column to the
    items found in it: an array of ``item, passages, edits``."""
    items = keep(benchmark.select(F.col(item_col).alias("item"), F.col("text")).where("text is not null").distinct())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BENCHMARK_BLOCK
    item_type = items.schema["item"].dataType.simpleString()

    def finder(texts: list[tuple]) -> Callable[[str], Column]:
        @F.pandas_udf(f"array<struct<item: {item_type}, passages: int, edits: int>>")
        def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = PassageIndex(texts, q, passage_length, edit_share)
            for column in batches:
                rows = []
                for found in search_texts(index, column, SLICE // 8):
                    by_item: dict = {}
                    for owner, edits in found.items():
                        by_item.setdefault(index.items[owner], []).append(edits)
                    rows.append([{"item": i, "passages": len(e), "edits": min(e)} for i, e in by_item.items()])
                yield pd.Series(rows, dtype=object)

        return held

    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield finder([tuple(row) for row in part.orderBy("item", "text").collect()])


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", **options
) -> DataFrame:
    """``<id_col>, <item_col>, passages, edits`` for each document and item that share a passage.

    ``passages`` is how many of the item's passages the document holds with at
    most ``edit_share`` edits, ``edits`` the fewest in any. Passages have
    ``passage_length`` letters and digits, each half overlapping the next, or 50
    at every tenth; an item of up to 50 is one passage. So every verbatim excerpt
    of 60 letters and digits is found, and shorter items as a whole. Null and empty texts and items shorter than ``q`` letters and digits
    match nothing. Repeated documents each get their rows, and those without an
    id appear with a null id; a repeated item counts once. Other columns are
    ignored. ``options`` are those of ``passage_finders``.
    """
    found = reduce(
        DataFrame.unionByName,
        (docs.select(F.col(id_col), F.explode(find(text_col)).alias("match")) for find in passage_finders(benchmark, item_col, **options)),
    )
    return found.select(id_col, F.col("match.item").alias(item_col), "match.passages", "match.edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows whose text holds a passage of the benchmark.

    Each row is judged by itself, so nothing is shuffled. For a benchmark of
    several blocks the rows left by one are written before the next begins, so
    that a task holds one block at a time.
    """
    for number, find in enumerate(passage_finders(benchmark, **options)):
        docs = (keep(docs) if number else docs).where(F.size(find(text_col)) == 0)
    return docs


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the folder's benchmark."""
    return contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
