"""Documents packed into fixed-length training sequences.

Bounded-space online packing: each partition keeps a fixed number of open
sequences. A document fills whole sequences by itself as far as it can; its
rest goes to the open sequence where it fits most closely. Where it fits
nowhere and no further sequence may be opened, the fullest one is topped up
from it and written out. At the end of the partition the open sequences are
merged, and what is left is cut at powers of two, which need no padding.

Partitions are packed independently in one pass over the documents, without a
shuffle, and memory holds the open sequences only.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

#: The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
#: Tokens that belong to the vocabulary but not to its rank file.
ADDED_TOKENS = {"<|endoftext|>": 50256}

PIECE_COLUMNS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
PIECES = ", ".join(f"{name} bigint" for name in PIECE_COLUMNS)


@cache
def byte_bpe(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file (base64 token and id per line)."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


class Packer:
    """Packs the pieces of one partition; ``add`` and ``close`` yield finished
    sequences, each a list of ``(doc_id, start, ids, doc_tokens)``."""

    def __init__(self, length: int, open_sequences: int):
        self.length, self.limit = length, open_sequences
        self.open: list[tuple[int, list]] = []

    def _put(self, at: int | None, piece: tuple) -> None:
        used, pieces = self.open.pop(at) if at is not None else (0, [])
        self.open.append((used + len(piece[2]), [*pieces, piece]))

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list]:
        total, start = len(ids), 0
        while total - start >= self.length:
            yield [(doc_id, start, ids[start : start + self.length], total)]
            start += self.length
        if start == total:
            return
        rest = total - start
        fitting = [(used, i) for i, (used, _) in enumerate(self.open) if used + rest <= self.length]
        if fitting:
            self._put(max(fitting)[1], (doc_id, start, ids[start:], total))
            full = self.open[-1]
            if full[0] == self.length:
                yield self.open.pop()[1]
            return
        if len(self.open) == self.limit:
            used, pieces = self.open.pop(max(range(self.limit), key=lambda i: self.open[i][0]))
            cut = start + self.length - used
            yield [*pieces, (doc_id, start, ids[start:cut], total)]
            start = cut
        self._put(None, (doc_id, start, ids[start:], total))

    def close(self) -> Iterator[list]:
        left = [piece for _, pieces in self.open for piece in pieces]
        remaining = sum(len(piece[2]) for piece in left)
        self.open = []
        while remaining:
            room = size = min(self.length, 1 << (remaining.bit_length() - 1))
            sequence = []
            while room:
                doc_id, start, ids, total = left.pop()
                sequence.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], total))
                room -= len(sequence[-1][2])
            yield sequence
            remaining -= size


def _rows(sequence: list, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in sequence:
        yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence_id, offset
        offset += len(ids)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 1024,
    open_sequences: int = 16,
) -> DataFrame:
    """One row per piece of a document: where it starts in the document's
    tokens and where it lies in its sequence.

    A document's tokens are those of its text and one end token; a null text
    counts as empty, so every row, repeated ones and those without an id
    included, has at least one piece. ``length`` is a power of two. Every
    sequence is full or as long as a smaller power of two. Other columns are
    ignored.
    """
    if length & (length - 1) or length < 1:
        raise ValueError("length must be a power of two")

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(byte_bpe(vocabulary).encode, allowed_special="all")
        packer = Packer(length, open_sequences)
        numbers = count(TaskContext.get().partitionId() << 33)
        id_type = pa.null()

        def pieces(sequences: Iterable[list]) -> pa.RecordBatch:
            rows = [row for sequence in sequences for row in _rows(sequence, next(numbers))]
            ids, *others = zip(*rows) if rows else [()] * 7
            columns = [pa.array(ids, id_type), *(pa.array(values, pa.int64()) for values in others)]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", *PIECE_COLUMNS])

        for batch in batches:
            id_type = batch.column("doc_id").type
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000).to_pydict()
                encoded = (np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4") for text in part["text"])
                yield pieces(s for doc_id, ids in zip(part["doc_id"], encoded) for s in packer.add(doc_id, ids))
        if packer.open:
            yield pieces(packer.close())

    return source.mapInArrow(pack, schema).withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(table(spark, folder, "documents"), vocabulary)
