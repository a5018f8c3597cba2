"""Toxic documents by compression distance.

A text is short for a compressor that knows its like. Each window of a few
words is compressed with two zstandard dictionaries, one of ordinary text and
one of toxic text, and the bytes that the second saves over the first are the
window's gap. Gaps from a threshold on mark toxic windows. A logistic curve,
calibrated on labelled documents that the dictionaries have not seen, turns the
gaps of a document into its score.

Most of a toxic document is ordinary text, and a dictionary trained on it as it
stands holds little else. The toxic dictionary therefore consists of the
ordinary one, so that ordinary windows come out even, followed by the words
whose beginnings are typical of toxic documents.

The model is fitted on a bounded sample of labelled documents. Scoring reads
every text in full, in one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

WINDOW_WORDS = 6
DICTIONARY_BYTES = 65_536
#: Gap in bytes from which a window counts as toxic.
TOXIC_GAP = 4
#: The ordinary dictionary is trained on this many times its size, taken evenly from all texts.
PASSAGES_PER_BYTE = 50
#: Labelled documents that the model is fitted on, and the length from which no more are added.
TRAINING_ROWS, TRAINING_CHARS = 10_000, 50_000_000


def windows(text: str | None, size: int = WINDOW_WORDS) -> list[bytes]:
    words = (text or "").lower().encode("utf-8", "replace").split()
    return [b" %b " % b" ".join(words[at : at + size]) for at in range(0, len(words), size)]


def toxic_dictionary(toxic: list[str], ordinary: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """The words of the toxic texts whose beginnings hardly occur in the ordinary ones,
    most frequent last, as many as fit into ``size``."""

    def split(text: str) -> list[bytes]:
        return text.lower().encode("utf-8", "replace").split()

    def beginnings(word: bytes) -> set[bytes]:
        return {word[:n] for n in range(3, 10)} | {word}

    # A word counts once for each word that follows it: copies of a text add nothing.
    words = Counter(word for word, _ in {pair for text in toxic for pair in pairwise([*split(text), b""])})
    elsewhere_words: Counter = Counter()
    for text in ordinary:
        elsewhere_words.update(set(split(text)))
    here, there = Counter(), Counter()
    for word, n in words.items():
        here.update(dict.fromkeys(beginnings(word), n))
    for word, n in elsewhere_words.items():
        there.update(dict.fromkeys(beginnings(word) & here.keys(), n))

    share = len(toxic) / (len(toxic) + len(ordinary))

    def typical(beginning: bytes) -> bool:
        seen, elsewhere = here[beginning], there[beginning]
        if seen < 3 or seen * len(ordinary) <= 20 * len(toxic) * (elsewhere + 0.1):
            return False
        expected = share * (seen + elsewhere)
        surprise = seen * math.log(seen / expected)
        if elsewhere:
            surprise += elsewhere * math.log(elsewhere / (seen + elsewhere - expected))
        return 2 * surprise > 20

    marked = {beginning for beginning in here if typical(beginning)}
    found = [(n, w) for w, n in words.items() if n > 1 and len(w) < 40 and beginnings(w) & marked]
    return (b" %b " % b" ".join(word for _, word in sorted(found)))[-size:]


def ordinary_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary trained on passages from all over the texts, or their end where they are too short to train on."""
    passages = [passage for text in texts for passage in windows(text, 2 * WINDOW_WORDS)]
    step = -(-sum(map(len, passages)) // (PASSAGES_PER_BYTE * size)) or 1
    try:
        return zstandard.train_dictionary(size, passages[::step]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[-size:] or b" " * 8


class ToxicityModel:
    """Two dictionaries and the curve that turns gaps into a score."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: np.ndarray):
        self.ordinary, self.toxic, self.weights = ordinary, toxic, weights

    def features(self, texts) -> np.ndarray:
        """For each text: one, its largest gap, how many windows are toxic, at two thresholds, and its length."""
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, write_content_size=0, write_dict_id=0, write_checksum=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        plain, toxic = (
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=settings,
            ).compress
            for content in (self.ordinary, self.ordinary + self.toxic)
        )
        rows = []
        for text in texts:
            gaps = [len(plain(window)) - len(toxic(window)) for window in windows(text)]
            marked = sum(gap >= TOXIC_GAP for gap in gaps)
            clearly = sum(gap > TOXIC_GAP for gap in gaps)
            rows.append((1.0, min(max(gaps, default=0), 9), math.log1p(marked), math.log1p(clearly), math.log1p(len(gaps))))
        return np.array(rows, float).reshape(-1, 5)

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self.features(texts) @ self.weights))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first is not shrunk much."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[0] = 0.01
    for _ in range(30):
        chance = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (labels - chance) - penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Dictionaries from three in five of the labelled texts, the curve from the others."""
    labels = np.array(toxic, float)
    unseen = np.arange(len(texts)) % 5 >= 3
    kinds = [[t for t, kind, late in zip(texts, toxic, unseen) if kind == wanted and not late] for wanted in (1, 0)]
    model = ToxicityModel(ordinary_dictionary(kinds[1]), b" ", np.array([-3.0, 0, 0, 0, 0]))
    if kinds[0] and kinds[1]:
        model.toxic = toxic_dictionary(*kinds)
        if 0 < labels[unseen].sum() < unseen.sum():
            held_back = [text for text, late in zip(texts, unseen) if late]
            model.weights = logistic_weights(model.features(held_back), labels[unseen])
    return model


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id, from which nothing is learnt."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``TRAINING_ROWS`` labelled documents outside the
    held-out fold, in an order that depends on their ids only, until they have
    ``TRAINING_CHARS`` characters. Of documents that share an id, one is taken."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").where("text is not null")
    single = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    found, toxic, size = [], [], 0
    for row in single.orderBy(F.crc32(F.col("doc_id").cast("string")), "doc_id").toLocalIterator():
        found.append(row["text"])
        toxic.append(int(row["toxic"]))
        size += len(row["text"])
        if size >= TRAINING_CHARS:
            break
    return found, toxic


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Both tables have ``doc_id``; ``docs`` has ``text`` and ``labels`` has ``toxic``
    (0 or 1, others are ignored). Null and empty texts are scored as texts without
    a toxic window. Without labelled texts of both kinds every score is low.
    Repeated rows and rows without an id are scored like any other; other columns
    play no part.
    """
    model = fit_toxicity(*training_sample(docs, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    model = fit_toxicity(*training_sample(docs, labels))

    @F.pandas_udf("boolean")
    def accepted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts) < 0.5)

    return docs.where(accepted("text"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the folder's labels."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
