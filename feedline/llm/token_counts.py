"""Token counts of documents under a unigram vocabulary.

The tokens of a word are the split into vocabulary pieces with the highest
total score, found by dynamic programming over its characters. Words share
most of their beginnings, so the distinct words of a partition are walked as
a trie, in sorted order: the best scores along the current path are kept, and
a word only adds those behind the prefix that it shares with the word before.
Counts found at word ends serve all later occurrences.

The documents are read in one pass without a shuffle. The stored counts are a
cache: they are cleared when they reach a fixed number of words, which changes
no result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Score of a character without a piece, below that of any piece.
UNKNOWN = -30.0
#: Distinct words whose counts are held at once.
CACHED_WORDS = 1_000_000


@cache
def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary, taken from
    its rank by frequency as Zipf's law has it."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    norm = math.log(sum(1 / (rank + 1) for rank in range(size)))
    plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    by_frequency = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 1) - norm for rank, i in enumerate(by_frequency)}


def word_token_counts(words: Iterable[str], scores: dict[str, float]) -> Iterator[tuple[str, int]]:
    """``(word, tokens)`` for distinct words, each beginning with ``WORD_START``.

    A character that no piece covers counts as one token for each of its UTF-8
    bytes. Of splits with equal scores, that with fewer tokens counts.
    """
    longest = max(map(len, scores), default=1)
    path, before = [(0.0, 0)], ""
    for word in sorted(words):
        shared = len(os.path.commonprefix((before, word)))
        del path[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            score, tokens = path[end - 1]
            best = (score + UNKNOWN, tokens - len(word[end - 1].encode("utf-8", "replace")))
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = path[start]
                    best = max(best, (score + piece, tokens - 1))
            path.append(best)
        before = word
        yield word, -path[len(word)][1]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_words, n_tokens`` for every row of ``docs``.

    Words are separated by Unicode white space. Null and empty texts have no
    words and no tokens. Repeated rows and rows without an id are counted like
    any other; other columns are ignored.
    """

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = piece_scores(model_file)
        known: dict[str, int] = {}
        for texts in batches:
            split = [(text or "").split() for text in texts]
            fresh = {word for words in split for word in words}.difference(known)
            if len(known) + len(fresh) > CACHED_WORDS:
                known, fresh = {}, {word for words in split for word in words}
            known.update((word[1:], n) for word, n in word_token_counts((WORD_START + w for w in fresh), scores))
            yield pd.DataFrame(
                {"n_words": map(len, split), "n_tokens": [sum(map(known.__getitem__, words)) for words in split]},
                dtype="int64",
            )

    return docs.select(F.col(id_col), counts(F.col(text_col)).alias("counts")).select(id_col, "counts.*")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(table(spark, folder, "documents"), model_file)
