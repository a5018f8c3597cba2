"""License notices in documents, verbatim and reworded.

An exact set-similarity join between license templates and the text blocks of
all documents. A block is a run of words hardly longer than the template; it
matches if it contains at least a given share of the template's distinct
words. Three filters leave few blocks to compare, and lose none:

* prefix: the template's words are ordered by how many documents hold them,
  rarest first. A block that holds a share ``t`` of ``n`` words must hold one
  of the first ``n - ceil(t * n) + 1``.
* position: a block whose first match is the ``k``-th word of that order can
  hold ``n - k`` words at most.
* length: blocks have at most ``ceil(n_words / t)`` words.

The templates are a small table given by the caller; only they and the counts
of their words travel to the executors.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import table

#: Maps A-Z to lower case and ASCII characters other than letters and digits to spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)

#: Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices and the label of their license.
TEMPLATES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-2",
}


class Template(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # distinct, rarest first
    prefix: frozenset[bytes]
    needed: int
    longest_block: int


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def order_templates(templates: Mapping[str, str], frequency: Mapping[bytes, int], containment: float) -> list[Template]:
    ordered = []
    for text, label in templates.items():
        every = words_of(text)
        words = sorted(set(every), key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(containment * len(words) - 1e-9)
        prefix = frozenset(words[: len(words) - needed + 1])
        ordered.append(Template(label, tuple(words), prefix, needed, math.ceil(len(every) / containment)))
    return ordered


def best_block(places: dict[bytes, list[int]], template: Template) -> float:
    """Largest share of the template's words in a block that reaches ``needed``; else 0."""
    first = next((k for k, word in enumerate(template.words) if word in places), len(template.words))
    if len(template.words) - first < template.needed or not any(w in places for w in template.prefix):
        return 0.0
    if sum(word in places for word in template.words) < template.needed:
        return 0.0
    hits = sorted((at, word) for word in template.words for at in places.get(word, ()))
    inside: Counter = Counter()
    most = left = 0
    for at, word in hits:
        inside[word] += 1
        while hits[left][0] <= at - template.longest_block:
            inside[hits[left][1]] -= 1
            if not inside[hits[left][1]]:
                del inside[hits[left][1]]
            left += 1
        most = max(most, len(inside))
    return most / len(template.words) if most >= template.needed else 0.0


def template_word_frequency(docs: DataFrame, text_col: str, templates: Mapping[str, str]) -> dict[bytes, int]:
    """How many of all documents hold each word of the templates."""
    wanted = frozenset(word for text in templates for word in words_of(text))

    @F.pandas_udf("array<binary>")
    def held(texts: pd.Series) -> pd.Series:
        return pd.Series([list(wanted.intersection(words_of(text))) for text in texts], dtype=object)

    counts = docs.select(F.explode(held(text_col)).alias("word")).groupBy("word").count()
    return {bytes(row["word"]): row["count"] for row in counts.collect()}


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = 0.8,
) -> DataFrame:
    """License labels of every row of ``docs``.

    ``n_base`` counts all places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word position where one starts,
    ``base_labels`` are their labels. ``labels`` adds those of the templates
    that a block of the text contains, and ``score`` is 1 for a phrase, else the
    largest containment found, or 0. Null and empty texts have no words and no
    labels. Repeated rows and rows without an id are scanned like any other;
    other columns are ignored.
    """
    frequency = template_word_frequency(docs, text_col, templates)
    ordered = order_templates(templates, frequency, containment)
    vocabulary = frozenset(word for template in ordered for word in template.words)
    starts = [(words_of(phrase), label) for phrase, label in phrases.items()]

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        places: dict[bytes, list[int]] = {}
        present = vocabulary.intersection(words) | {first[0] for first, _ in starts}
        for at, word in enumerate(words):
            if word in present:
                places.setdefault(word, []).append(at)
        found = [
            (at, label)
            for phrase, label in starts
            for at in places.get(phrase[0], ())
            if words[at : at + len(phrase)] == phrase
        ]
        base = {label for _, label in found}
        shares = {}
        for template in ordered:
            share = best_block(places, template)
            if share:
                shares[template.label] = max(share, shares.get(template.label, 0.0))
        where = [at for at, _ in found]
        return (
            len(words),
            len(found),
            min(where, default=None),
            max(where, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(base | shares.keys())),
            1.0 if found else max(shares.values(), default=0.0),
        )

    fields = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    names = [field.split()[0] for field in fields.split(", ")]

    @F.pandas_udf(fields)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            frame = pd.DataFrame([scan(text) for text in texts], columns=names)
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(F.col(id_col), scanned(text_col).alias("found")).select(id_col, "found.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(table(spark, folder, "documents"))
