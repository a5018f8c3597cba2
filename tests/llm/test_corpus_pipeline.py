"""The whole pipeline over a small made-up collection."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_documents import prose

INSULTS = ["grubwort", "snarlhog", "mudlout"]  # made-up insults


def written(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_unwanted_documents_go_and_all_others_are_packed(spark, tmp_path):
    pick = random.Random(2)
    passage = prose("benchmark", 40)
    texts, labels = {}, []
    for i in range(600):
        words = prose(i, 60).split()
        toxic = int(i % 4 == 0)
        for _ in range(5 * toxic):
            words.insert(pick.randrange(len(words)), pick.choice(INSULTS))
        texts[i] = " ".join(words)
        labels.append((i, toxic))
    clean = {i for i in texts if i % 4}
    texts |= {1000: texts[1], 1001: texts[1], 1002: f"{prose('a', 50)} {passage} {prose('b', 50)}", 1003: None, 1004: ""}
    rows = [(i, text, "en", "web", len(text or "")) for i, text in texts.items()]
    written(spark, tmp_path, "documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    written(spark, tmp_path, "labels", labels, "doc_id bigint, toxic int")
    written(spark, tmp_path, "benchmark", [(1, passage), (2, None)], "item_id int, text string")

    found = corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert all(row["n"] == row["all"] for row in found)
    # One of the two texts without a word stays for both.
    kept = {row["doc_id"] for row in found}
    assert kept & {1000, 1001, 1002, 1004} == set() and 1003 in kept
    assert len(clean - kept) <= 6 and len(kept - clean - {1003}) <= 6


def test_an_empty_collection(spark, tmp_path):
    written(spark, tmp_path, "documents", [], "doc_id bigint, text string")
    written(spark, tmp_path, "labels", [], "doc_id bigint, toxic int")
    written(spark, tmp_path, "benchmark", [], "item_id int, text string")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
