"""From raw documents to packed training sequences.

``STAGES`` are applied in order; each takes all documents that the stage before
it kept. The result of a stage is written as Parquet before the next one starts,
so a stage that fails loses no more than its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedline.llm.decontamination import drop_contaminated
from feedline.llm.packing import pack_documents
from feedline.llm.simhash import drop_near_duplicates
from feedline.llm.tables import table
from feedline.llm.toxicity import drop_toxic
from feedline.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences made from the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
