"""From raw documents to token ids: a training corpus in five stages.

Each stage takes what the one before kept, and its output is written as
Parquet before the next one reads it.  Rows without a document id cannot be
told apart, so no stage removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table
from lodgelens.llm.decontamination import find_benchmark_passages
from lodgelens.llm.near_dedup import near_duplicate_groups
from lodgelens.llm.quality import score_quality
from lodgelens.llm.secret_scan import mask_secrets
from lodgelens.llm.sentencepiece_codec import MODEL_FILE, encode_documents
from lodgelens.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scored = score_quality(docs, read_table(spark, root, "labels"))
    return docs.join(scored.filter("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, once."""
    copies = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return (kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
            .unionByName(kept.filter("doc_id IS NULL")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials in their text masked."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents; the model lies in the folder that ``TOKENIZER_DIR`` names."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
