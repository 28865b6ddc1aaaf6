"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of input tables.  Its result is written as Parquet and read again by the
next stage, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vidlake.config import shared_dir
from vidlake.llm.mixing import mix_documents
from vidlake.llm.near_duplicates import keep_one_of_each_group
from vidlake.llm.packing import default_tokenizer, pack, token_pieces
from vidlake.llm.quality_classifier import fit_quality, learning_labels, score_quality
from vidlake.llm.repeated_lines import drop_shared_lines
from vidlake.llm.text import documents

LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score is at least 0.3, by a classifier learned from the labelled ones."""
    model = fit_quality(docs, learning_labels(spark, folder))
    return score_quality(docs, model).where(f"quality_score >= {LEAST_QUALITY}").drop("quality_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that three documents share stay in one of them only."""
    return drop_shared_lines(docs).drop("n_lines", "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays: that with the smallest id."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are left out or repeated so that sources meet their target weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document, and its place in sequences of 4096 tokens."""
    return pack(token_pieces(docs, default_tokenizer(), with_short_ids=True))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    root = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:10]}"
    docs = documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
