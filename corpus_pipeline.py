"""The corpus pipeline: from raw documents to encoded training texts.

Each stage takes the documents that the one before kept and returns those that it
keeps, with the columns of `documents`; the last adds the ids to train on.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import without_leaks
from cardwatch.llm.exact_dedup import exact_dedup, text_digest
from cardwatch.llm.jaccard_join import jaccard_groups
from cardwatch.llm.sentence_pieces import Pieces, with_piece_ids
from cardwatch.llm.tables import free_name
from cardwatch.llm.toxicity import train, with_toxicity
from cardwatch.session import job_folder
from cardwatch.sources.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    model, score = train(docs, read_table(spark, sf_dir, "labels")), free_name(docs)
    return with_toxicity(docs, model, score).where(F.col(score) < TOXIC_FROM).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text but for white space.

    Different texts stay, also when they share a doc_id or have none. Of rows that repeat
    both doc_id and text, any one stays.
    """
    name = free_name(docs)
    kept = exact_dedup(docs).where("kept").select(F.struct("doc_id", F.unhex("text_sha256").alias("digest")).alias(name))
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("digest"))
    return docs.withColumn(name, key).join(kept, name, "left_semi").dropDuplicates([name]).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles.

    Documents whose doc_id is null or belongs to several rows can't be told apart by it and all stay.
    """
    ids = jaccard_groups(docs).groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    return docs.join(ids.where("rows = 1 and component_id < doc_id").select("doc_id"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without copies of benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids in `piece_ids`."""
    return with_piece_ids(docs, Pieces.from_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`, each written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = job_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = posixpath.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
