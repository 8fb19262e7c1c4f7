"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import exact_dedup, near_dedup, packing, quality, toxicity
from encore.llm.queries import table, tokenizer_file
from encore.session import Scratch


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents with an id in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the text rules or lie far from their language and source."""
    return _without(docs, quality.quality_verdicts(docs).filter("not kept"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are scored toxic by a model of the labelled ones."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return _without(docs, exact_dedup.exact_groups(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_dedup.near_groups(docs).filter("not kept"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = scratch.materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
