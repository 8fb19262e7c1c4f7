"""Ready-made queries over a folder of tables: each takes (spark, folder) and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from encore.llm import (byte_bpe, exact_dedup, extraction, language, license_scan, near_dedup, packing, quality,
                        source_divergence, toxicity, url_filter, warc)
from encore.llm.shipping import ship_package

#: Hosts and paths to allow or block.
URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level ids and of the bytes decoded from them."""
    return byte_bpe.encode_texts(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_dedup.near_groups(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether fixed rules and outlier distances keep it."""
    return quality.quality_verdicts(table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that name theirs."""
    return language.document_languages(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, equal ones once, and read back."""
    return warc.archive_pages(table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts and the like."""
    return extraction.main_texts(table(spark, folder, "pages"))


def url_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, by rules that follow redirects and canonical links."""
    return url_filter.url_verdicts(table(spark, folder, "pages"), URL_RULES)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that each source overuses."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
