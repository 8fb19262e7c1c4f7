"""Small files beside the tables, on whatever file system their path names."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file, with its folders."""
    target, files = file_system(spark, path)
    out = files.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    write_text(spark, path, json.dumps(content, indent=2, default=str))


def read_text(spark: SparkSession, path: str) -> str:
    target, files = file_system(spark, path)
    stream = files.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
