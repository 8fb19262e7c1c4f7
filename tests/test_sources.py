"""Contract readers, CSV files, exports, the versioned store and the awards sheet import."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from encore import presets as P
from encore.session import Scratch
from encore.sources import extract


def _write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


# Made-up listings with what CSV can spoil: quotes, separators, line breaks, outer spaces, empty and null texts.
TEXTS = ['a "quoted" name', "one, two; three", "line\nbreak", "carriage\r\nreturn", " outer  spaces ", "N/A", "NULL", "\\", '"', "",
         None, "Ünï 日本"]


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(f"id{i}", TEXTS[i % 12], TEXTS[(i * 5 + 1) % 12], "Song", i, 1000 * i, i % 2 == 0, 0.1 * i, 0.5, 0.5, 0.1, 0.1, 0.1,
             -5.0, 120.0, "pop", 1, 1, 0.0, 4, 10 + i) for i in range(40)]
    schema = T.StructType([*P.CATALOGUE_SOURCE_SCHEMA.fields, T.StructField("source_row_index", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _rows(df, *columns):
    """Rows in index order, with empty texts as null, since CSV keeps one kind of empty field."""
    return [tuple(None if v == "" else v for v in r) for r in df.select("source_row_index", *columns)
            .orderBy("source_row_index").collect()]


def test_missing_catalogue_columns_are_named(spark, tmp_path):
    path = _write(tmp_path / "c.csv", "artists,track_id\nA,1\n")
    with pytest.raises(extract.ContractError, match="album_name, track_name"):
        extract.read_catalogue_csv(spark, path, Scratch(spark, "csv-test").materialise)
