"""Source readers and the raw contracts of the catalogue and awards tables.

Readers bind columns by name and never infer types: Parquet inputs are cast to
the contract types, CSV inputs are read with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import presets as P
from encore.sources.csv_files import PLACE, file_headers, number_lines, read_csv


class ContractError(ValueError):
    """A source lacks columns its contract requires."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _require(df: DataFrame, required: tuple[str, ...], source: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ContractError(f"{source} is missing contract columns: {', '.join(missing)}")


def read_catalogue_csv(spark: SparkSession, path: str, materialise: Callable[[DataFrame, str], DataFrame],
                       multi_line: bool = True) -> DataFrame:
    """The catalogue's source columns and ``source_row_index`` from one or many CSV files.

    The index is the column of that name or the first one if its header is empty; without either in every file, lines
    are numbered from 0 over all files.  Fails naming every source column that no file has.
    """
    index = T.StructField("source_row_index", T.LongType())
    lines = read_csv(spark, path, T.StructType([*P.CATALOGUE_SOURCE_SCHEMA.fields, index]), multi_line,
                     unnamed="source_row_index")
    _require(lines, P.CATALOGUE_SOURCE_COLUMNS, f"catalogue export {path}")
    indexed = all("source_row_index" in names or names[:1] == ("",) for names in file_headers(spark, path))
    if indexed:
        return lines.drop(*PLACE)
    return number_lines(lines.drop("source_row_index"), "source_row_index", materialise)


def duration_minutes(duration_ms: F.Column) -> F.Column:
    """Milliseconds to minutes, two places, halves to even, on the exact quotient."""
    exact = duration_ms.cast("decimal(20,0)") / F.lit(60000).cast("decimal(20,0)")
    return F.bround(exact, 2).cast("double")


def catalogue_extract(listings: DataFrame) -> DataFrame:
    """The 22-column raw catalogue: 20 source columns, provenance, duration in minutes.

    Fails naming every missing source column; extra columns are dropped; no
    row is dropped, merged or changed.
    """
    _require(listings, P.CATALOGUE_SOURCE_COLUMNS + ("source_row_index",), "catalogue")
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in P.CATALOGUE_SOURCE_SCHEMA.fields]
    return listings.select(
        *typed,
        F.col("source_row_index").cast("bigint").alias("source_row_index"),
        duration_minutes(F.col("duration_ms")).alias("duration_min"),
    )


def winner_text(winner: F.Column) -> F.Column:
    """Boolean winner flag as the text 'True' / 'False'; text stays as it is."""
    return (
        F.when(winner.isNull(), F.lit(None).cast("string"))
        .when(winner.cast("string") == "true", F.lit("True"))
        .when(winner.cast("string") == "false", F.lit("False"))
        .otherwise(winner.cast("string"))
    )


def awards_with_identity(nominations: DataFrame) -> DataFrame:
    """The nine raw award columns keyed by their source row number."""
    _require(nominations, ("source_row_number",) + P.AWARDS_COLUMNS, "awards")
    winner = F.col("winner")
    if dict(nominations.dtypes)["winner"] == "boolean":
        winner = winner_text(winner)
    return nominations.select(
        F.col("source_row_number").cast("bigint").alias("source_row_number"),
        F.col("year").cast("int").alias("year"),
        *[F.col(c).cast("string").alias(c) for c in P.AWARDS_COLUMNS[1:-1]],
        winner.cast("string").alias("winner"),
    )


def awards_extract(nominations: DataFrame) -> DataFrame:
    """The nine-column raw awards contract; winner as 'True' / 'False' text."""
    return awards_with_identity(nominations).drop("source_row_number")


def write_awards_extract(raw_awards: DataFrame, path: str) -> None:
    """Write the raw awards file ordered by year, category, nominee (nulls last)."""
    (
        raw_awards.orderBy(
            F.col("year").asc_nulls_last(),
            F.col("category").asc_nulls_last(),
            F.col("nominee").asc_nulls_last(),
        )
        .write.mode("overwrite")
        .parquet(path, compression="zstd")
    )


def write_catalogue_extract(raw_catalogue: DataFrame, path: str) -> None:
    """Write the raw catalogue table with the 22 columns in contract order."""
    raw_catalogue.select(*P.CATALOGUE_COLUMNS).write.mode("overwrite").parquet(path, compression="zstd")
