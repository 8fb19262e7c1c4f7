"""Import of the awards sheet (a header CSV, every field text) into the
versioned awards source table, with row numbering and count reconciliation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import text as X
from encore.session import Scratch
from encore.sources.csv_files import number_lines, read_csv
from encore.sources.store import VersionedStore

SHEET_COLUMNS = ("year", "title", "published_at", "updated_at", "category", "nominee", "artist", "workers", "img",
                 "winner")


class SheetImportError(RuntimeError):
    """The sheet cannot replace the source table."""


def import_awards_sheet(spark: SparkSession, sheet_path: str, store: VersionedStore, namespace: str = "source",
                        scratch: Scratch | None = None, multi_line: bool = True) -> DataFrame:
    """Replace the awards source table with the sheet, once their row counts agree.

    ``source_row_number`` is the line's position from 1 over all files; ``winner`` is true exactly when its trimmed,
    lower-cased text is 'true'.  A blank winner or a lost row fails the import, and the table stays as it was.  Sheets
    without line breaks inside texts can be split among tasks with ``multi_line=False``.
    """
    materialise = (scratch or Scratch(spark, "import")).materialise
    lines = read_csv(spark, sheet_path, T.StructType([T.StructField(c, T.StringType()) for c in SHEET_COLUMNS]), multi_line)
    if missing := [c for c in SHEET_COLUMNS if c not in lines.columns]:
        raise SheetImportError(f"the sheet lacks {', '.join(missing)}")
    numbered = number_lines(lines, "source_row_number", materialise, first=1)
    sheet = numbered.agg(F.count(F.lit(1)).alias("rows"), F.count_if(X.is_blank(F.col("winner"))).alias("blank")).first()
    if sheet["blank"]:
        raise SheetImportError(f"{sheet['blank']} sheet rows have an empty winner; source table left unchanged")
    base = store.latest(namespace)
    version, staged = store.stage(namespace, {"award_nominations": numbered.select(
        "source_row_number", F.col("year").try_cast("int").alias("year"),
        *[c for c in SHEET_COLUMNS if c not in ("year", "winner")],
        (F.lower(X.ws_trim(F.col("winner"))) == "true").alias("winner"),
    )})
    summary = staged["award_nominations"].agg(
        F.count(F.lit(1)).alias("rows_in_table"), F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.count_distinct("winner").alias("distinct_winners"),
    ).select(F.lit(sheet["rows"]).cast("bigint").alias("rows_in_file"), "rows_in_table", "min_year", "max_year",
             "distinct_winners")
    rows = summary.first()["rows_in_table"]
    if rows != sheet["rows"]:
        raise SheetImportError(f"table has {rows} rows, file {sheet['rows']}; source table left unchanged")
    store.publish(namespace, version, base, {"award_nominations": rows})
    return summary
