"""Match-precision audit: a seeded stratified sample of links for reviewers,
and precision with Wilson intervals from the reviewed sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import text as X

AUDITED_METHODS = ("exact", "split", "workers", "nominee")
Z95 = 1.959964


def audit_sample(bridge_table: DataFrame, fact_award: DataFrame, years: DataFrame, categories: DataFrame,
                 artists: DataFrame, per_method: int = 40, seed: int = 42) -> DataFrame:
    """Up to ``per_method`` links per match method, chosen by a seeded hash order.

    The per-method limit is planned as a window group limit, so each task
    forwards at most ``per_method`` links per method to the final ranking.
    """
    links = bridge_table.filter(F.col("match_method").isin(*AUDITED_METHODS)).select(
        "grammy_award_sk", "artist_sk", "match_method", "recognition_tier"
    )
    order = F.xxhash64(F.lit(seed), F.col("grammy_award_sk"), F.col("artist_sk"))
    ranked = links.withColumn("_h", order).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("match_method").orderBy("_h", "grammy_award_sk", "artist_sk"))
    ).filter(F.col("_rn") <= per_method)
    joined = (
        ranked.join(fact_award.select("grammy_award_sk", "award_bk", "year_sk", "category_sk", "nominee",
                                      "artist_credit", "workers"), "grammy_award_sk")
        .join(years.select("year_sk", "year"), "year_sk")
        .join(categories.select("category_sk", "category"), "category_sk")
        .join(artists.select("artist_sk", F.col("artist_display_name").alias("matched_artist")), "artist_sk")
    )
    empty = F.lit("")
    return joined.select(
        "award_bk", "matched_artist", "year", F.coalesce("category", empty).alias("category"),
        F.coalesce("nominee", empty).alias("nominee"), F.coalesce("artist_credit", empty).alias("artist_credit"),
        F.coalesce("workers", empty).alias("workers"), "match_method", "recognition_tier", empty.alias("label"),
    )


def wilson_bounds(k: F.Column, n: F.Column, z: float = Z95) -> tuple[F.Column, F.Column]:
    p = k / n
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    return F.greatest(F.lit(0.0), centre - half), F.least(F.lit(1.0), centre + half)


def audit_precision(reviews: DataFrame, z: float = Z95) -> DataFrame:
    """Precision and Wilson interval per match method and overall.

    Only labels that trim and lower-case to 'y' or 'n' count; values round
    half to even at 4 places; precision and bounds are 0 when nothing counts.
    """
    label = F.lower(X.ws_trim(F.col("label")))
    counted = label.isin("y", "n")
    grouped = reviews.rollup("match_method").agg(
        F.count_if(counted).alias("n"), F.count_if(label == "y").alias("k"), F.grouping_id().alias("_g")
    )
    n = F.col("n").cast("double")
    lower, upper = wilson_bounds(F.col("k").cast("double"), n, z)
    none = F.col("n") == 0

    def val(x: F.Column) -> F.Column:
        return F.when(none, F.lit(0.0)).otherwise(F.bround(x, 4))

    return grouped.select(
        F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.col("match_method")).alias("match_method"),
        F.col("n").cast("bigint").alias("n"), F.col("k").cast("bigint").alias("k"),
        val(F.col("k") / n).alias("precision"), val(lower).alias("ci_lower"), val(upper).alias("ci_upper"),
    )


def audit_summary(precision_rows: list[dict]) -> dict:
    """JSON-ready summary; status 'pending' when no label counts."""
    overall = next((r for r in precision_rows if r["match_method"] == "overall"), None)
    status = "pending" if overall is None or overall["n"] == 0 else "scored"
    return {"status": status, "z": Z95, "methods": precision_rows}
