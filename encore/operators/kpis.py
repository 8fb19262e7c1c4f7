"""KPI reports over the star tables.

Every report is one declarative plan: facts are joined to dimensions on their
surrogate keys (small dimensions are broadcast by adaptive execution once their
real size is known), aggregated with partial aggregation, and only the small
aggregated result is windowed.  The four recognition x basis variants are
produced by exploding each fact row into its variants and aggregating once,
rather than scanning the fact four times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions.text import is_placeholder


def _whole() -> Window:
    """The whole (small, already aggregated) result as one window."""
    return Window.partitionBy()


def r(x: F.Column, places: int) -> F.Column:
    """Round half away from zero."""
    return F.round(x, places)


def pct(part: F.Column, whole: F.Column, places: int = 2) -> F.Column:
    """100 x part / whole rounded; null when whole is 0."""
    return r(F.try_divide(F.lit(100.0) * part, whole), places)


def group_label(flag: F.Column) -> F.Column:
    return F.when(flag == 1, F.lit(P.GROUP_RECOGNISED)).otherwise(F.lit(P.GROUP_OTHER))


def _sum_flag(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def integration_coverage(fact_award: DataFrame) -> DataFrame:
    agg = fact_award.agg(
        F.count(F.lit(1)).alias("award_rows"),
        F.count_if(F.col("is_matched_strict") == 1).alias("matched_strict_rows"),
        _sum_flag("is_matched_spotify").alias("matched_enriched_rows"),
        F.count_if(F.col("artist_sk").isNull()).alias("rows_without_artist"),
    )
    return agg.select(
        "award_rows",
        "matched_strict_rows", pct(F.col("matched_strict_rows"), F.col("award_rows")).alias("matched_strict_pct"),
        "matched_enriched_rows",
        pct(F.col("matched_enriched_rows"), F.col("award_rows")).alias("matched_enriched_pct"),
        "rows_without_artist", pct(F.col("rows_without_artist"), F.col("award_rows")).alias("rows_without_artist_pct"),
    )


def coverage_by_method(fact_award: DataFrame) -> DataFrame:
    grouped = fact_award.groupBy(F.coalesce(F.col("match_method"), F.lit("none")).alias("match_method")).agg(
        F.count(F.lit(1)).alias("award_rows")
    )
    return grouped.select(
        "match_method", "award_rows", pct(F.col("award_rows"), F.sum("award_rows").over(_whole())).alias("share_pct")
    )


def coverage_by_tier(fact_award: DataFrame) -> DataFrame:
    grouped = fact_award.groupBy(
        F.coalesce(F.col("recognition_tier"), F.lit("none")).alias("recognition_tier"),
        F.coalesce(F.col("match_method"), F.lit("none")).alias("match_method"),
    ).agg(F.count(F.lit(1)).alias("award_rows"))
    return grouped.select(
        "recognition_tier", "match_method", "award_rows",
        pct(F.col("award_rows"), F.sum("award_rows").over(_whole())).alias("share_pct"),
    )


def coverage_by_decade(fact_award: DataFrame, years: DataFrame) -> DataFrame:
    grouped = fact_award.join(years, "year_sk").groupBy("decade").agg(
        F.count(F.lit(1)).alias("award_rows"),
        _sum_flag("is_matched_spotify").alias("matched_rows"),
        F.count_if(F.col("is_matched_strict") == 1).alias("matched_strict_rows"),
    )
    return grouped.select(
        "decade", "award_rows", "matched_rows", pct(F.col("matched_rows"), F.col("award_rows")).alias("match_rate_pct"),
        "matched_strict_rows",
        pct(F.col("matched_strict_rows"), F.col("award_rows")).alias("match_rate_strict_pct"),
    )


def awards_per_year(fact_award: DataFrame, years: DataFrame) -> DataFrame:
    grouped = fact_award.join(years, "year_sk").groupBy("year").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct("artist_sk").alias("recognized_artists"),
        _sum_flag("is_matched_spotify").alias("matched_awards"),
    )
    return grouped.select(
        "year", "awards", "recognized_artists", "matched_awards",
        pct(F.col("matched_awards"), F.col("awards")).alias("matched_share_pct"),
    )


def awards_by_family_decade(fact_award: DataFrame, years: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        fact_award.join(years, "year_sk").join(categories, "category_sk")
        .groupBy("decade", "category_family").agg(F.count(F.lit(1)).alias("awards"))
    )


def recognition_variants(primary_facts: DataFrame) -> DataFrame:
    """Each primary fact row once per (recognition, basis) variant it belongs to.

    Adds ``recognition``, ``basis`` and ``flag`` (the recognition flag of that
    variant); 'excl_zero' variants skip zero-popularity rows.
    """
    def variant(rec: str, basis: str, flag: str, keep: F.Column) -> F.Column:
        return F.when(keep, F.struct(F.lit(rec).alias("recognition"), F.lit(basis).alias("basis"),
                                     F.col(flag).alias("flag")))

    nonzero = F.col("is_zero_popularity") == 0
    variants = F.array(
        variant("core", "all", "is_grammy_artist", F.lit(True)),
        variant("core", "excl_zero", "is_grammy_artist", nonzero),
        variant("strict", "all", "is_grammy_artist_strict", F.lit(True)),
        variant("strict", "excl_zero", "is_grammy_artist_strict", nonzero),
    )
    exploded = primary_facts.withColumn("_v", F.explode(F.filter(variants, lambda v: v.isNotNull())))
    return exploded.withColumns({
        "recognition": F.col("_v.recognition"), "basis": F.col("_v.basis"), "flag": F.col("_v.flag"),
    }).drop("_v")


def popularity_by_recognition(fact_track: DataFrame) -> DataFrame:
    """Popularity and audio profile of recognised and other artists' primary songs, per recognition and basis.

    Artists are counted apart: next to a distinct count, each percentile state would be kept per artist.
    """
    v = recognition_variants(fact_track.filter(F.col("is_primary_song") == 1))
    pop, group = F.col("popularity"), ("recognition", "basis", "flag")
    artists = v.select(*group, "artist_sk").distinct().groupBy(*group).agg(F.count("artist_sk").alias("n_artists"))
    grouped = v.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg(pop).alias("_mean"),
        F.percentile(pop, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_quartiles"),
        F.stddev_samp(pop).alias("_sd"),
        *[F.avg(c).alias(f"_m_{c}") for c in P.AUDIO_FEATURES],
    ).join(artists, list(group))
    return grouped.select(
        "recognition", "basis", group_label(F.col("flag")).alias("artist_group"),
        F.col("flag").alias("is_grammy_artist"), "n_tracks", "n_artists",
        r(F.col("_mean"), 2).alias("mean_popularity"), r(F.col("_quartiles")[1], 2).alias("median_popularity"),
        r(F.col("_quartiles")[0], 2).alias("p25_popularity"), r(F.col("_quartiles")[2], 2).alias("p75_popularity"),
        r(F.col("_sd"), 2).alias("stddev_popularity"),
        *[r(F.col(f"_m_{c}"), 4).alias(f"mean_{c}") for c in P.AUDIO_FEATURES],
    )


def artist_level_popularity(fact_track: DataFrame, artists: DataFrame) -> DataFrame:
    primary = fact_track.filter(F.col("is_primary_song") == 1)
    v = recognition_variants(primary)
    grouped = v.groupBy("recognition", "basis", "artist_sk", "flag").agg(
        F.avg("popularity").alias("_mean"), F.count(F.lit(1)).alias("primary_tracks")
    )
    joined = grouped.join(artists.select("artist_sk", "artist_display_name"), "artist_sk", "left")
    return joined.select(
        "recognition", "basis", "artist_sk", "artist_display_name",
        group_label(F.col("flag")).alias("artist_group"), F.col("flag").alias("is_grammy_artist"),
        r(F.col("_mean"), 2).alias("mean_popularity"), "primary_tracks",
    )


def within_genre_gap(fact_track: DataFrame, genres: DataFrame, bridge_table: DataFrame,
                     min_recognised: int = 30) -> DataFrame:
    strict = bridge_table.filter(F.col("match_method") == "exact").select("artist_sk").distinct() \
        .withColumn("_strict", F.lit(1))
    per_artist = (
        fact_track.filter(F.col("is_primary_song") == 1)
        .join(genres.select("genre_sk", "genre_family"), "genre_sk")
        .groupBy("genre_family", "artist_sk")
        .agg(F.avg("popularity").alias("artist_pop"), F.max("is_grammy_artist").alias("rec"))
        .join(strict, "artist_sk", "left")
    )
    rec, non, st = F.col("rec") == 1, F.col("rec") == 0, F.col("_strict") == 1
    fam = per_artist.groupBy("genre_family").agg(
        F.count_distinct(F.when(rec, F.col("artist_sk"))).alias("n_grammy_artists"),
        F.count_distinct(F.when(non, F.col("artist_sk"))).alias("n_non_grammy_artists"),
        F.avg(F.when(rec, F.col("artist_pop"))).alias("_g"),
        F.avg(F.when(non, F.col("artist_pop"))).alias("_n"),
        F.avg(F.when(st, F.col("artist_pop"))).alias("_s"),
    ).filter(F.col("n_grammy_artists") >= min_recognised)
    out = fam.select(
        "genre_family", "n_grammy_artists", "n_non_grammy_artists",
        r(F.col("_g"), 2).alias("mean_pop_grammy"), r(F.col("_n"), 2).alias("mean_pop_non"),
        r(F.col("_g") - F.col("_n"), 2).alias("diff"),
        r(F.col("_s"), 2).alias("mean_pop_grammy_strict"), r(F.col("_s") - F.col("_n"), 2).alias("diff_strict"),
    )
    weighted = F.try_divide(F.sum(F.col("diff") * F.col("n_grammy_artists")).over(_whole()),
                            F.sum("n_grammy_artists").over(_whole()))
    return out.withColumn("stratified_weighted_diff", r(weighted, 2))


def _bridged_awards(bridge_table: DataFrame, fact_award: DataFrame) -> DataFrame:
    return bridge_table.select("grammy_award_sk", "artist_sk", "recognition_tier").join(
        fact_award.select("grammy_award_sk", "year_sk", "category_sk"), "grammy_award_sk"
    )


def awards_by_dominant_genre(bridge_table: DataFrame, fact_award: DataFrame, artists: DataFrame) -> DataFrame:
    fam = artists.select("artist_sk", "dominant_genre_family")
    awards = (
        _bridged_awards(bridge_table, fact_award).join(fam, "artist_sk")
        .filter(F.col("dominant_genre_family").isNotNull())
        .groupBy("dominant_genre_family")
        .agg(F.count_distinct("year_sk", "category_sk").alias("awards"))
    )
    sizes = fam.filter(F.col("dominant_genre_family").isNotNull()).groupBy("dominant_genre_family").agg(
        F.count(F.lit(1)).alias("n_artists")
    )
    joined = awards.join(sizes, "dominant_genre_family", "left")
    return joined.select(
        "dominant_genre_family", "awards", "n_artists",
        pct(F.col("awards"), F.sum("awards").over(_whole())).alias("award_share_pct"),
        pct(F.col("awards"), F.col("n_artists")).alias("awards_per_100_artists"),
    )


def genre_category_heatmap(bridge_table: DataFrame, fact_award: DataFrame, artists: DataFrame,
                           categories: DataFrame) -> DataFrame:
    joined = (
        _bridged_awards(bridge_table, fact_award)
        .join(artists.select("artist_sk", "dominant_genre_family"), "artist_sk")
        .join(categories.select("category_sk", "category_family"), "category_sk")
        .filter(F.col("dominant_genre_family").isNotNull() & F.col("category_family").isNotNull())
    )
    return joined.groupBy("dominant_genre_family", "category_family").agg(
        F.count_distinct("year_sk", "category_sk").alias("awards")
    )


def awards_profile_by_decade(fact_award: DataFrame, years: DataFrame, bridge_table: DataFrame,
                             fact_track: DataFrame) -> DataFrame:
    features = ("energy", "valence", "danceability", "acousticness")
    base = fact_award.join(years, "year_sk").groupBy("decade").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct("artist_sk").alias("distinct_artists"),
        _sum_flag("is_matched_spotify").alias("matched_awards"),
    )
    decade_artists = (
        bridge_table.select("grammy_award_sk", "artist_sk")
        .join(fact_award.select("grammy_award_sk", "year_sk"), "grammy_award_sk")
        .join(years, "year_sk")
        .select("decade", "artist_sk").distinct()
    )
    audio = fact_track.filter(F.col("is_primary_song") == 1).groupBy("artist_sk").agg(
        *[F.avg(c).alias(f"_a_{c}") for c in features]
    )
    profile = decade_artists.join(audio, "artist_sk").groupBy("decade").agg(
        *[r(F.avg(f"_a_{c}"), 4).alias(f"mean_{c}") for c in features]
    )
    joined = base.join(profile, "decade", "left")
    return joined.select(
        "decade", "awards", "distinct_artists", "matched_awards",
        pct(F.col("matched_awards"), F.col("awards")).alias("matched_share_pct"),
        *[f"mean_{c}" for c in features],
    )


def _award_summary(bridge_rows: DataFrame, fact_award: DataFrame, years: DataFrame, keys: list[str]) -> DataFrame:
    joined = _bridged_awards(bridge_rows, fact_award).join(years.select("year_sk", "year"), "year_sk")
    return joined.groupBy(*keys).agg(
        F.count_distinct("year_sk", "category_sk").alias("awards"),
        F.min("year").alias("first_award_year"),
        F.max("year").alias("last_award_year"),
    )


def _ranked_by_awards(summary: DataFrame) -> DataFrame:
    """``summary`` with the dense rank of its award count, highest first.

    Only the distinct counts are ranked in one task; there are never more of them than awards one artist can hold.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col("awards").desc())).cast("int").alias("rank")
    return summary.join(summary.select("awards").distinct().select("awards", rank), "awards")


def top_awarded_catalogue_artists(bridge_table, fact_award, years, artists, top: int = 10,
                                  placeholders=P.PLACEHOLDER_KEYS) -> DataFrame:
    ab = bridge_table.filter(F.col("recognition_tier").isin("A", "B"))
    eligible = artists.filter(F.col("from_spotify") & ~F.col("artist_bk").isin(*placeholders))
    summary = _award_summary(ab, fact_award, years, ["artist_sk"]).join(
        eligible.select("artist_sk", "artist_display_name", "spotify_track_count"), "artist_sk"
    )
    return _ranked_by_awards(summary).filter(F.col("rank") <= top).select(
        "artist_sk", "artist_display_name", "awards", "first_award_year", "last_award_year",
        "spotify_track_count", F.lit(1).alias("in_spotify"), "rank",
    )


def top_awarded_all(bridge_table, fact_award, years, artists, top: int = 20,
                    placeholders=P.PLACEHOLDER_KEYS) -> DataFrame:
    eligible = artists.filter(~F.col("artist_bk").isin(*placeholders))
    summary = _award_summary(bridge_table, fact_award, years, ["artist_sk", "recognition_tier"]).join(
        eligible.select("artist_sk", "artist_display_name", "spotify_track_count", "from_spotify"), "artist_sk"
    )
    return _ranked_by_awards(summary).filter(F.col("rank") <= top).select(
        "artist_sk", "recognition_tier", "artist_display_name", "awards", "first_award_year", "last_award_year",
        "spotify_track_count", F.when(F.col("from_spotify"), F.lit(1)).otherwise(F.lit(0)).alias("in_spotify"),
        "rank",
    )


def missing_awarded_artists(prepared_awards: DataFrame) -> DataFrame:
    """Awarded artists without any catalogue listing, ranked by distinct awards (year and raw category)."""
    key = F.col("artist_key")
    missing = prepared_awards.filter(
        (F.col("match_method") == "none") & (F.col("spotify_track_count") == 0) & key.isNotNull() & ~is_placeholder(key)
    )
    return _ranked_by_awards(missing.groupBy("artist_key").agg(
        F.count_distinct("year", "category").alias("awards"),
        F.count(F.lit(1)).alias("award_rows"),
        F.min("year").cast("int").alias("first_award_year"),
        F.max("year").cast("int").alias("last_award_year"),
    )).select("artist_key", "awards", "award_rows", "first_award_year", "last_award_year", "rank")


def dedupe_impact(fact_track: DataFrame) -> DataFrame:
    statuses = F.array(
        F.when(F.col("is_primary_song") == 1, F.lit("with_dedupe")), F.lit("without_dedupe")
    )
    v = fact_track.withColumn("dedupe_status", F.explode(F.filter(statuses, lambda s: s.isNotNull())))
    grouped = v.groupBy("dedupe_status", "is_grammy_artist").agg(
        F.count(F.lit(1)).alias("n_tracks"), F.avg("popularity").alias("_mean")
    )
    return grouped.select(
        "dedupe_status", "is_grammy_artist", group_label(F.col("is_grammy_artist")).alias("artist_group"),
        "n_tracks", r(F.col("_mean"), 2).alias("mean_popularity"),
    )
