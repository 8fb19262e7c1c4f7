"""Star schema: dense surrogate keys, dimensions, facts, bridge, constraint
checks and the two presentation views.

Dense keys never use an unpartitioned window: rows are range-partitioned on
the business key, sorted within each partition and numbered there; a table of
per-partition counts (one row per partition, so its size is bounded by the
partition count) gives each partition its offset.  Keys are numbered before the
wide tables are built, which then carry them without another join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X

_LOW_BITS = (1 << 33) - 1


class LoadError(RuntimeError):
    """A star table cannot be published: unresolved keys or violated constraints."""


def dense_keys(df: DataFrame, order_cols: list[str], out: str,
               materialise: Callable[[DataFrame, str], DataFrame], label: str,
               partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = 1-based position of each row in ascending ``order_cols`` order.

    The range-partitioned, numbered table is materialised once, so sampled
    range bounds can never differ between the counts and the numbers.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (
        df.repartitionByRange(*([partitions] if partitions else []), *ordered)
        .sortWithinPartitions(*ordered)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = materialise(ranged, f"{label}_numbered")
    return with_positions(numbered, numbered, "_mid", out).drop("_mid")


def with_positions(df: DataFrame, numbered: DataFrame, row_id: str, out: str) -> DataFrame:
    """Adds ``out`` = 1-based position of the row that ``row_id`` names in the stored table ``numbered``.

    ``row_id`` was given to all rows of that table by ``monotonically_increasing_id`` when it was written.
    """
    pid = F.shiftright(F.col(row_id), 33)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", "_off")
    keyed = df.join(F.broadcast(offsets), pid == F.col("_pid"))
    return keyed.withColumn(
        out, (F.col("_off") + F.col(row_id).bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    ).drop("_pid", "_off")


def conformed_artist_keys(tracks: DataFrame, awards: DataFrame) -> DataFrame:
    return (
        tracks.select("artist_key").unionByName(awards.select("artist_key"))
        .filter(F.col("artist_key").isNotNull())
        .distinct()
        .withColumnRenamed("artist_key", "artist_bk")
    )


def artist_attributes(tracks: DataFrame, awards: DataFrame, bridge: DataFrame, profile: DataFrame,
                      keys: DataFrame | None = None) -> DataFrame:
    """Per artist key of either source, or per row of ``keys``: display name, counts and genre profile.

    The display name is that of the artist's listing with the smallest
    (track_id, track_genre, artist_position), nulls ordered last; rows are
    numbered in that order, but for those without a track id.
    """
    keys = conformed_artist_keys(tracks, awards) if keys is None else keys
    track_stats = tracks.groupBy("artist_key").agg(
        F.min(F.struct(F.col("track_id").isNull().alias("tn"), "track_artist_sk", "artist_display_name")).alias("_first"),
        F.count(F.lit(1)).alias("spotify_track_count"),
    )
    award_counts = (
        bridge.join(awards.select("source_row_number", "year", "category"), "source_row_number")
        .groupBy("artist_key")
        .agg(F.count_distinct(F.struct("year", "category")).alias("grammy_award_count"))
    )
    joined = (
        keys.join(track_stats, keys["artist_bk"] == track_stats["artist_key"], "left").drop("artist_key")
        .join(award_counts, keys["artist_bk"] == award_counts["artist_key"], "left").drop("artist_key")
        .join(profile, keys["artist_bk"] == profile["artist_key"], "left").drop("artist_key")
    )
    count = F.coalesce(F.col("spotify_track_count"), F.lit(0))
    return joined.select(
        *keys.columns,
        F.coalesce(F.col("_first.artist_display_name"), F.col("artist_bk")).alias("artist_display_name"),
        (count > 0).alias("from_spotify"),
        F.coalesce(F.col("grammy_award_count"), F.lit(0)).cast("int").alias("grammy_award_count"),
        count.cast("int").alias("spotify_track_count"),
        "dominant_genre", "dominant_genre_family",
        F.col("n_genres").cast("int").alias("n_genres"),
        F.coalesce(F.col("genre_tie"), F.lit(False)).alias("genre_tie"),
    )


DIM_ARTIST_COLUMNS = ("artist_sk", "artist_bk", "artist_display_name", "from_spotify", "grammy_award_count",
                      "spotify_track_count", "dominant_genre", "dominant_genre_family", "n_genres", "genre_tie")


def artist_keys(tracks: DataFrame, awards: DataFrame, materialise) -> DataFrame:
    """artist_bk -> artist_sk for the artists of both sources."""
    return dense_keys(conformed_artist_keys(tracks, awards), ["artist_bk"], "artist_sk", materialise, "artist_keys")


def dim_artist(keys, tracks, awards, bridge, profile) -> DataFrame:
    return artist_attributes(tracks, awards, bridge, profile, keys).select(*DIM_ARTIST_COLUMNS)


def dim_genre(tracks: DataFrame, materialise) -> DataFrame:
    genres = tracks.select(F.col("track_genre").alias("genre")).filter(F.col("genre").isNotNull()).distinct()
    genres = genres.withColumn("genre_family", X.genre_family(F.col("genre")))
    keyed = dense_keys(genres, ["genre"], "genre_sk", materialise, "dim_genre")
    return keyed.select("genre_sk", "genre", "genre_family")


def dim_year(awards: DataFrame) -> DataFrame:
    years = awards.select("year").filter(F.col("year").isNotNull()).distinct()
    return years.select(
        F.col("year").alias("year_sk"), "year", (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")
    )


def dim_award_category(awards: DataFrame, materialise) -> DataFrame:
    cats = awards.select("category").filter(F.col("category").isNotNull()).distinct()
    cats = cats.withColumn("category_clean", X.category_clean(F.col("category")))
    cats = cats.withColumn("category_family", X.category_family(F.col("category_clean")))
    keyed = dense_keys(cats, ["category"], "category_sk", materialise, "dim_award_category")
    return keyed.select("category_sk", "category", "category_clean", "category_family")


FACT_TRACK_COLUMNS = ("track_artist_sk", "track_id", "artist_sk", "genre_sk", "popularity", "danceability",
                      "energy", "valence", "acousticness", "speechiness", "is_grammy_artist",
                      "is_grammy_artist_strict", "song_key", "is_zero_popularity", "is_primary_song", "batch_id")


def fact_track_artist(tracks: DataFrame, batch_id: str) -> DataFrame:
    """One row per prepared track row, which carries its surrogate keys; fails when any lacks an artist or genre key."""
    unresolved = tracks.filter(F.col("artist_sk").isNull() | F.col("genre_sk").isNull()).count()
    if unresolved:
        raise LoadError(f"fact_track_artist: {unresolved} rows lack an artist or genre key")
    return tracks.withColumn("batch_id", F.lit(batch_id)).select(*FACT_TRACK_COLUMNS)


FACT_AWARD_COLUMNS = ("grammy_award_sk", "award_bk", "artist_sk", "year_sk", "category_sk", "title", "nominee",
                      "artist_credit", "workers", "winner_flag", "is_matched_spotify", "is_matched_strict",
                      "is_song_confirmed", "match_method", "recognition_tier", "batch_id")


def award_keys(awards: DataFrame, materialise) -> DataFrame:
    """award_bk -> grammy_award_sk (dense over the distinct business keys)."""
    bks = awards.select("award_bk").distinct()
    return dense_keys(bks, ["award_bk"], "grammy_award_sk", materialise, "award_keys")


def fact_grammy_award(awards, years, categories, artists, bk_keys, batch_id: str) -> DataFrame:
    """One row per prepared award; year and category must resolve, artist may be null."""
    joined = (
        awards.join(bk_keys, "award_bk", "left")
        .join(years.select(F.col("year").alias("_y"), "year_sk"), F.col("year") == F.col("_y"), "left")
        .join(categories.select(F.col("category").alias("_c"), "category_sk"), F.col("category") == F.col("_c"), "left")
        .join(artists.select("artist_bk", "artist_sk"), F.col("artist_key") == F.col("artist_bk"), "left")
    )
    return joined.select(
        "grammy_award_sk", "award_bk", "artist_sk", F.col("year_sk").cast("int").alias("year_sk"), "category_sk",
        "title", "nominee", F.col("artist").alias("artist_credit"), "workers", "winner_flag",
        "is_matched_spotify", "is_matched_strict", "is_song_confirmed", "match_method", "recognition_tier",
        F.lit(batch_id).alias("batch_id"),
    )


def check_award_fact_resolved(fact: DataFrame) -> None:
    unresolved = fact.filter(F.col("year_sk").isNull() | F.col("category_sk").isNull()).count()
    if unresolved:
        raise LoadError(f"fact_grammy_award: {unresolved} rows lack a year or category key")


BRIDGE_COLUMNS = ("grammy_award_sk", "artist_sk", "artist_position", "match_method", "recognition_tier", "batch_id")


def bridge_award_artist(bridge, bk_keys, artists, batch_id: str) -> DataFrame:
    joined = bridge.join(bk_keys, "award_bk", "left").join(
        artists.select("artist_bk", "artist_sk"), F.col("artist_key") == F.col("artist_bk"), "left"
    )
    return joined.select(
        "grammy_award_sk", "artist_sk", "artist_position", "match_method", "recognition_tier",
        F.lit(batch_id).alias("batch_id"),
    )


def check_bridge(bridge_table: DataFrame) -> None:
    row = bridge_table.agg(
        F.count_if(F.col("grammy_award_sk").isNull() | F.col("artist_sk").isNull()).alias("unresolved"),
        (F.count(F.lit(1)) - F.count_distinct("grammy_award_sk", "artist_sk")).alias("repeated"),
    ).first()
    if row["unresolved"] or row["repeated"]:
        raise LoadError(
            f"bridge_award_artist: {row['unresolved']} unresolved keys, {row['repeated']} repeated pairs"
        )


# ---------------------------------------------------------------- constraints

def _violations(table: str, constraint: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"),
                        F.col("v").cast("bigint").alias("violations"))


def _dup_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose key value occurs more than once (all of them counted)."""
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))


def _null_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.agg(F.count_if(cond).alias("v"))


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    keys = child.select(F.col(fk).alias("_k")).filter(F.col("_k").isNotNull())
    missing = keys.join(parent.select(F.col(pk).alias("_k")), "_k", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("v"))


def _not_flag(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        bad = F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
        cond = bad if cond is None else cond | bad
    return df.agg(F.count_if(cond).alias("v"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per schema constraint with the number of offending rows."""
    a, g, y, c = tables["dim_artist"], tables["dim_genre"], tables["dim_year"], tables["dim_award_category"]
    ft, fa, b = tables["fact_track_artist"], tables["fact_grammy_award"], tables["bridge_award_artist"]
    checks = [
        ("dim_artist", "pk artist_sk unique", _dup_rows(a, ["artist_sk"])),
        ("dim_artist", "unique artist_bk", _dup_rows(a, ["artist_bk"])),
        ("dim_artist", "not null artist_sk, artist_bk, artist_display_name, from_spotify",
         _null_rows(a, ["artist_sk", "artist_bk", "artist_display_name", "from_spotify"])),
        ("dim_genre", "pk genre_sk unique", _dup_rows(g, ["genre_sk"])),
        ("dim_genre", "unique genre", _dup_rows(g, ["genre"])),
        ("dim_genre", "not null genre_sk, genre, genre_family", _null_rows(g, ["genre_sk", "genre", "genre_family"])),
        ("dim_year", "pk year_sk unique", _dup_rows(y, ["year_sk"])),
        ("dim_year", "not null year_sk, year, decade", _null_rows(y, ["year_sk", "year", "decade"])),
        ("dim_year", "year within 1958-2100", y.agg(F.count_if(~F.col("year").between(1958, 2100)).alias("v"))),
        ("dim_award_category", "pk category_sk unique", _dup_rows(c, ["category_sk"])),
        ("dim_award_category", "unique category", _dup_rows(c, ["category"])),
        ("dim_award_category", "not null category_sk, category", _null_rows(c, ["category_sk", "category"])),
        ("dim_award_category", "category non-empty", c.agg(F.count_if(X.ws_trim(F.col("category")) == "").alias("v"))),
        ("fact_track_artist", "pk track_artist_sk unique", _dup_rows(ft, ["track_artist_sk"])),
        ("fact_track_artist", "not null keys", _null_rows(ft, ["track_artist_sk", "artist_sk", "genre_sk", "batch_id"])),
        ("fact_track_artist", "not null track_id, popularity and flags",
         _null_rows(ft, ["track_id", "popularity", "is_grammy_artist", "is_grammy_artist_strict", "is_zero_popularity",
                         "is_primary_song"])),
        ("fact_track_artist", "fk artist_sk", _orphans(ft, "artist_sk", a, "artist_sk")),
        ("fact_track_artist", "fk genre_sk", _orphans(ft, "genre_sk", g, "genre_sk")),
        ("fact_track_artist", "flags in {0,1}",
         _not_flag(ft, ["is_grammy_artist", "is_grammy_artist_strict", "is_zero_popularity", "is_primary_song"])),
        ("fact_grammy_award", "pk grammy_award_sk unique", _dup_rows(fa, ["grammy_award_sk"])),
        ("fact_grammy_award", "unique award_bk", _dup_rows(fa, ["award_bk"])),
        ("fact_grammy_award", "not null keys",
         _null_rows(fa, ["grammy_award_sk", "award_bk", "year_sk", "category_sk", "batch_id"])),
        ("fact_grammy_award", "not null match outcome, tier and flags",
         _null_rows(fa, ["match_method", "recognition_tier", "winner_flag", "is_matched_spotify", "is_matched_strict",
                         "is_song_confirmed"])),
        ("fact_grammy_award", "fk artist_sk", _orphans(fa, "artist_sk", a, "artist_sk")),
        ("fact_grammy_award", "fk year_sk", _orphans(fa, "year_sk", y, "year_sk")),
        ("fact_grammy_award", "fk category_sk", _orphans(fa, "category_sk", c, "category_sk")),
        ("fact_grammy_award", "flags in {0,1}",
         _not_flag(fa, ["winner_flag", "is_matched_spotify", "is_matched_strict", "is_song_confirmed"])),
        ("bridge_award_artist", "pk (grammy_award_sk, artist_sk) unique", _dup_rows(b, ["grammy_award_sk", "artist_sk"])),
        ("bridge_award_artist", "not null keys", _null_rows(b, ["grammy_award_sk", "artist_sk", "batch_id"])),
        ("bridge_award_artist", "fk grammy_award_sk", _orphans(b, "grammy_award_sk", fa, "grammy_award_sk")),
        ("bridge_award_artist", "fk artist_sk", _orphans(b, "artist_sk", a, "artist_sk")),
    ]
    out = None
    for table, name, count in checks:
        row = _violations(table, name, count)
        out = row if out is None else out.unionByName(row)
    return out


# ----------------------------------------------------------------------- views

def track_fact_view(fact: DataFrame, genres: DataFrame, artists: DataFrame) -> DataFrame:
    joined = fact.join(genres, "genre_sk").join(artists.select("artist_sk", "artist_display_name"), "artist_sk")
    return joined.select(
        "track_artist_sk", "track_id", "artist_sk", "artist_display_name", "genre_sk", "genre", "genre_family",
        "popularity", "is_grammy_artist", "is_grammy_artist_strict", "is_primary_song", "is_zero_popularity",
    )


def award_fact_view(fact: DataFrame, years: DataFrame, categories: DataFrame, artists: DataFrame) -> DataFrame:
    joined = (
        fact.join(years, "year_sk")
        .join(categories, "category_sk")
        .join(artists.select("artist_sk", "artist_display_name"), "artist_sk", "left")
    )
    name = F.when(F.col("artist_sk").isNull() | F.col("artist_display_name").isNull(),
                  F.lit(P.UNMATCHED_ARTIST_NAME)).otherwise(F.col("artist_display_name"))
    return joined.select(
        "grammy_award_sk", "award_bk", "year", "decade", "category", "category_clean", "category_family",
        "artist_sk", name.alias("artist_name"), "match_method", "recognition_tier", "winner_flag",
    )
