"""Catalogue and award preparation: keyless drop, keep-first dedupe, credit
explode, outlier flags, canonical-song flag, business keys, dominant genre.

Grouping steps aggregate with partial (map-side) combination and carry whole
rows as ``min(struct(...))`` so a hot key never lands as one large group in a
single task; flags are attached back by the unique row identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X
from encore.functions.fold import fold_lower, fold_lower_array
from encore.session import by_shuffle


def is_keyless(artists: F.Column) -> F.Column:
    return X.is_blank(artists)


def keyless_summary(raw_catalogue: DataFrame) -> DataFrame:
    """One row: all lines, keyless lines, kept lines."""
    keyless = is_keyless(F.col("artists"))
    return raw_catalogue.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(keyless).alias("dropped_keyless"),
        F.count_if(~keyless).alias("kept_rows"),
    )


def drop_keyless(raw_catalogue: DataFrame) -> DataFrame:
    """Lines that credit at least one non-blank artist text."""
    return raw_catalogue.filter(~is_keyless(F.col("artists")))


def keep_first(kept: DataFrame, keys: tuple[str, ...] = ("track_id", "track_genre"),
               order: str = "source_row_index") -> DataFrame:
    """One line per key, the one with the smallest ``order`` value.

    Adds ``dropped_duplicates`` = lines in the group minus one.  Null keys form
    one group each.  The winner travels as ``min(struct(order, ...))``.
    """
    others = [c for c in kept.columns if c not in keys and c != order]
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_w")
    grouped = kept.groupBy(*keys).agg(winner, (F.count(F.lit(1)) - 1).alias("dropped_duplicates"))
    return grouped.select(
        *keys, F.col(f"_w.{order}").alias(order), *[F.col(f"_w.{c}").alias(c) for c in others],
        "dropped_duplicates",
    )


def track_order() -> list[F.Column]:
    """How the rows of the track fact are ordered; those of one listing follow by artist key and position."""
    return [F.col("track_id").asc_nulls_first(), F.col("track_genre").asc_nulls_last()]


def keep_first_in_order(kept: DataFrame) -> DataFrame:
    """The lines of ``keep_first``, dealt over partitions by track and genre in ascending order.

    One shuffle both finds the first lines and orders them as in ``track_order``.  Lines without a track id can be many
    of one key, so they are thinned out before it.
    """
    nameless = keep_first(kept.filter(F.col("track_id").isNull())).select(*kept.columns)
    placed = kept.filter(F.col("track_id").isNotNull()).unionByName(nameless).repartitionByRange(*track_order())
    return keep_first(placed).drop("dropped_duplicates")


def outlier_flags(df: DataFrame) -> DataFrame:
    """Adds the duration in minutes and four 0/1 flags; values stay as they are."""
    def flag(cond: F.Column) -> F.Column:
        return F.when(cond, F.lit(1)).otherwise(F.lit(0))

    from encore.sources.extract import duration_minutes

    return df.withColumns({
        "duration_min": duration_minutes(F.col("duration_ms")),
        "is_zero_popularity": flag(F.col("popularity") == 0),
        "is_outlier_duration": flag((F.col("duration_ms") == 0) | (F.col("duration_ms") > 600000)),
        "is_outlier_loudness": flag(F.col("loudness") > 0),
        "is_outlier_tempo": flag(F.col("tempo") <= 0),
    })


def explode_credits(listings: DataFrame, credit: str = "artists", sep: str = ";", match_keys: bool = False) -> DataFrame:
    """One row per named artist of each listing's credit.

    Adds ``artist_display_name``, ``artist_key`` (the display key),
    ``artist_position`` (1-based among kept parts), ``artist_total`` and
    ``names_again`` (1 if the credit names the artist before, else 0); with
    ``match_keys`` also the match keys ``title_key`` and ``name_key`` of the
    title and the artist name.  Title and names are folded together as one
    array before the explode, so positions come from the array itself, no
    window or shuffle is needed, and texts go to Python once.
    """
    title = F.col("track_name") if match_keys else F.lit(None).cast("string")
    texts = F.transform(F.concat(F.array(title), F.split(F.col(credit), sep, -1)), lambda t: X.ws_trim(t))
    folded = listings.withColumn("_texts", texts).withColumn(
        "_folded", fold_lower_array(F.col("_texts"), F.concat_ws("", title, F.col(credit)))
    )
    tidied = folded.withColumn("_tidy", F.transform("_folded", lambda f: X.tidy_name(f)))
    parts = F.slice(F.arrays_zip("_texts", "_folded", "_tidy"), F.lit(2), F.size("_texts"))
    named = F.filter(
        F.transform(parts, lambda p: F.struct(
            X.tidy_name(p["_texts"]).alias("display"), X.display_key_of_tidy(p["_texts"], p["_tidy"]).alias("key"),
            p["_folded"].alias("folded"),
        )),
        lambda s: s["key"].isNotNull() & (s["key"] != "") & s["display"].isNotNull() & (s["display"] != ""),
    )
    pairs = F.transform("_named", lambda s, i: F.struct(
        s["display"].alias("display"), s["key"].alias("key"), s["folded"].alias("folded"),
        (F.array_position(F.col("_named.key"), s["key"]) <= i).cast("int").alias("again"),
    ))
    keys = {"title_key": X.match_key_of_folded(F.col("_folded")[0])} if match_keys else {}
    staged = tidied.withColumns({"_named": named, **keys}).withColumn("_pairs", pairs) \
        .select(*listings.columns, *keys, "_pairs", F.size("_pairs").alias("artist_total"))
    # the outer form adds no filter on the array, which would fold every credit a second time
    exploded = staged.select("*", F.posexplode_outer("_pairs").alias("_pos", "_pair")).filter(F.col("_pos").isNotNull())
    return exploded.select(
        *listings.columns,
        (F.col("_pos") + 1).cast("int").alias("artist_position"),
        F.col("artist_total").cast("int").alias("artist_total"),
        F.col("_pair.display").alias("artist_display_name"),
        F.col("_pair.key").alias("artist_key"),
        F.col("_pair.again").alias("names_again"),
        *([*keys, X.match_key_of_folded(F.col("_pair.folded")).alias("name_key")] if match_keys else []),
    )


def with_match_keys(exploded: DataFrame) -> DataFrame:
    """Replaces ``name_key`` by the song key and the match key of the artist key.

    An artist key is a folded name without outer punctuation, so both have one match key, unless the key stands for
    various artists.
    """
    various = F.col("artist_key") == P.VARIOUS_ARTISTS
    return exploded.withColumns({
        "artist_match_key": F.when(various, F.lit(P.VARIOUS_ARTISTS)).otherwise(F.col("name_key")),
        "song_key": F.concat(F.coalesce(F.col("title_key"), F.lit("")), F.lit("|"), F.coalesce(F.col("name_key"), F.lit(""))),
    }).drop("name_key")


def song_key(title: F.Column, display_name: F.Column) -> F.Column:
    """Match key of the title, '|', match key of the artist name; nulls as empty."""
    return F.concat(
        F.coalesce(X.match_key(title), F.lit("")), F.lit("|"),
        F.coalesce(X.match_key(display_name), F.lit("")),
    )


def primary_song_flags(exploded: DataFrame, in_order: bool = False) -> DataFrame:
    """``song_key`` and ``is_primary_song`` for each exploded row; no row dropped.

    The winner of each (song_key, artist_key) group is the highest popularity
    (null lowest), then smallest track_id, track_genre, artist_position.  It is
    found by a partially aggregated ``min(struct)`` and attached back by
    ``row_id`` or, without that column, by the row identity (track_id,
    track_genre, artist_position), unique after the keep-first dedupe and
    compared null-safely.  With ``in_order``, row numbers follow ``track_order``
    and decide between equally popular rows in place of those columns.
    """
    keyed = exploded if "song_key" in exploded.columns else exploded.withColumn(
        "song_key", song_key(F.col("track_name"), F.col("artist_display_name"))
    )
    numbered = "row_id" in keyed.columns
    popularity = F.coalesce(-F.col("popularity").cast("bigint"), F.lit(1 << 40)).alias("p")
    rank = F.struct(popularity, F.col("track_id").isNull().alias("tn"), "row_id") if in_order else F.struct(
        popularity,
        F.col("track_id").isNull().alias("tn"), F.col("track_id").alias("t"),
        F.col("track_genre").isNull().alias("gn"), F.col("track_genre").alias("g"),
        F.col("artist_position").alias("a"), *(["row_id"] if numbered else []),
    )
    if numbered:
        winners = keyed.groupBy("song_key", "artist_key").agg(F.min(rank).alias("_w"))
        marked = keyed.join(by_shuffle(winners.select("_w.row_id", F.lit(1).alias("is_primary_song"))), "row_id", "left")
        return marked.withColumn("is_primary_song", F.coalesce(F.col("is_primary_song"), F.lit(0)))
    winners = (
        keyed.groupBy("song_key", "artist_key")
        .agg(F.min(rank).alias("_w"))
        .select(F.col("_w.t").alias("_t"), F.col("_w.g").alias("_g"), F.col("_w.a").alias("_a"),
                F.lit(1).alias("is_primary_song"))
    )
    same_row = (
        keyed["track_id"].eqNullSafe(winners["_t"]) & keyed["track_genre"].eqNullSafe(winners["_g"])
        & (keyed["artist_position"] == winners["_a"])
    )
    return (
        keyed.join(winners, same_row, "left").drop("_t", "_g", "_a")
        .withColumn("is_primary_song", F.coalesce(F.col("is_primary_song"), F.lit(0)))
    )


def award_business_key(awards: DataFrame) -> DataFrame:
    """Adds ``award_bk`` (year|category|nominee|artist, nulls empty) and ``winner_flag``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("year", "category", "nominee", "artist")]
    flag = F.when(F.lower(X.ws_trim(F.col("winner"))) == "true", F.lit(1)).otherwise(F.lit(0))
    return awards.withColumns({"award_bk": F.concat_ws("|", *parts), "winner_flag": flag})


def dominant_genre(tracks: DataFrame) -> DataFrame:
    """Per artist: dominant genre of its primary rows, family, genre count, tie flag.

    Votes are rows per (artist, genre); ties go to the higher mean popularity,
    then the smaller genre text.  ``genre_tie`` is true when the top row count
    is shared.  Rows without a genre do not vote.
    """
    votes = (
        tracks.filter((F.col("is_primary_song") == 1) & F.col("track_genre").isNotNull())
        .groupBy("artist_key", "track_genre")
        .agg(F.count(F.lit(1)).alias("n_tracks"), F.avg("popularity").alias("mean_popularity"))
    )
    by_artist = Window.partitionBy("artist_key")
    ranked = votes.withColumn("_max", F.max("n_tracks").over(by_artist))
    order = F.struct(
        (-F.col("n_tracks")).alias("n"), F.col("mean_popularity").isNull().alias("mn"),
        (-F.col("mean_popularity")).alias("m"), F.col("track_genre").alias("g"),
    )
    profile = ranked.groupBy("artist_key").agg(
        F.min(order).alias("_top"),
        F.count(F.lit(1)).alias("n_genres"),
        F.count_if(F.col("n_tracks") == F.col("_max")).alias("_at_top"),
    )
    return profile.select(
        "artist_key",
        F.col("_top.g").alias("dominant_genre"),
        X.genre_family(F.col("_top.g")).alias("dominant_genre_family"),
        F.col("n_genres").cast("bigint").alias("n_genres"),
        (F.col("_at_top") > 1).alias("genre_tie"),
    )


def fold_title_key(title: F.Column) -> F.Column:
    """Match key of a song title (used to confirm award nominees)."""
    return X.match_key(title)


__all__ = [
    "keyless_summary", "drop_keyless", "keep_first", "outlier_flags", "explode_credits",
    "song_key", "primary_song_flags", "award_business_key", "dominant_genre", "fold_lower",
]
