"""Integration metrics of a batch and the batch-log operators.

All metrics are single-pass aggregates; one-row results are combined with
one-row cross joins, which never multiply data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X


def _pct4(part: F.Column, whole: F.Column) -> F.Column:
    """100 x part / whole, half to even at 4 places, 0 when whole is 0."""
    return F.coalesce(F.bround(F.try_divide(F.lit(100.0) * part, whole), 4), F.lit(0.0))


def song_confirmation_rate(prepared_awards: DataFrame) -> DataFrame:
    song = prepared_awards.filter(X.is_song_type_category(F.col("category_clean")))
    agg = song.agg(
        F.count(F.lit(1)).alias("song_type_rows"),
        F.count_if(F.col("is_matched_spotify") == 1).alias("song_type_matched_rows"),
        F.count_if(F.col("is_song_confirmed") == 1).alias("song_confirmed_rows"),
    )
    return agg.withColumn(
        "song_confirmation_rate_pct", _pct4(F.col("song_confirmed_rows"), F.col("song_type_matched_rows"))
    )


def batch_metrics(raw_catalogue: DataFrame, raw_awards: DataFrame, deduped: DataFrame,
                  prepared_tracks: DataFrame, prepared_awards: DataFrame, bridge: DataFrame,
                  profile: DataFrame) -> DataFrame:
    """The one-row metrics table the prepared gate reads."""
    keyless = X.is_blank(F.col("artists"))
    cat = raw_catalogue.agg(F.count(F.lit(1)).alias("rows_spotify_raw"),
                            F.count_if(keyless).alias("rows_dropped_missing_artist"))
    dup = deduped.agg(F.coalesce(F.sum("dropped_duplicates"), F.lit(0)).cast("bigint")
                      .alias("rows_dropped_duplicate_grain"))
    # listings are unique here, so only one credit can name an artist twice for the same track and genre
    grains = prepared_tracks.agg(F.coalesce(F.sum("names_again"), F.lit(0)).cast("bigint").alias("duplicate_grain_rows"))
    tracks = prepared_tracks.agg(
        F.count(F.lit(1)).alias("fact_track_rows"),
        F.avg("is_zero_popularity").alias("_zero"),
        F.count_if(F.col("is_primary_song") == 1).alias("primary_song_rows"),
    )
    raw = raw_awards.agg(F.count(F.lit(1)).alias("rows_grammy_raw"))
    awards = prepared_awards.agg(
        F.count(F.lit(1)).alias("_awards"),
        F.count_if(F.col("is_matched_spotify") == 1).alias("_matched"),
        F.count_if(F.col("is_matched_strict") == 1).alias("_strict"),
        F.count_if(F.col("artist_key").isNotNull() & (F.col("is_matched_spotify") == 0)).alias("unmatched_artist_rows"),
        F.count_if((F.col("recognition_tier") == "C") & (F.col("is_matched_spotify") == 1)).alias("_tier_c"),
    )
    ties = profile.agg(F.count(F.lit(1)).alias("_artists"), F.count_if(F.col("genre_tie")).alias("_ties"))
    links = bridge.agg(F.count(F.lit(1)).alias("bridge_rows"))
    conf = song_confirmation_rate(prepared_awards).select("song_confirmation_rate_pct")
    row = cat.crossJoin(raw).crossJoin(awards).crossJoin(dup).crossJoin(tracks).crossJoin(grains).crossJoin(ties) \
        .crossJoin(links).crossJoin(conf)
    return row.select(
        "rows_spotify_raw", "rows_grammy_raw", "rows_dropped_missing_artist", "rows_dropped_duplicate_grain",
        "fact_track_rows", "duplicate_grain_rows",
        _pct4(F.col("_matched"), F.col("_awards")).alias("grammy_match_rate_pct"),
        _pct4(F.col("_strict"), F.col("_awards")).alias("grammy_match_rate_strict_pct"),
        "unmatched_artist_rows", "song_confirmation_rate_pct",
        _pct4(F.col("_ties"), F.col("_artists")).alias("genre_tie_share_pct"),
        _pct4(F.col("_tier_c"), F.col("_matched")).alias("tier_c_share_pct"),
        F.coalesce(F.bround(F.lit(100.0) * F.col("_zero"), 4), F.lit(0.0)).alias("zero_popularity_share_pct"),
        "bridge_rows", "primary_song_rows",
    )


def method_tier_distribution(prepared_awards: DataFrame) -> DataFrame:
    """Counts over the fixed method and tier domains, absent values as 0."""
    spark = prepared_awards.sparkSession
    domain = spark.createDataFrame(
        [("method", v) for v in P.MATCH_METHODS] + [("tier", v) for v in P.RECOGNITION_TIERS],
        "dimension string, value string",
    )
    counts = prepared_awards.select(
        F.explode(F.array(
            F.struct(F.lit("method").alias("dimension"), F.col("match_method").alias("value")),
            F.struct(F.lit("tier").alias("dimension"), F.col("recognition_tier").alias("value")),
        )).alias("d")
    ).groupBy("d.dimension", "d.value").agg(F.count(F.lit(1)).alias("rows"))
    total = prepared_awards.agg(F.count(F.lit(1)).alias("_total"))
    joined = F.broadcast(domain).join(counts, ["dimension", "value"], "left").crossJoin(total)
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select("dimension", "value", rows.alias("rows"), _pct4(rows, F.col("_total")).alias("share_pct"))


def match_rate_by_decade(prepared_awards: DataFrame) -> DataFrame:
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    grouped = prepared_awards.filter(F.col("year").isNotNull()).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_matched_spotify") == 1).alias("matched")
    )
    return grouped.withColumn("match_rate_pct", _pct4(F.col("matched"), F.col("rows")))


def artist_key_overlap(prepared_tracks: DataFrame, bridge: DataFrame) -> DataFrame:
    cat = prepared_tracks.select("artist_key").filter(F.col("artist_key").isNotNull()).distinct() \
        .withColumn("_c", F.lit(1))
    awd = bridge.select("artist_key").filter(F.col("artist_key").isNotNull()).distinct().withColumn("_a", F.lit(1))
    both = cat.join(awd, "artist_key", "full")
    return both.agg(
        F.count_if(F.col("_c") == 1).alias("catalogue_keys"),
        F.count_if(F.col("_a") == 1).alias("award_keys"),
        F.count_if((F.col("_c") == 1) & (F.col("_a") == 1)).alias("both_keys"),
        F.count(F.lit(1)).alias("either_keys"),
    )


def artist_key_collisions(exploded: DataFrame, prepared_awards: DataFrame) -> DataFrame:
    pairs = exploded.select("artist_key", F.col("artist_display_name").alias("spelling")).unionByName(
        prepared_awards.select("artist_key", F.col("artist").alias("spelling"))
    ).filter(F.col("artist_key").isNotNull() & F.col("spelling").isNotNull()).distinct()
    per_key = pairs.groupBy("artist_key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count_if(F.col("n") >= 2).alias("colliding_keys"))


# ----------------------------------------------------------------- batch log

LOG_COLUMNS = ("batch_id", "dag_id", "run_id", "strategy", "target_rows_before", "target_rows_after", "status",
               "started_at", "finished_at", "notes")


def fold_batch_log(writes: DataFrame) -> DataFrame:
    """One row per batch_id: the write with the greatest logged_at wins."""
    return _last_writes(writes).select(*LOG_COLUMNS)


def _last_writes(writes: DataFrame) -> DataFrame:
    others = [c for c in LOG_COLUMNS if c != "batch_id"]
    last = writes.groupBy("batch_id").agg(F.max(F.struct("logged_at", *others)).alias("_w"))
    return last.select("batch_id", *[F.col(f"_w.{c}").alias(c) for c in (*others, "logged_at")])


def upsert_batch_log(log: DataFrame | None, writes: DataFrame) -> DataFrame:
    """Fold new writes into the log, which keeps ``logged_at``, so that writes in any order give one table."""
    columns = [*LOG_COLUMNS, "logged_at"]
    return _last_writes(writes if log is None else log.select(*columns).unionByName(writes.select(*columns)))


def _rate_from_notes(notes: F.Column) -> F.Column:
    raw = F.coalesce(F.get_json_object(notes, "$.match_rate_pct"), F.get_json_object(notes, "$.grammy_match_rate_pct"))
    return raw.try_cast("double")


def as_fraction(rate: F.Column) -> F.Column:
    """Rates above 1 are percents."""
    return F.when(rate > 1, rate / 100.0).otherwise(rate)


def last_successful(log: DataFrame) -> DataFrame:
    """The 'success' row with the latest finished_at (ties: greatest batch_id); empty if none."""
    cols = [c for c in log.columns if c not in ("finished_at", "batch_id")]
    best = log.filter(F.col("status") == "success").agg(
        F.max(F.struct("finished_at", "batch_id", *cols)).alias("_b")
    )
    return best.filter(F.col("_b").isNotNull()).select(
        F.col("_b.batch_id").alias("batch_id"), F.col("_b.finished_at").alias("finished_at"),
        *[F.col(f"_b.{c}").alias(c) for c in cols],
    )


def match_rate_regression(current_rate_pct: DataFrame, log: DataFrame, min_rate: float = 0.40,
                          max_drop: float = 0.02) -> DataFrame:
    """One row: current and previous rate, drop, success and severity."""
    prev = last_successful(log).select(as_fraction(_rate_from_notes(F.col("notes"))).alias("previous_rate"))
    prev_one = prev.agg(F.max("previous_rate").alias("previous_rate"))
    cur = current_rate_pct.select(as_fraction(F.col("grammy_match_rate_pct").cast("double")).alias("current_rate"))
    row = cur.crossJoin(prev_one).withColumn("drop", F.col("previous_rate") - F.col("current_rate"))
    ok = (F.col("current_rate") >= F.lit(min_rate)) & (
        F.col("previous_rate").isNull() | (F.col("drop") <= F.lit(max_drop))
    )
    return row.select("current_rate", "previous_rate", "drop", ok.alias("success"),
                      F.when(ok, F.lit("pass")).otherwise(F.lit("warning")).alias("severity"))
