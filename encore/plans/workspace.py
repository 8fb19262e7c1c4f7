"""One batch's tables, built lazily from a folder of raw tables.

Each stage is built once per workspace and materialised as Parquet in the
session's shared scratch area, so the many reports that read the prepared and
star tables share one computation and never re-run the matching cascade.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import presets as P
from encore.functions import text as X
from encore.operators import prepare, resolve, star
from encore.session import Scratch, run_concurrently, spread
from encore.sources import extract

_WORKSPACES: dict[tuple, "Workspace"] = {}
_WORKSPACES_LOCK = threading.Lock()


def _source_state(spark: SparkSession, source_dir: str) -> int:
    """Changes whenever a file under ``source_dir`` is added, removed or written again."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = set()
    while files.hasNext():
        file = files.next()
        found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(frozenset(found))


class stage:
    """A lazily built, memoised workspace table; safe to request from several threads.

    Each stage has its own lock, so independent stages build concurrently
    while a stage requested twice is built once.  Stages form a DAG, so the
    per-stage locks cannot deadlock.
    """

    def __init__(self, build: Callable[[Any], DataFrame]):
        self.build = build
        self.name = build.__name__
        self.__doc__ = build.__doc__

    def __set_name__(self, owner, name):
        self.name = name

    def __get__(self, ws, owner=None):
        if ws is None:
            return self
        if ws.prepared_by and self.name not in OF_A_BATCH:
            return getattr(ws.prepared_by, self.name)
        with ws._locks_guard:
            lock = ws._locks.setdefault(self.name, threading.Lock())
        with lock:
            if self.name not in ws._built:
                ws._built[self.name] = self.build(ws)
            return ws._built[self.name]


class Workspace:
    """Raw, prepared and star tables of one batch over ``source_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, batch_id: str = "batch-1",
                 enable_fuzzy: bool = False, fuzzy_threshold: float = 95.0,
                 inputs: dict[str, DataFrame] | None = None):
        self.inputs = inputs or {}  # tables that take the place of those in the folder
        self.prepared_by: Workspace | None = None
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.batch_id = batch_id
        self.enable_fuzzy = enable_fuzzy
        self.fuzzy_threshold = fuzzy_threshold
        self.scratch = Scratch(spark, "batch")
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str, batch_id: str = "batch-1",
           enable_fuzzy: bool = False) -> "Workspace":
        """The session's shared workspace for these sources and options."""
        state = _source_state(spark, source_dir)
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"), state, batch_id, enable_fuzzy)
        with _WORKSPACES_LOCK:
            if key not in _WORKSPACES:
                _WORKSPACES[key] = cls(spark, source_dir, batch_id, enable_fuzzy)
            return _WORKSPACES[key]

    def for_batch(self, batch_id: str) -> "Workspace":
        """Another batch over the same sources and options: it shares all tables but those that carry the batch's name."""
        other = Workspace(self.spark, self.source_dir, batch_id, self.enable_fuzzy, self.fuzzy_threshold, self.inputs)
        other.prepared_by = self
        return other

    def materialise(self, df: DataFrame, name: str) -> DataFrame:
        return self.scratch.materialise(df, name, "zstd")

    def table(self, name: str) -> DataFrame:
        if name in self.inputs:
            return self.inputs[name]
        return extract.read_table(self.spark, self.source_dir, name)

    # ------------------------------------------------------------------ raw
    @stage
    def listings(self) -> DataFrame:
        return self.table("catalogue_listings")

    @stage
    def nominations(self) -> DataFrame:
        return self.table("award_nominations")

    @stage
    def raw_catalogue(self) -> DataFrame:
        return extract.catalogue_extract(self.listings)

    @stage
    def raw_awards(self) -> DataFrame:
        """Raw awards contract plus ``source_row_number`` as row identity."""
        return extract.awards_with_identity(self.nominations)

    @stage
    def spread_awards(self) -> DataFrame:
        """Raw awards spread over all cores for the text parsing of the cascade."""
        return spread(self.raw_awards)

    # ------------------------------------------------------------- prepared
    @stage
    def kept_listings(self) -> DataFrame:
        return prepare.drop_keyless(self.raw_catalogue)

    @stage
    def deduped_listings(self) -> DataFrame:
        """Keep-first listings; not written out, since only counts and single
        reports read them and column pruning keeps those cheap."""
        return prepare.keep_first(self.kept_listings.select(*LISTING_COLUMNS))

    @stage
    def exploded(self) -> DataFrame:
        """Kept listings, one row per credited artist, with the outlier flags; row numbers follow the track fact's order."""
        first = prepare.keep_first_in_order(self.kept_listings.select(*LISTING_COLUMNS))
        listings = prepare.outlier_flags(first.drop("album_name")).drop("duration_ms", "loudness", "tempo")
        credited = prepare.explode_credits(listings, match_keys=True).drop("artists", "track_name") \
            .sortWithinPartitions(*prepare.track_order(), "artist_key", "artist_position")
        return self.materialise(prepare.with_match_keys(credited).withColumn("row_id", F.monotonically_increasing_id()),
                                "exploded")

    @stage
    def index(self) -> DataFrame:
        return self.materialise(resolve.name_index(self.exploded), "name_index")

    @stage
    def award_labels(self) -> DataFrame:
        """Clean label and family of each distinct category, so that the rules run once per category, not per award."""
        labels = self.raw_awards.select(F.col("category").alias("_label")).distinct()
        clean = labels.withColumn("category_clean", X.category_clean(F.col("_label")))
        return self.materialise(clean.withColumn("category_family", X.category_family(F.col("category_clean"))),
                                "award_labels")

    @stage
    def awards_keyed(self) -> DataFrame:
        """Raw awards with business key, winner flag, cleaned category and family."""
        keyed = prepare.award_business_key(self.raw_awards)
        same = F.col("category").eqNullSafe(F.col("_label"))
        return keyed.join(self.award_labels, same).drop("_label")

    @stage
    def award_texts(self) -> DataFrame:
        return self.materialise(resolve.award_texts(self.spread_awards), "award_texts")

    @stage
    def cascade(self) -> DataFrame:
        return self.materialise(
            resolve.match_cascade(self.raw_awards, self.index, self.enable_fuzzy, self.fuzzy_threshold,
                                  texts=self.award_texts),
            "cascade",
        )

    @stage
    def matched_awards(self) -> DataFrame:
        """Awards with the cascade outcome and recognition tier."""
        joined = self.awards_keyed.join(self.cascade, "source_row_number")
        tier = X.recognition_tier(F.col("match_method"), F.col("artist_source"), F.col("category"),
                                  F.col("category_family"))
        return joined.withColumn("recognition_tier", tier)

    @stage
    def bridge(self) -> DataFrame:
        return self.materialise(resolve.bridge(self.matched_awards), "bridge")

    @stage
    def prepared_tracks(self) -> DataFrame:
        """Credited listings with all flags and their surrogate keys.

        Flags and artists are looked up by row number, so whole rows are dealt out once, also for the track fact.
        """
        flagged = prepare.primary_song_flags(self.exploded, in_order=True)
        recognised = resolve.recognition_flags(flagged, self.bridge, self.exploded.select("row_id", "artist_key"),
                                               self.artist_keys.withColumnRenamed("artist_bk", "artist_key"))
        numbered = star.with_positions(recognised, self.exploded, "row_id", "track_artist_sk")
        genres = self.dim_genre.select(F.col("genre").alias("track_genre"), "genre_sk")
        full = numbered.join(genres, "track_genre", "left").withColumn("genre_family", X.genre_family(F.col("track_genre")))
        return self.materialise(full.select(*PREPARED_TRACK_COLUMNS, "names_again", *P.AUDIO_FEATURES, "track_artist_sk",
                                            "artist_sk", "genre_sk"), "prepared_tracks")

    @stage
    def prepared_awards(self) -> DataFrame:
        confirmed = resolve.song_confirmation(self.cascade, self.raw_awards, self.exploded)
        presence = resolve.catalogue_presence(self.cascade.select("source_row_number", "artist_key"), self.exploded)
        full = (
            self.matched_awards.join(confirmed, "source_row_number")
            .join(presence.drop("artist_key"), "source_row_number")
        )
        return self.materialise(full.select(*PREPARED_AWARD_COLUMNS, "matched_keys", "workers_credit",
                                            "candidate_key", "title", "published_at", "updated_at", "winner"),
                                "prepared_awards")

    @stage
    def batch_metrics(self) -> DataFrame:
        """The one-row integration metrics of the batch, written once."""
        from encore.operators import metrics

        return self.materialise(
            metrics.batch_metrics(self.raw_catalogue, self.raw_awards, self.deduped_listings, self.prepared_tracks,
                                  self.prepared_awards, self.bridge, self.artist_profile),
            "batch_metrics",
        )

    @stage
    def artist_profile(self) -> DataFrame:
        return self.materialise(prepare.dominant_genre(self.prepared_tracks), "artist_profile")

    # ----------------------------------------------------------------- star
    @stage
    def artist_keys(self) -> DataFrame:
        return star.artist_keys(self.exploded, self.cascade, self.materialise)

    @stage
    def dim_artist(self) -> DataFrame:
        return self.materialise(star.dim_artist(self.artist_keys, self.prepared_tracks, self.prepared_awards, self.bridge,
                                                self.artist_profile), "dim_artist")

    @stage
    def dim_genre(self) -> DataFrame:
        return star.dim_genre(self.exploded, self.materialise)

    @stage
    def dim_year(self) -> DataFrame:
        return self.materialise(star.dim_year(self.prepared_awards), "dim_year")

    @stage
    def dim_award_category(self) -> DataFrame:
        return star.dim_award_category(self.prepared_awards, self.materialise)

    @stage
    def award_keys(self) -> DataFrame:
        return star.award_keys(self.prepared_awards, self.materialise)

    @stage
    def fact_track_artist(self) -> DataFrame:
        return star.fact_track_artist(self.prepared_tracks, self.batch_id)

    @stage
    def fact_grammy_award(self) -> DataFrame:
        fact = self.materialise(
            star.fact_grammy_award(self.prepared_awards, self.dim_year, self.dim_award_category, self.artist_keys,
                                   self.award_keys, self.batch_id),
            "fact_grammy_award",
        )
        star.check_award_fact_resolved(fact)
        return fact

    @stage
    def bridge_award_artist(self) -> DataFrame:
        table = self.materialise(
            star.bridge_award_artist(self.bridge, self.award_keys, self.artist_keys, self.batch_id),
            "bridge_award_artist",
        )
        star.check_bridge(table)
        return table

    def build_prepared(self) -> None:
        """Build the prepared tables, independent branches concurrently."""
        run_concurrently({"index": lambda: self.index, "award_texts": lambda: self.award_texts,
                          "award_labels": lambda: self.award_labels})
        run_concurrently({"tracks": lambda: self.prepared_tracks, "awards": lambda: self.prepared_awards})
        run_concurrently({"profile": lambda: self.artist_profile, "years": lambda: self.dim_year,
                          "categories": lambda: self.dim_award_category, "award_keys": lambda: self.award_keys})

    def star_tables(self) -> dict[str, DataFrame]:
        """The seven star tables, independent ones built concurrently."""
        run_concurrently({name: (lambda n=name: getattr(self, n)) for name in P.STAR_TABLES})
        return {name: getattr(self, name) for name in P.STAR_TABLES}


#: Tables that name the batch they belong to.
OF_A_BATCH = ("fact_track_artist", "fact_grammy_award", "bridge_award_artist")

#: What later steps use of a catalogue line; the album only decides between lines of one place in the file.
LISTING_COLUMNS = (
    "track_id", "artists", "album_name", "track_name", "popularity", "duration_ms", *P.AUDIO_FEATURES, "loudness", "tempo",
    "track_genre", "source_row_index",
)

PREPARED_AWARD_COLUMNS = (
    "source_row_number", "year", "category", "nominee", "artist", "workers", "winner_flag", "award_bk",
    "category_clean", "category_family", "artist_key", "match_method", "artist_source", "credit_artist_count",
    "is_matched_strict", "is_matched_spotify", "is_aggregate_credit", "recognition_tier", "is_song_confirmed",
    "spotify_track_count",
)

PREPARED_TRACK_COLUMNS = (
    "source_row_index", "artist_position", "track_id", "track_genre", "popularity", "artist_display_name",
    "artist_key", "artist_total", "genre_family", "duration_min", "is_zero_popularity", "is_outlier_duration",
    "is_outlier_loudness", "is_outlier_tempo", "song_key", "is_primary_song", "artist_grammy_awards",
    "is_grammy_artist", "is_grammy_artist_strict",
)
