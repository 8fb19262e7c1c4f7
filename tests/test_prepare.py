"""Catalogue preparation on small hand-made listings."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import presets as P
from encore.functions import text as X
from encore.operators import prepare, resolve
from encore.plans.workspace import Workspace
from encore.sources import extract


def _listings(spark, rows):
    """Listings with every contract column; rows give (track_id, artists, genre, popularity)."""
    full = []
    for i, (tid, artists, genre, pop) in enumerate(rows):
        full.append((tid, artists, "Album", f"Song {tid}", pop, 200000, False, 0.5, 0.5, 0.5, 0.1, 0.1, 0.1,
                     -5.0, 120.0, genre, 1, 1, 0.0, 4, i))
    schema = T.StructType(list(P.CATALOGUE_SOURCE_SCHEMA.fields) + [T.StructField("source_row_index", T.LongType())])
    return extract.catalogue_extract(spark.createDataFrame(full, schema))


def test_transform_fixture(spark):
    # Made-up listings: a duplicate grain, a keyless line, an out-of-range popularity.
    raw = _listings(spark, [
        ("t1", "Beyoncé;Jay-Z", "pop", 80), ("t1", "Beyoncé;Jay-Z", "pop", 70), ("t2", "", "rock", 50),
        ("t3", "Beyoncé", "rock", 150), ("t4", ' "Drake."', "rap", 50), ("t5", "André 3000", "hip-hop", 50),
    ])
    summary = prepare.keyless_summary(raw).first()
    assert (summary.input_rows, summary.dropped_keyless, summary.kept_rows) == (6, 1, 5)
    deduped = prepare.keep_first(prepare.drop_keyless(raw))
    assert deduped.agg(F.sum("dropped_duplicates")).first()[0] == 1
    assert deduped.filter("track_id = 't1'").first().popularity == 80
    exploded = prepare.explode_credits(deduped)
    rows = {(r.track_id, r.artist_position): r for r in exploded.collect()}
    assert len(rows) == 5
    assert (rows[("t1", 1)].artist_key, rows[("t1", 2)].artist_key) == ("beyonce", "jay-z")
    assert rows[("t1", 1)].artist_total == 2
    assert rows[("t3", 1)].popularity == 150
    assert rows[("t4", 1)].artist_key == "drake"
    assert rows[("t5", 1)].artist_key == "andre 3000"


def test_keep_first_ignores_keyless_lines(spark):
    raw = _listings(spark, [("t1", "  ", "pop", 10), ("t1", "A", "pop", 20), ("t1", "B", "pop", 30)])
    kept = prepare.keep_first(prepare.drop_keyless(raw)).first()
    assert (kept.artists, kept.source_row_index, kept.dropped_duplicates) == ("A", 1, 1)


def test_explode_repeats_and_empty_parts(spark):
    raw = _listings(spark, [("t1", "A;;A; ;'.'", "pop", 1), ("t2", ";;", "pop", 1)])
    exploded = prepare.explode_credits(raw).orderBy("track_id", "artist_position").collect()
    assert [(r.track_id, r.artist_position, r.artist_total, r.artist_key) for r in exploded] == \
        [("t1", 1, 2, "a"), ("t1", 2, 2, "a")]


def test_outlier_flags(spark):
    raw = _listings(spark, [("t1", "A", "pop", 0)]).withColumn("duration_ms", F.lit(700000).cast("bigint")) \
        .withColumn("loudness", F.lit(1.5)).withColumn("tempo", F.lit(0.0))
    r = prepare.outlier_flags(raw).first()
    assert (r.is_zero_popularity, r.is_outlier_duration, r.is_outlier_loudness, r.is_outlier_tempo) == (1, 1, 1, 1)
    assert (r.popularity, r.duration_ms, r.loudness, r.tempo, r.duration_min) == (0, 700000, 1.5, 0.0, 11.67)


def test_duration_rounds_half_to_even_on_exact_quotient(spark):
    df = spark.createDataFrame([(300,), (900,), (None,)], "duration_ms bigint")
    got = [r[0] for r in df.select(extract.duration_minutes(F.col("duration_ms"))).collect()]
    assert got == [0.0, 0.02, None]


def test_primary_song_by_popularity_then_track_id(spark):
    raw = _listings(spark, [("T03", "A", "pop", 75), ("T01", "A", "pop", 85), ("T02", "A", "pop", 85)])
    raw = raw.withColumn("track_name", F.lit("Same Song"))
    flagged = prepare.primary_song_flags(prepare.explode_credits(raw))
    assert [r.track_id for r in flagged.filter("is_primary_song = 1").collect()] == ["T01"]
    assert flagged.count() == 3


def test_dominant_genre_cases(spark):
    rows = [("a1", "rock", 50, 1), ("a1", "rock", 60, 1), ("a1", "pop", 80, 1),
            ("a2", "jazz", 70, 1), ("a2", "blues", 50, 1),
            ("a3", "techno", 60, 1), ("a3", "ambient", 60, 1),
            ("a4", "pop", 10, 1), ("a4", "rock", 90, 0), ("a4", "rock", 90, 0)]
    df = spark.createDataFrame(rows, "artist_key string, track_genre string, popularity int, is_primary_song int")
    got = {r.artist_key: r for r in prepare.dominant_genre(df).collect()}
    assert (got["a1"].dominant_genre, got["a1"].genre_tie, got["a1"].n_genres) == ("rock", False, 2)
    assert (got["a2"].dominant_genre, got["a2"].genre_tie) == ("jazz", True)
    assert (got["a3"].dominant_genre, got["a3"].genre_tie) == ("ambient", True)
    assert (got["a4"].dominant_genre, got["a4"].dominant_genre_family) == ("pop", "Pop")


def test_business_key(spark):
    df = spark.createDataFrame([(2020, "Best X", None, "A", " TRUE "), (2021, None, "N", None, "False")],
                               "year int, category string, nominee string, artist string, winner string")
    got = prepare.award_business_key(df).select("award_bk", "winner_flag").collect()
    assert [(r.award_bk, r.winner_flag) for r in got] == [("2020|Best X||A", 1), ("2021||N|", 0)]


def test_missing_contract_column_is_named(spark):
    import pytest

    df = spark.createDataFrame([("x",)], "track_id string")
    with pytest.raises(extract.ContractError) as err:
        extract.catalogue_extract(df)
    assert "artists" in str(err.value) and "time_signature" in str(err.value)


def test_flags_by_row_number_equal_flags_by_identity(spark):
    raw = _listings(spark, [("t1", "A;B", "pop", 80), ("t2", "B", None, 50), (None, "A", "rock", 90), ("t3", "C", "pop", 1)])
    rows = prepare.explode_credits(raw).withColumn("track_name", F.lit("One Song"))
    links = spark.createDataFrame([("a", "x", "A"), ("b", "y", "B"), ("b", "z", "C")],
                                  "artist_key string, award_bk string, recognition_tier string")
    numbered = rows.withColumn("row_id", F.monotonically_increasing_id())
    by_number = resolve.recognition_flags(prepare.primary_song_flags(numbered), links, numbered.select("row_id", "artist_key"))
    by_identity = resolve.recognition_flags(prepare.primary_song_flags(rows), links)
    columns = ["track_id", "artist_key", "is_primary_song", "artist_grammy_awards", "is_grammy_artist", "is_grammy_artist_strict"]
    found, expected = (sorted(map(str, x.select(*columns).collect())) for x in (by_number, by_identity))
    assert found == expected and len(found) == 5


def test_prepared_tracks_deal_out_no_text_that_later_steps_ignore(spark, sf001):
    ws = Workspace.of(spark, sf001)
    assert not {"album_name", "track_name", "artists", "title_key"} & set(ws.prepared_tracks.columns)
    assert "album_name" not in ws.exploded.columns


def test_flags_of_catalogue_rows_never_pass_the_driver(spark):
    rows = spark.createDataFrame([(1, "a", "s|a", 5, "t", "pop", 1)],
                                 "row_id long, artist_key string, song_key string, popularity int, track_id string, "
                                 "track_genre string, artist_position int")
    links = spark.createDataFrame([("a", "x", "A")], "artist_key string, award_bk string, recognition_tier string")
    flagged = resolve.recognition_flags(prepare.primary_song_flags(rows), links, rows.select("row_id", "artist_key"))
    plan = flagged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert flagged.first().is_primary_song == flagged.first().is_grammy_artist_strict == 1


def test_first_lines_in_order_are_the_first_lines_and_shuffled_once(spark):
    lines = spark.createDataFrame(
        [("t2", "pop", 5, "a"), ("t2", "pop", 3, "b"), ("t1", None, 9, "c"), ("t1", "rock", 1, "d"), (None, "pop", 7, "e"),
         (None, "pop", 2, "f"), (None, None, 4, "g"), (None, None, 4, "h"), ("t1", None, 8, "i")],
        "track_id string, track_genre string, source_row_index long, artists string").repartition(3)
    ordered = prepare.keep_first_in_order(lines)
    found = sorted(map(str, ordered.collect()))
    assert found == sorted(map(str, prepare.keep_first(lines).drop("dropped_duplicates").collect())) and len(found) == 5
    named = prepare.keep_first_in_order(lines.filter("track_id is not null"))
    plan = named._jdf.queryExecution().executedPlan().toString()
    after_range = plan[:plan.index("rangepartitioning")]
    assert "hashpartitioning" not in after_range
