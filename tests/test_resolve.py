"""Matching cascade: the documented cases and properties that hold for every award."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from encore.functions import text as X
from encore.operators import prepare, resolve
from encore.plans.workspace import Workspace

# Made-up catalogue names and award rows for the test (the documented example cases).
INDEX_NAMES = ["Eminem", "Rihanna", "Earth, Wind & Fire", "Wind", "Fire", "Prince", "The Revolution",
               "Prince & The Revolution", "Beyonce", "Finneas O'Connell", "Billie Eilish"]


@pytest.fixture(scope="module")
def small_index(spark):
    keys = spark.createDataFrame([(n.lower(),) for n in INDEX_NAMES], "artist_key string")
    return resolve.name_index(keys)


def _awards(spark, rows):
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "source_row_number bigint, artist string, workers string, category string, nominee string",
    )


def test_documented_cases(spark, small_index):
    rows = [
        ("Earth, Wind & Fire", None, "Best R&B Performance", "Song A"),
        ("Eminem Featuring Rihanna", None, "Best Rap Song", "Song B"),
        ("Beyoncé", None, "Best Pop Vocal Album", "Song C"),
        (None, "Producer: Rick Rubin (Prince)", "Best Rock Album", "Album D"),
        (None, None, "Producer Of The Year", "Finneas O'Connell"),
        ("Billie Eilishs", None, "Best Pop Song", "Song E"),
        ("Various Artists", None, "Best Album", "Song F"),
        (None, "Someone (Various Artists)", "Best Album", "Song G"),
        (None, None, "Best Album", "Various Artists"),
        (None, "x (Nobody)", "Producer Of The Year", "Prince"),
    ]
    got = {r.source_row_number: r for r in resolve.match_cascade(_awards(spark, rows), small_index).collect()}
    assert (got[1].match_method, got[1].matched_keys, got[1].credit_artist_count) == \
        ("exact", ["earth, wind & fire"], 1)
    assert (got[2].match_method, got[2].matched_keys, got[2].credit_artist_count) == \
        ("split", ["eminem", "rihanna"], 2)
    assert (got[3].match_method, got[3].artist_key) == ("exact", "beyonce")
    assert (got[4].match_method, got[4].artist_key, got[4].artist_source) == ("workers", "prince", "workers")
    assert (got[5].match_method, got[5].artist_key) == ("nominee", "finneas o'connell")
    assert (got[6].match_method, got[6].artist_key) == ("none", "billie eilishs")
    for i in (7, 8, 9):
        assert (got[i].match_method, got[i].is_aggregate_credit, got[i].artist_key) == ("none", 1, None)
    assert (got[10].match_method, got[10].artist_key, got[10].artist_source) == ("none", "nobody", "workers")


def test_fuzzy_when_enabled(spark, small_index):
    rows = [("Billie Eilishs", None, "Best Pop Song", "Song E")]
    got = resolve.match_cascade(_awards(spark, rows), small_index, enable_fuzzy=True).first()
    assert (got.match_method, got.artist_key, got.credit_artist_count) == ("fuzzy", "billie eilish", 1)


def test_bridge_positions_are_among_matched_keys(spark, sf001):
    ws = Workspace.of(spark, sf001)
    bridge = ws.bridge
    cascade = ws.cascade
    assert bridge.count() == cascade.select(F.sum(F.size("matched_keys"))).first()[0]
    per_award = bridge.groupBy("source_row_number").agg(F.max("artist_position").alias("m"), F.count("*").alias("n"))
    assert per_award.filter(F.col("m") != F.col("n")).count() == 0


def test_award_texts_meet_the_name_index_by_shuffle(spark):
    awards = spark.createDataFrame([(1, "Best Song", "Drake", None, "One")],
                                   "source_row_number long, category string, artist string, workers string, nominee string")
    index = spark.createDataFrame([("drake", "drake")], "match_key string, artist_key string")
    hits = resolve.probe_hits(resolve.award_texts(awards), index)
    assert "BroadcastHashJoin" not in hits._jdf.queryExecution().executedPlan().toString()
    assert hits.first().credit_whole_hit == "drake"


def test_listings_of_an_artist_are_counted_by_first_mentions(spark):
    listings = spark.createDataFrame([("t1", "pop", "A;B;a"), ("t1", "rock", "A"), ("t2", "pop", "B")],
                                     "track_id string, track_genre string, artists string")
    tracks = prepare.explode_credits(listings)
    assert sorted((r.track_id, r.artist_position) for r in tracks.filter("names_again = 1").collect()) == [("t1", 3)]
    keys = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "source_row_number long, artist_key string")
    counted, compared = ({r.source_row_number: r.spotify_track_count for r in resolve.catalogue_presence(keys, t).collect()}
                         for t in (tracks, tracks.drop("names_again")))
    assert counted == compared == {1: 2, 2: 2, 3: 0, 4: 0}
