"""Surrogate keys, constraint checks, all-or-nothing publication and the gated batch."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from encore.operators import star
from encore.plans import batch
from encore.plans.workspace import Workspace
from encore.session import Scratch


def test_dense_keys_are_contiguous_and_ordered(spark):
    scratch = Scratch(spark, "test-keys")
    df = spark.createDataFrame([(f"k{i:05d}",) for i in range(5000)][::-1], "k string").repartition(7)
    keyed = star.dense_keys(df, ["k"], "sk", scratch.materialise, "keys", partitions=5).orderBy("k").collect()
    assert [r.sk for r in keyed] == list(range(1, 5001))


def test_star_tables_satisfy_constraints(spark, sf001):
    ws = Workspace.of(spark, sf001)
    bad = star.constraint_violations(ws.star_tables()).filter(F.col("violations") > 0).collect()
    assert bad == []
    counts = {n: df.count() for n, df in ws.star_tables().items()}
    assert counts["fact_track_artist"] == ws.prepared_tracks.count()
    assert counts["fact_grammy_award"] == ws.raw_awards.count()
    assert counts["bridge_award_artist"] == ws.bridge.count()


def test_track_fact_is_numbered_in_order_without_a_further_shuffle(spark, sf001):
    ws = Workspace(spark, sf001)
    assert "Exchange" not in ws.fact_track_artist._jdf.queryExecution().executedPlan().toString()
    rows = ws.prepared_tracks.select("track_id", "genre_sk", "artist_sk", "artist_position", "track_artist_sk").collect()
    ranked = sorted(rows, key=lambda r: (r.track_id is not None, r.track_id or "", *r[1:4]))
    assert [r.track_artist_sk for r in ranked] == list(range(1, len(rows) + 1))
    names = {r.artist_bk: r.artist_sk for r in ws.dim_artist.collect()}
    assert all(names[r.artist_key] == r.artist_sk for r in ws.prepared_tracks.select("artist_key", "artist_sk").collect())


def test_artist_dimension_covers_both_sources(spark, sf001):
    ws = Workspace.of(spark, sf001)
    keys = ws.prepared_tracks.select("artist_key").union(ws.prepared_awards.select("artist_key")) \
        .filter(F.col("artist_key").isNotNull()).distinct().count()
    dim = ws.dim_artist
    assert dim.count() == keys
    assert dim.agg(F.min("artist_sk"), F.max("artist_sk")).first() == (1, keys)


def _clean_folder(spark, source, target):
    """A copy of the tables without lines whose credit names one artist twice."""
    from encore.operators import prepare
    from encore.sources import extract

    listings = extract.read_table(spark, source, "catalogue_listings")
    exploded = prepare.explode_credits(prepare.drop_keyless(extract.catalogue_extract(listings)))
    repeats = exploded.groupBy("source_row_index", "track_id", "track_genre", "artist_key").count() \
        .filter("count > 1").select("source_row_index").distinct()
    listings.join(repeats, "source_row_index", "left_anti").write.parquet(f"{target}/catalogue_listings.parquet")
    for name in ("award_nominations", "batch_log_entries", "match_reviews"):
        extract.read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    return target


def test_plans_have_no_cartesian_products(spark, sf001):
    ws = Workspace.of(spark, sf001)
    from encore.operators import prepare, resolve

    plans = [
        prepare.primary_song_flags(ws.exploded),
        resolve.match_cascade(ws.raw_awards, ws.index),
        star.artist_attributes(ws.prepared_tracks, ws.prepared_awards, ws.bridge, ws.artist_profile),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_fingerprints_ignore_order_and_notice_a_changed_value(spark):
    rows = [(i, f"n{i % 3}", None if i % 4 else 0.5) for i in range(50)]
    table = spark.createDataFrame(rows, "a int, b string, c double")
    changed = spark.createDataFrame([*rows[:-1], (49, "n1", 0.25)], "a int, b string, c double")
    assert batch.fingerprint(table) == batch.fingerprint(table.orderBy(F.desc("a")).repartition(5))
    assert batch.fingerprint(table) != batch.fingerprint(changed) and batch.fingerprint(table)[0] == 50


def test_two_batches_share_what_does_not_name_a_batch(spark, sf001):
    first = Workspace.of(spark, sf001)
    second = first.for_batch("second")
    assert second.prepared_tracks is first.prepared_tracks and second.dim_artist is first.dim_artist
    assert {r.batch_id for r in second.bridge_award_artist.select("batch_id").distinct().collect()} == {"second"}
