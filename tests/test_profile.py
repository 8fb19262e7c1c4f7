"""Column profiles against direct computations over made-up columns."""

from __future__ import annotations

import random
import statistics

import pytest

from encore.operators import profile


@pytest.mark.parametrize("accuracy", [20_000, 100])
def test_numeric_profile_finds_exact_medians(spark, monkeypatch, accuracy):
    monkeypatch.setattr(profile, "SKETCH_ACCURACY", accuracy)
    chance = random.Random(6)
    columns = {
        "even": [chance.gauss(0, 10) for _ in range(4000)],
        "ties": [float(chance.randrange(3)) for _ in range(4000)],
        "skewed": [chance.random() ** 9 if i % 3 else None for i in range(4000)],
        "constant": [7.0] * 4000,
        "one": [5.0] + [None] * 3999,
        "none": [None] * 4000,
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(5)
    found = {r.column_name: r for r in profile.numeric(table, "t", list(columns)).collect()}
    assert set(found) == set(columns)
    for name, values in columns.items():
        held = [v for v in values if v is not None]
        row = found[name]
        assert (row["count"], row.min, row.max) == (len(held), min(held, default=None), max(held, default=None))
        assert row.median == (statistics.median(held) if held else None), name
        assert row.mean == (pytest.approx(statistics.fmean(held)) if held else None)
        assert row.stddev == (pytest.approx(statistics.stdev(held)) if len(held) > 1 else None)


def test_structure_counts_distinct_values_without_copying_rows(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"v{i}", i % 2 == 0) for i in range(100)]
    table = spark.createDataFrame(rows, "a int, b string, c boolean")
    exact = profile.column_structure(table, "t", ("a", "b"))
    assert "Expand" not in exact._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[1:] for r in exact.collect()} == {
        ("a", "int", 100, 0, 7, 0.0, True), ("b", "string", 80, 20, 80, 20.0, True), ("c", "boolean", 100, 0, 2, 0.0, False)}
    about = profile.column_structure(table, "t", ("a", "b"), approximate=True)
    assert {(r.column_name, r.non_null) for r in about.collect()} == {("a", 100), ("b", 80), ("c", 100)}
    empty = profile.column_structure(table.limit(0), "t", ())
    assert {(r.non_null, r.distinct_values, r.null_pct) for r in empty.collect()} == {(0, 0, None)}


def test_spelling_variants_count_each_line_once(spark):
    # made-up credits: a line may name an artist twice, in one or in two spellings
    lines = ["Zoë;ZOE", "zoe; zoe ;Ann", "Ann;Ann", None, " ;", "Bob;;BOB"]
    found = profile.spelling_variants(spark.createDataFrame([(x,) for x in lines], "artists string")).collect()
    assert sorted(tuple(r) for r in found) == [("bob", 2, ["BOB", "Bob"], 1), ("zoe", 3, ["ZOE", "Zoë", "zoe"], 2)]


def test_mapping_coverage_counts_labels_and_rows(spark):
    awards = spark.createDataFrame([("Best Rock Album",)] * 3 + [("Zzz",), (None,)], "category string")
    listings = spark.createDataFrame([("rock", 0), ("zzz", 5), (None, None)], "track_genre string, popularity int")
    row = profile.mapping_coverage(awards, listings).first()
    assert tuple(row) == (2, 50.0, 40.0, 2, 50.0, 50.0)
    assert profile.mapping_coverage(awards.limit(0), listings).first().award_rows_other_pct == 0.0
