"""Quality gates and the match-rate regression check."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import presets as P
from encore.operators import metrics, quality
from encore.plans import batch
from encore.sources import extract


def _clean_catalogue(spark, n=5):
    """Made-up clean listings for the test."""
    rows = [(f"t{i}", "Artist", "Album", "Song", 50, 200000, False, 0.5, 0.5, 0.5, 0.1, 0.1, 0.1, -5.0, 120.0,
             "pop", 1, 1, 0.0, 4, i) for i in range(n)]
    schema = T.StructType(list(P.CATALOGUE_SOURCE_SCHEMA.fields) + [T.StructField("source_row_index", T.LongType())])
    return extract.catalogue_extract(spark.createDataFrame(rows, schema))


def test_clean_rows_pass_all_nine_checks(spark):
    results = quality.run_suite(_clean_catalogue(spark), quality.raw_catalogue_checks())
    assert len(results) == 9 and all(r["success"] for r in results)


def test_out_of_range_popularity_blocks(spark, tmp_path):
    df = _clean_catalogue(spark).withColumn("popularity", F.when(F.col("source_row_index") == 0, 150)
                                           .otherwise(F.col("popularity")))
    summary = batch.run_gates({"raw_catalogue": (df, quality.raw_catalogue_checks())}, str(tmp_path))[0]
    assert os.path.exists(tmp_path / "raw_catalogue.json")
    saved = json.loads((tmp_path / "raw_catalogue.json").read_text())
    assert saved["failed_critical_rule_ids"] == ["DQ-S3"] and saved["worst_failed_severity"] == "critical"
    with pytest.raises(quality.GateBlocked) as err:
        quality.enforce(summary)
    assert "DQ-S3 (1 unexpected)" in str(err.value)


def test_long_duration_only_warns(spark):
    df = _clean_catalogue(spark).withColumn("duration_ms", F.lit(900000).cast("bigint"))
    summary = quality.stage_summary("raw_catalogue", quality.run_suite(df, quality.raw_catalogue_checks()))
    assert summary["failed_rule_ids"] == ["DQ-S4"] and summary["success"]
    quality.enforce(summary)


def test_missing_column_fails_column_set(spark):
    df = _clean_catalogue(spark).drop("tempo")
    results = quality.run_suite(df, [c for c in quality.raw_catalogue_checks() if c.kind == "column_set"])
    assert not results[0]["success"] and results[0]["observed"]["missing"] == ["tempo"]


def test_mostly_threshold_and_null_scope(spark):
    df = spark.createDataFrame([(1,), (None,), (2,), (None,)], "v int")
    checks = [quality.Check("A", "not_null", "v", mostly=0.5), quality.Check("B", "not_null", "v", mostly=0.51),
              quality.Check("C", "range", "v", min_value=0, max_value=1)]
    res = {r["rule_id"]: r for r in quality.run_suite(df, checks)}
    assert res["A"]["success"] and not res["B"]["success"]
    assert (res["C"]["evaluated_count"], res["C"]["unexpected_count"]) == (2, 1)


def test_suites_have_the_documented_sizes():
    assert len(quality.raw_catalogue_checks()) == 9
    assert len(quality.raw_awards_checks()) == 6
    prepared = (quality.prepared_track_checks() + quality.prepared_award_checks() + quality.metrics_checks()
                + quality.link_checks())
    assert len(prepared) == 30


@pytest.mark.parametrize("current,previous,severity", [
    (0.51, None, "pass"), (0.51, 0.52, "pass"), (0.38, None, "warning"), (0.48, 0.52, "warning"),
    (0.494, 0.524, "warning"), (51.0, 52.0, "pass"),
])
def test_match_rate_regression(spark, current, previous, severity):
    cur = spark.createDataFrame([(current,)], "grammy_match_rate_pct double")
    notes = None if previous is None else json.dumps({"match_rate_pct": previous})
    log = spark.createDataFrame([("b1", "success", notes)], "batch_id string, status string, notes string") \
        .withColumn("finished_at", F.current_timestamp())
    row = metrics.match_rate_regression(cur, log).first()
    assert row.severity == severity


def test_regression_reads_last_successful_batch(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    # Made-up batch-log writes for the test, one with malformed notes.
    log = spark.createDataFrame([
        ("b1", "success", '{"grammy_match_rate_pct": 60}', t0),
        ("b2", "failed", '{"match_rate_pct": 10}', t0 + dt.timedelta(days=2)),
        ("b3", "success", "not json", t0 + dt.timedelta(days=1)),
    ], "batch_id string, status string, notes string, finished_at timestamp")
    cur = spark.createDataFrame([(0.59,)], "grammy_match_rate_pct double")
    row = metrics.match_rate_regression(cur, log).first()
    assert row.previous_rate is None and row.severity == "pass"


def test_failing_rows_carry_value_and_requirement(spark):
    rows = _clean_catalogue(spark, 3).withColumn("energy", F.when(F.col("source_row_index") == 1, 7.5).otherwise(0.5))
    found = quality.failing_rows(rows, quality.raw_catalogue_checks(), "listings", "source_row_index").collect()
    assert [tuple(r) for r in found] == [
        ("listings", 1, "DQ-S5", "energy", "range", "critical", "Validity", "R3", 7.5)
    ]


def test_unknown_gate_stage_is_named(tmp_path):
    with pytest.raises(ValueError, match="raw_concerts"):
        batch.run_gates({"raw_concerts": (None, [])}, str(tmp_path))


def _result(spark, rows, schema, *checks):
    return quality.run_suite(spark.createDataFrame(rows, schema), list(checks))


def test_each_kind_of_check_counts_its_failures(spark):
    rows = [("x", 1, 0.5), ("y", 2, None), ("y", 2, 3.5), (None, 7, 9.0), ("z", 7, 9.0)]
    found = _result(
        spark, rows, "t string, i int, d double",
        quality.Check("A", "in_set", "t", values=("x", "y")),
        quality.Check("B", "not_in_set", "t", values=("y",)),
        quality.Check("C", "unique", columns=("t", "i")),
        quality.Check("D", "mean_range", "d", min_value=0, max_value=5),
        quality.Check("E", "range", "d", max_value=5, condition="i = 7"),
        quality.Check("F", "not_null", "t", mostly=0.8),
    )
    columns = ("evaluated_count", "missing_count", "unexpected_count", "success")
    assert [tuple(r[c] for c in columns) for r in found] == [
        (4, 1, 1, False), (4, 1, 2, False), (5, 1, 2, False), (4, 1, 1, False), (2, 0, 2, False), (5, 1, 1, True)]
    assert [r["bad_values"] for r in found] == [
        [{"value": "z", "rows": 1}], [{"value": "y", "rows": 2}], [{"value": "y|2", "rows": 2}], [],
        [{"value": 9.0, "rows": 2}], []]
    assert found[3]["observed"] == 5.5


def test_reports_show_the_most_frequent_bad_values(spark):
    rows = [(v,) for v in range(100, 130) for _ in range(v - 99)]
    bad = _result(spark, rows, "v int", quality.Check("A", "range", "v", max_value=10))[0]["bad_values"]
    assert bad == [{"value": v, "rows": v - 99} for v in range(129, 124, -1)]


def test_every_rule_states_its_dimension_and_requirements():
    checks = (quality.raw_catalogue_checks() + quality.raw_awards_checks() + quality.prepared_track_checks()
              + quality.prepared_award_checks() + quality.metrics_checks() + quality.link_checks())
    assert {c.rule_id for c in checks} == set(P.RULE_PURPOSES) and all(c.requirement for c in checks)
