"""Comparison of deliveries, groups of similar artists, and readiness of requirements."""

from __future__ import annotations

import random

from encore.operators import compare, quality


def test_changes_are_counted_per_column(spark):
    schema = "k string, g string, n int, t string, b boolean"
    before = spark.createDataFrame([("a", "x", 1, "T", True), ("a", None, 2, None, True), ("b", "x", None, "u", None),
                                    ("gone", "x", 5, "v", True)], schema)
    after = spark.createDataFrame([("a", "x", 4, "t", True), ("a", None, 2, "new", False), ("b", "x", 3, None, None),
                                   ("c", "x", 9, "w", True), ("d", None, 9, "w", True)], schema)
    found = {r.column_name: tuple(r)[1:] for r in compare.compare_deliveries(before, after, ("k", "g")).collect()}
    assert found == {"n": (3, 2, 0, 1, 3.0, 1, 2), "t": (3, 3, 1, 1, None, 1, 2), "b": (3, 1, 0, 0, None, 1, 2)}
    nothing = compare.compare_deliveries(before.limit(0), after.limit(0), ("k", "g")).collect()
    assert {tuple(r)[1:] for r in nothing} == {(0, 0, 0, 0, None, 0, 0)}


def test_readiness_names_failed_rules_under_their_requirements(spark):
    results = [{"rule_id": c.rule_id, "requirement": c.requirement, "severity": c.severity,
                "success": c.rule_id not in ("DQ-S3", "DQ-G4", "DQ-P15")}
               for c in quality.raw_catalogue_checks() + quality.raw_awards_checks() + quality.metrics_checks()]
    found = {r.requirement: tuple(r)[2:] for r in quality.requirement_readiness(spark, [{"results": results}]).collect()}
    assert found == {"R1": (["DQ-S3"], [], ["DQ-P15"], "critical"), "R2": ([], [], [], None), "R3": ([], [], [], None),
                     "R4": ([], ["DQ-G4"], [], "warning")}
