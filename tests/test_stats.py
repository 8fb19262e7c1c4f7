"""Rank-sum test, effect size and bootstrap interval against direct computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from encore.operators import audit


def _artist_level(spark, groups):
    """Made-up artist-level means for the test."""
    rows = []
    for basis, (xs, ys) in groups.items():
        rows += [("core", basis, i, 1, x) for i, x in enumerate(xs)]
        rows += [("core", basis, 10_000 + i, 0, y) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, "recognition string, basis string, artist_sk bigint, is_grammy_artist int, "
                                       "mean_popularity double")


def _direct_u(xs, ys):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in xs for y in ys)


def _direct_p(xs, ys):
    n1, n2 = len(xs), len(ys)
    allv = sorted(xs + ys)
    counts = {}
    for v in allv:
        counts[v] = counts.get(v, 0) + 1
    n = n1 + n2
    ties = sum(t ** 3 - t for t in counts.values())
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    u = _direct_u(xs, ys)
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_audit_precision_fixtures(spark):
    rows = [("exact", "y"), ("exact", " Y "), ("workers", "y"), ("workers", "n"), ("split", "yes"),
            ("split", None), ("nominee", "?")]
    got = {r.match_method: r for r in audit.audit_precision(
        spark.createDataFrame(rows, "match_method string, label string")).collect()}
    assert (got["exact"].precision, got["workers"].precision, got["overall"].precision) == (1.0, 0.5, 0.75)
    assert (got["split"].n, got["split"].precision, got["split"].ci_lower, got["split"].ci_upper) == (0, 0.0, 0.0, 0.0)
    full = audit.audit_precision(spark.createDataFrame([("exact", "y")] * 40, "match_method string, label string"))
    row = full.filter("match_method = 'exact'").first()
    assert row.ci_lower > 0.90 and row.ci_upper == 1.0
