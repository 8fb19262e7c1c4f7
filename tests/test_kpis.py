"""KPI reports against a direct pandas computation over the collected star tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from encore.plans import batch
from encore.plans.workspace import Workspace


def _r(x, places=2):
    """Half away from zero on the decimal form, as SQL numeric rounding does."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def star(spark, sf001):
    ws = Workspace.of(spark, sf001)
    return {name: df.toPandas() for name, df in ws.star_tables().items()}


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and \
            (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(float(a) - float(b)) < 1e-9


def test_statistics_read_the_stored_popularity_of_artists(spark, sf001):
    tables = batch.kpi_tables(Workspace.of(spark, sf001).star_tables())
    assert all("/artist_level/" in file for file in tables["kpi_statistics"].inputFiles())
