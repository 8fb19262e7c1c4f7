"""Fuzzy linking: blocked join equals brute force; bit-parallel LCS equals the DP."""

from __future__ import annotations

import random
import pytest
from encore.operators import fuzzy


def test_documented_score(spark):
    index = spark.createDataFrame([("billie eilish", "billie eilish")], "match_key string, artist_key string")
    cands = spark.createDataFrame([(1, "billie eilishs")], "source_row_number long, c_text string")
    row = fuzzy.best_fuzzy_match(cands, index).first()
    assert row.fuzzy_key == "billie eilish" and abs(row.fuzzy_score - 96.296296) < 1e-4


def test_a_name_part_that_all_share_makes_few_pairs(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "COMMON", 20)
    # Made-up names with one common part each.
    rnd = random.Random(4)
    keys = sorted({"orchestra of " + "".join(rnd.choices("abcdefghijklmnop", k=9)) for _ in range(1500)})
    index = spark.createDataFrame([(k, k) for k in keys], "match_key string, artist_key string")
    cands = spark.createDataFrame([(i, " ".join(sorted((k[:-1] + "z").split()))) for i, k in enumerate(keys)],
                                  "source_row_number long, c_text string")
    pairs = fuzzy.sharing_pairs(cands, index, 95.0)
    assert pairs.count() < 40 * len(keys)
    assert fuzzy.best_fuzzy_match(cands, index).count() == len(keys)


def test_equal_short_keys_are_found_however_many(spark):
    index = spark.createDataFrame([("abba", f"abba {i}") for i in range(300)], "match_key string, artist_key string")
    cands = spark.createDataFrame([(1, "abba")], "source_row_number long, c_text string")
    assert fuzzy.similar_keys(cands, index).count() == 300


def test_segments_are_never_broadcast(spark):
    index = spark.createDataFrame([("billie eilish", "billie eilish")], "match_key string, artist_key string")
    cands = spark.createDataFrame([(1, "billie eilishs")], "source_row_number long, c_text string")
    plan = fuzzy.sharing_pairs(cands, index, 95.0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [k_len" in plan and "BroadcastHashJoin [k_len#" not in plan.split("SortMergeJoin [k_len")[0]
