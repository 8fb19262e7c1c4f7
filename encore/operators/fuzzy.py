"""Optional fuzzy linking of unmatched award candidates to catalogue names.

Score of two match keys = 200 x LCS / (len a + len b) on their token-sorted
forms.  A score >= t means an insert/delete distance d <= q (la + lb) with
q = 1 - t/100, hence d <= 2q lk / (1 - q) for the index key length lk.  An
index key that may differ in d places is cut into d + 1 segments; by pigeonhole
one of them survives every qualifying edit script, shifted by at most d
positions (segment filtering after Li et al., "Pass-Join", PVLDB 2011).
Candidates emit the substrings that could equal such a segment, and an equi-join
finds every qualifying pair.  Any d + 1 segments that don't overlap will do, so a
key with a part that many names share is cut twice as fine and joined on its
rarest segments: a common part then makes neither a large task nor many pairs.
Survivors are pruned with Spark's bounded ``levenshtein`` and then scored
exactly with a bit-parallel LCS in a pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import text as X

# Executors run the UDFs below without this package installed: ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys that may share a segment before they are cut finer.
COMMON = 200


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence (bit-parallel, Hyyro 2004)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch, 0)
        u = v & m
        v = ((v + u) | (v & ~m)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.IntegerType())
def _lcs_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([lcs_length(x, y) for x, y in zip(a, b)], dtype="int32")


def token_sorted(key: Column) -> Column:
    return F.array_join(F.array_sort(F.split(key, " ")), " ")


def _tau(length: Column, threshold: float) -> Column:
    return F.floor(length * F.lit(2.0 * (100.0 - threshold) / threshold) + F.lit(1e-9)).cast("int")


def _segment_bounds(length: Column, tau: Column, level: int, i: Column) -> tuple[Column, Column]:
    segments = level * (tau + 1)
    start = F.floor(i * length / segments).cast("int")
    end = F.floor((i + 1) * length / segments).cast("int")
    return start, end - start


def _segment_numbers(tau: Column, level: int) -> Column:
    """Segment numbers of a cut; a key that must be equal is not cut finer."""
    numbers = F.sequence(F.lit(0), level * (tau + 1) - 1)
    return numbers if level == 1 else F.when(tau > 0, numbers).otherwise(F.array().cast("array<int>"))


def _seq(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))


def index_segments(index: DataFrame, threshold: float, common: int) -> DataFrame:
    """The segments by which each index key is found: its coarse ones, or the rarest fine ones if one is common."""
    keyed = index.select("artist_key", token_sorted(F.col("match_key")).alias("k_text"))
    keyed = keyed.withColumn("k_len", F.length("k_text")).withColumn("_tau", _tau(F.col("k_len"), threshold))

    def cut(level: int) -> Column:
        def seg(i: Column) -> Column:
            start, size = _segment_bounds(F.col("k_len"), F.col("_tau"), level, i)
            return F.struct(F.lit(level).alias("level"), i.alias("seg_no"),
                            F.substring(F.col("k_text"), start + 1, size).alias("seg"))

        return F.transform(_segment_numbers(F.col("_tau"), level), seg)

    key, part = ["artist_key", "k_text", "k_len", "_tau"], ["k_len", "level", "seg_no", "seg"]
    every = keyed.select(*key, F.explode(F.concat(cut(1), cut(2))).alias("s")).select(*key, "s.*")
    shared = every.filter("_tau > 0").groupBy(*part).agg(F.count(F.lit(1)).alias("keys")).filter(F.col("keys") > common)
    found = every.join(shared, part, "left").groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("level", F.coalesce("keys", F.lit(0)).alias("keys"), "seg_no", "seg")))
        .alias("all"))
    coarse, fine = F.filter("all", lambda x: x["level"] == 1), F.filter("all", lambda x: x["level"] == 2)
    chosen = F.when(F.exists(coarse, lambda x: x["keys"] > 0), F.slice(fine, 1, F.col("_tau") + 1)).otherwise(coarse)
    return found.select("artist_key", "k_text", "k_len", F.explode(chosen).alias("s")).select(
        "artist_key", "k_text", "k_len", "s.level", "s.seg_no", "s.seg")


def candidate_signatures(candidates: DataFrame, threshold: float) -> DataFrame:
    """Substrings of each candidate that could equal a segment of a close key."""
    c = candidates.withColumn("c_len", F.length("c_text"))
    lo = F.floor(F.col("c_len") * F.lit(threshold / (200.0 - threshold))).cast("int")
    hi = F.ceil(F.col("c_len") * F.lit((200.0 - threshold) / threshold)).cast("int")

    def per_length(k_len: Column) -> Column:
        tau = _tau(k_len, threshold)

        def cut(level: int) -> Column:
            def per_segment(i: Column) -> Column:
                start, size = _segment_bounds(k_len, tau, level, i)
                first = F.greatest(F.lit(0), start - tau)
                last = F.least(F.col("c_len") - size, start + tau)
                return F.transform(
                    _seq(first, last),
                    lambda p: F.struct(k_len.alias("k_len"), F.lit(level).alias("level"), i.alias("seg_no"),
                                       F.substring(F.col("c_text"), p + 1, size).alias("seg")),
                )

            return F.transform(_segment_numbers(tau, level), per_segment)

        return F.flatten(F.concat(cut(1), cut(2)))

    sigs = F.flatten(F.transform(_seq(F.greatest(lo, F.lit(1)), hi), per_length))
    return c.select("source_row_number", "c_text", "c_len", F.explode(sigs).alias("s")).select(
        "source_row_number", "c_text", "c_len", "s.*"
    ).distinct()


def fuzzy_candidates(cascade: DataFrame) -> DataFrame:
    """Unmatched awards whose candidate has a usable, non-placeholder match key."""
    keyed = cascade.filter((F.col("match_method") == "none") & F.col("candidate_key").isNotNull()).select(
        "source_row_number", X.match_key(F.col("candidate_key")).alias("c_key")
    )
    return keyed.filter(F.col("c_key").isNotNull() & ~X.is_placeholder_key(F.col("c_key"))).select(
        "source_row_number", token_sorted(F.col("c_key")).alias("c_text")
    )


def sharing_pairs(candidates: DataFrame, index: DataFrame, threshold: float) -> DataFrame:
    """Candidates and index keys that share a segment; every pair that scores ``threshold`` is among them.

    A name has many segments, more than the size of its table suggests, so the join never sends them through the driver.
    """
    segments = index_segments(index, threshold, COMMON).hint("merge")
    return candidate_signatures(candidates, threshold).join(segments, ["k_len", "level", "seg_no", "seg"]).select(
        "source_row_number", "c_text", "c_len", "artist_key", "k_text", "k_len"
    ).distinct()


def best_fuzzy_match(candidates: DataFrame, index: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Best-scoring index artist per candidate with score >= threshold.

    Ties go to the greatest artist key.  ``candidates`` has
    (source_row_number, c_text) with token-sorted match keys.
    """
    scored = similar_keys(candidates, index, threshold)
    best = scored.groupBy("source_row_number").agg(F.max(F.struct("fuzzy_score", "artist_key")).alias("b"))
    return best.select(
        "source_row_number", F.col("b.artist_key").alias("fuzzy_key"), F.col("b.fuzzy_score").alias("fuzzy_score")
    )


def similar_keys(candidates: DataFrame, index: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Every index artist whose key scores at least ``threshold`` with a candidate, and the score."""
    pairs = sharing_pairs(candidates, index, threshold)
    budget = F.floor((F.col("c_len") + F.col("k_len")) * F.lit(1.0 - threshold / 100.0) + F.lit(1e-9)).cast("int")
    close = pairs.filter(F.levenshtein("c_text", "k_text") <= budget)
    scored = close.withColumn(
        "fuzzy_score",
        F.lit(200.0) * _lcs_batch(F.col("c_text"), F.col("k_text")) / (F.col("c_len") + F.col("k_len")),
    ).filter(F.col("fuzzy_score") >= F.lit(threshold))
    return scored.select("source_row_number", "artist_key", "fuzzy_score")


def apply_fuzzy(cascade: DataFrame, index: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Turn unmatched candidates with a fuzzy hit into method 'fuzzy' links."""
    best = best_fuzzy_match(fuzzy_candidates(cascade), index, threshold)
    joined = cascade.join(best, "source_row_number", "left")
    hit = F.col("fuzzy_key").isNotNull()
    return joined.withColumns({
        "artist_key": F.when(hit, F.col("fuzzy_key")).otherwise(F.col("artist_key")),
        "matched_keys": F.when(hit, F.array(F.col("fuzzy_key"))).otherwise(F.col("matched_keys")),
        "match_method": F.when(hit, F.lit("fuzzy")).otherwise(F.col("match_method")),
        "credit_artist_count": F.when(hit, F.greatest(F.col("credit_artist_count"), F.lit(1)))
        .otherwise(F.col("credit_artist_count")),
        "is_matched_spotify": F.when(hit, F.lit(1)).otherwise(F.col("is_matched_spotify")),
        "candidate_key": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("candidate_key")),
    }).drop("fuzzy_key", "fuzzy_score")
