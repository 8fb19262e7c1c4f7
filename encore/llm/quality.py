"""Quality rules for documents: fixed text rules, then robust multivariate outliers per language and source.

Each document gets a vector of transformed text statistics.  For every group, centre and scatter come from the
minimum covariance determinant: starting at medians, concentration steps re-estimate both from the share of rows
that lie nearest, so junk cannot shift them.  Documents far from the centre by Mahalanobis distance are rejected.
Everything is built of DataFrame functions; the groups' estimates stay in tables and are joined to the rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import Scratch

MIN_WORDS = 50
#: Least number of rows for estimates of a group's own.  Smaller sources of a language are pooled; where that is not
#: enough either, documents are measured against all others.
MIN_ROWS = 100
#: Estimates of n rows count as wider by the factor 1 + this / n.
UNCERTAIN_ROWS = 10
#: Share of rows in a concentration step, and the number of steps.
CORE_SHARE, STEPS = 0.75, 3
#: The median of a chi-squared variable with four degrees of freedom, which the distances are scaled to.
CHI2_MEDIAN = 3.357
#: Rejected beyond this squared distance; the chi-squared tail above it is 4e-8.
CUTOFF = 40.0

#: The vector, and for each statistic the least spread that counts, so that a constant one has a scale.
VECTOR = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("sqrt(n_symbols / n_words)", 0.08),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.14),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.14),
}
NAMES = list(VECTOR)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with its word, symbol and repetition counts.

    A word is a run of other characters than ``[\\x20\\x09-\\x0D]``.  A null or empty text has zero counts.
    """
    others = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(*others, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.withColumn("_words", F.expr(r"filter(split(_text, '[ \\t-\\r]+'), w -> w <> '')"))
    rows = rows.withColumn("_lines", F.expr(r"filter(split(_text, '\n'), x -> x rlike '[^ \\t-\\r]')"))
    rows = rows.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_bits", F.length(F.bin("n_words")).cast("int")
    )
    # each three-word window as one number: its hash above, its place in the low bits; sorting brings equals together
    rows = rows.withColumn("_windows", F.sort_array(F.expr("""
        case when n_words < 3 then array()
        else transform(sequence(0, cast(n_words as int) - 3),
                       i -> shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), _bits) | i) end
    """)))
    rows = rows.withColumn("_repeats", F.sort_array(F.expr("""
        transform(filter(_windows, (x, j) ->
            shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_windows, j + 1), _bits)
            or shiftrightunsigned(x, _bits) = shiftrightunsigned(get(_windows, j - 1), _bits)),
            x -> x & (shiftleft(1L, _bits) - 1))
    """)))
    covered = F.expr("""
        aggregate(transform(_repeats, (x, j) -> least(3L, coalesce(get(_repeats, j + 1) - x, 3L))), 0L, (s, x) -> s + x)
    """)
    return rows.select(
        *others,
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.expr("regexp_count(_text, '[#*$%&|<>]')").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        covered.alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """The fixed rules: too few words, or more than half of them in repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _factor_columns(estimates: DataFrame) -> DataFrame:
    """Adds the Cholesky factor of the scatter, column by column, to the groups' estimates."""
    for i in range(len(NAMES)):
        for j in range(i + 1):
            known = reduce(add, (F.col(f"r_{i}_{k}") * F.col(f"r_{j}_{k}") for k in range(j)), F.lit(0.0))
            rest = F.col(f"s_{j}_{i}") - known
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"r_{j}_{j}")
            estimates = estimates.withColumn(f"r_{i}_{j}", value)
    return estimates


def _with_distance(joined: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared Mahalanobis distance, to rows joined to their group's estimate."""
    for i, name in enumerate(NAMES):
        known = reduce(add, (F.col(f"r_{i}_{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"y_{i}", (F.col(name) - F.col(f"m_{i}") - known) / F.col(f"r_{i}_{i}"))
    return joined.withColumn("distance", reduce(add, (F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(NAMES)))))


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    kept = [c for c in estimates.columns if c[:2] in ("m_", "r_")]
    return _with_distance(rows.join(estimates.select("group", *kept), "group")).select(*rows.columns, "distance")


def covariance_estimates(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Centre and scatter of each ``group`` by minimum covariance determinant; ``rows`` holds the vectors.

    ``scale`` brings the median squared distance of the group to that of a normal sample, and lowers distances that rest
    on few rows.
    """
    floors = [floor for _, floor in VECTOR.values()]
    middle = rows.groupBy("group").agg(
        *(F.percentile_approx(n, F.lit(0.5), F.lit(1000)).alias(f"m_{i}") for i, n in enumerate(NAMES)),
        *(F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.75)), F.lit(1000)).alias(f"q_{i}")
          for i, n in enumerate(NAMES)),
    )
    for i, floor in enumerate(floors):
        spread = (F.col(f"q_{i}")[1] - F.col(f"q_{i}")[0]) / 1.349
        middle = middle.withColumn(f"s_{i}_{i}", spread * spread + floor * floor)
        for j in range(i):
            middle = middle.withColumn(f"s_{j}_{i}", F.lit(0.0))
    estimates = scratch.materialise(_factor_columns(middle), "start")
    for step in range(STEPS):
        measured = _distances(rows, estimates)
        limit = measured.groupBy("group").agg(
            F.percentile_approx("distance", F.lit(CORE_SHARE), F.lit(1000)).alias("limit")
        )
        limit = scratch.materialise(limit, f"limit-{step}")  # stored, so that a large group can be split in the join
        core = measured.join(limit, "group").filter("distance <= limit").groupBy("group").agg(
            *(F.avg(n).alias(f"m_{i}") for i, n in enumerate(NAMES)),
            *((F.covar_pop(NAMES[j], n) + (floors[i] ** 2 if i == j else 0.0)).alias(f"s_{j}_{i}")
              for i, n in enumerate(NAMES) for j in range(i + 1)),
        )
        estimates = scratch.materialise(_factor_columns(core), f"step-{step}")
    middle = _distances(rows, estimates).groupBy("group").agg(
        F.percentile_approx("distance", F.lit(0.5), F.lit(1000)).alias("median"), F.count(F.lit(1)).alias("n")
    )
    scale = F.lit(CHI2_MEDIAN) / F.greatest("median", F.lit(CHI2_MEDIAN)) / F.pow(1 + UNCERTAIN_ROWS / F.col("n"), 2)
    return estimates.join(middle.select("group", scale.alias("scale")), "group")


def _groups(rows: DataFrame) -> DataFrame:
    """The group that each language and source is measured against; "all" where its language has too few rows."""
    pairs = rows.groupBy("lang", "source").count()
    pairs = pairs.withColumn("own", F.col("count") >= MIN_ROWS)
    pooled = pairs.filter(~F.col("own")).groupBy("lang").agg(F.sum("count").alias("pooled"))
    pairs = pairs.join(pooled.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    name = F.when(F.col("own"), F.to_json(F.struct("lang", "source"))).when(
        F.col("pooled") >= MIN_ROWS, F.to_json(F.struct("lang"))
    ).otherwise("all")
    return pairs.select("lang", "source", name.alias("group"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source") -> DataFrame:
    """Text statistics of every document and whether it stays.

    Returns a row per input row: ``doc_id``, the counts of ``text_statistics``, ``base_failed``, ``distance`` (null
    where the fixed rules fail) and ``kept``.  Null languages or sources
    form groups of their own.  Repeated rows are judged alike; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    columns = {id_col: "doc_id", text_col: "text", lang_col: "lang", source_col: "source"}
    rows = docs.select(*(F.col(c).alias(name) for c, name in columns.items()))
    counted = scratch.materialise(text_statistics(rows).withColumn("base_failed", base_failed()), "statistics")
    passed = counted.filter(~F.col("base_failed"))
    groups = scratch.materialise(_groups(passed), "groups").toDF("_lang", "_source", "group")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    vector = [F.expr(expression).alias(name) for name, (expression, _) in VECTOR.items()]
    vectors = passed.join(groups, same).filter("group <> 'all'").select("group", *vector)
    if not groups.filter("group = 'all'").isEmpty():
        vectors = vectors.union(passed.select(F.lit("all"), *vector))
    estimates = scratch.materialise(covariance_estimates(vectors, scratch), "estimates")
    kept = [c for c in estimates.columns if c[:2] in ("m_", "r_")] + ["scale"]
    judged = counted.join(groups, same, "left").join(estimates.select("group", *kept), "group", "left")
    for name, (expression, _) in VECTOR.items():
        judged = judged.withColumn(name, F.when(~F.col("base_failed"), F.expr(expression)))
    judged = _with_distance(judged).withColumn("distance", F.col("distance") * F.col("scale"))
    near = F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & near).alias("kept"),
    )
