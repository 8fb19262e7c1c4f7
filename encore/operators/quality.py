"""Severity-ranked data-quality checks and the gates built from them.

A suite is a list of ``Check`` specs.  All row-level checks of a suite are
evaluated in one aggregation (two ``count_if`` columns per check); each
uniqueness check adds one grouped count.  Only the report -- one row per check,
so its size depends on the rule count, never on the data -- reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import presets as P
from encore.sources.files import write_json

CRITICAL, WARNING, INFO = "critical", "warning", "info"
SEVERITY_RANK = {CRITICAL: 3, WARNING: 2, INFO: 1}
#: The stages of a batch that have a gate.
STAGES = ("raw_catalogue", "raw_awards", "prepared_tracks", "prepared_grammys", "prepared_metrics", "prepared_bridge")

#: Bad values that a report shows per check, and those that a scan keeps count of to find them.
BAD_VALUES, TRACKED_VALUES = 5, 500


@dataclass(frozen=True)
class Check:
    """One expectation on a table.

    kind: not_null, range, in_set, not_in_set, unique, mean_range, column_set.
    ``condition`` restricts the rows checked (a SQL expression).
    """

    rule_id: str
    kind: str
    column: str | None = None
    severity: str = CRITICAL
    mostly: float = 1.0
    min_value: float | None = None
    max_value: float | None = None
    values: tuple = ()
    columns: tuple[str, ...] = ()
    condition: str | None = None

    @property
    def dimension(self) -> str:
        """What the rule measures; validity unless listed."""
        return P.RULE_PURPOSES.get(self.rule_id, ("Validity", ""))[0]

    @property
    def requirement(self) -> str:
        """The analytical requirements the rule serves, comma-joined."""
        return P.RULE_PURPOSES.get(self.rule_id, ("Validity", ""))[1]

    @property
    def column_name(self) -> str | None:
        if self.kind == "unique":
            return ",".join(self.columns)
        if self.kind == "column_set":
            return None
        return self.column


class GateBlocked(RuntimeError):
    """Critical checks failed; the batch must stop."""

    def __init__(self, failures: list[tuple[str, str, int]]):
        self.failures = failures
        self.rules = sorted({rule for _, rule, _ in failures})
        super().__init__("critical checks failed: " + ", ".join(
            f"{stage} {rule} ({count} unexpected)" for stage, rule, count in failures))


REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_kind", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("mostly", T.DoubleType()),
    T.StructField("evaluated_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
])


def _evaluated_and_unexpected(check: Check) -> tuple[F.Column, F.Column]:
    """Whether a row check looks at a row, and whether the row fails it."""
    cond = F.expr(check.condition) if check.condition else F.lit(True)
    col = F.col(check.column)
    if check.kind == "not_null":
        return cond, cond & col.isNull()
    evaluated = cond & col.isNotNull()
    if check.kind == "range":
        inside = F.lit(True)
        if check.min_value is not None:
            inside = inside & (col >= F.lit(check.min_value))
        if check.max_value is not None:
            inside = inside & (col <= F.lit(check.max_value))
        return evaluated, evaluated & ~inside
    if check.kind not in ("in_set", "not_in_set"):
        raise ValueError(f"not a row check: {check.kind}")
    listed = col.isin(*[F.lit(v) for v in check.values])
    return evaluated, evaluated & (listed if check.kind == "not_in_set" else ~listed)


def _frequent(values: F.Column) -> F.Column:
    """The most frequent values and their rows, nulls included; its state is bounded and merges between partitions."""
    return F.call_function("approx_top_k", values, F.lit(BAD_VALUES + 1), F.lit(TRACKED_VALUES))


def _row_exprs(i: int, check: Check) -> list[F.Column]:
    cond, col = F.expr(check.condition) if check.condition else F.lit(True), F.col(check.column)
    missing = F.count_if(cond & col.isNull()).alias(f"n{i}")
    if check.kind == "mean_range":
        return [missing, F.count_if(cond & col.isNotNull()).alias(f"e{i}"), F.avg(F.when(cond, col)).alias(f"m{i}")]
    evaluated, unexpected = _evaluated_and_unexpected(check)
    exprs = [missing, F.count_if(evaluated).alias(f"e{i}"), F.count_if(unexpected).alias(f"u{i}")]
    if check.kind != "not_null":
        exprs.append(_frequent(F.when(unexpected, col)).alias(f"b{i}"))
    return exprs


def _bad_values(found: list | None) -> list[dict]:
    return [{"value": r["item"], "rows": r["count"]} for r in found or [] if r["item"] is not None][:BAD_VALUES]


def failing_rows(df: DataFrame, checks: list[Check], source_table: str, row_column: str) -> DataFrame:
    """One row per source row and row check that it fails, in a single scan.

    ``bad_value`` is the value outside a range and null for other kinds.  Checks of whole tables are left out.
    """
    failures = []
    for check in checks:
        if check.kind in ("not_null", "range", "in_set", "not_in_set"):
            value = F.col(check.column).cast("double") if check.kind == "range" else F.lit(None).cast("double")
            texts = {"rule_id": check.rule_id, "column_name": check.column, "check_kind": check.kind,
                     "severity": check.severity, "dimension": check.dimension, "requirement": check.requirement}
            failure = F.struct(*(F.lit(v).alias(k) for k, v in texts.items()), value.alias("bad_value"))
            failures.append(F.when(_evaluated_and_unexpected(check)[1], failure))
    failure = F.explode(F.array_compact(F.array(*failures))).alias("failure")
    rows = df.select(F.lit(source_table).alias("source_table"), F.col(row_column).cast("long").alias("row_number"), failure)
    return rows.select("source_table", "row_number", "failure.*")


def _success(evaluated: int, unexpected: int, mostly: float) -> bool:
    if evaluated == 0:
        return True
    return (evaluated - unexpected) / evaluated >= mostly


def run_suite(df: DataFrame, checks: list[Check]) -> list[dict]:
    """Evaluate a suite; returns one result dict per check, in suite order.

    All row checks share one scan, which also counts missing values and finds the most frequent bad ones.
    """
    exprs = [e for i, c in enumerate(checks) if c.kind not in ("unique", "column_set") for e in _row_exprs(i, c)]
    values = df.agg(*exprs).first().asDict() if exprs else {}
    results = []
    for i, check in enumerate(checks):
        evaluated, unexpected, missing = values.get(f"e{i}", 0), values.get(f"u{i}", 0), values.get(f"n{i}", 0)
        observed, bad = None, _bad_values(values.get(f"b{i}"))
        success = _success(evaluated, unexpected, check.mostly)
        if check.kind == "mean_range":
            observed = values[f"m{i}"]
            success = observed is None or (
                (check.min_value is None or observed >= check.min_value)
                and (check.max_value is None or observed <= check.max_value)
            )
            unexpected = int(not success)
        elif check.kind == "unique":
            scope = df.filter(F.expr(check.condition)) if check.condition else df
            counts = scope.groupBy(*check.columns).agg(F.count(F.lit(1)).alias("n"))
            repeated = F.when(F.col("n") > 1, F.concat_ws("|", *check.columns))
            row = counts.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dups"),
                F.coalesce(F.sum(F.when(F.array_contains(F.array(*(F.col(c).isNull() for c in check.columns)), True),
                                        F.col("n"))), F.lit(0)).alias("missing"),
                F.max_by(repeated, "n").alias("most"), F.max("n").alias("times"),
            ).first()
            evaluated, unexpected, missing = row["rows"], row["dups"], row["missing"]
            bad = [{"value": row["most"], "rows": row["times"]}] if unexpected else []
            success = _success(evaluated, unexpected, check.mostly)
        elif check.kind == "column_set":
            expected, actual = set(check.columns), set(df.columns)
            success = actual == expected
            observed = {"missing": sorted(expected - actual), "unexpected": sorted(actual - expected)}
        results.append({
            "rule_id": check.rule_id,
            "column_name": check.column_name,
            "check_kind": check.kind,
            "severity": check.severity,
            "dimension": check.dimension,
            "requirement": check.requirement,
            "mostly": float(check.mostly),
            "min_value": check.min_value,
            "max_value": check.max_value,
            "evaluated_count": evaluated,
            "missing_count": missing,
            "unexpected_count": unexpected,
            "unexpected_percent": (100.0 * unexpected / evaluated) if evaluated else 0.0,
            "bad_values": bad,
            "observed": observed,
            "success": bool(success),
        })
    return results


def report_frame(spark: SparkSession, results: list[dict], stage: str | None = None) -> DataFrame:
    rows = [tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in results]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    if stage is not None:
        df = df.select(F.lit(stage).alias("stage"), *df.columns)
    return df


def stage_summary(stage: str, results: list[dict]) -> dict:
    failed = [r for r in results if not r["success"]]
    worst = max((r["severity"] for r in failed), key=lambda s: SEVERITY_RANK[s], default=None)
    return {
        "stage": stage,
        "success": not any(r["severity"] == CRITICAL for r in failed),
        "worst_failed_severity": worst,
        "failed_rule_ids": sorted({r["rule_id"] for r in failed}),
        "failed_critical_rule_ids": sorted({r["rule_id"] for r in failed if r["severity"] == CRITICAL}),
        "checks": len(results),
        "checks_failed": len(failed),
        "results": results,
    }


def requirement_readiness(spark: SparkSession, summaries: list[dict]) -> DataFrame:
    """Per analytical requirement, the number of rules that serve it and which of them failed, by severity."""
    checks = spark.createDataFrame(
        [(r["rule_id"], r["requirement"], r["severity"], r["success"]) for s in summaries for r in s["results"]],
        "rule_id string, requirements string, severity string, success boolean",
    ).withColumn("requirement", F.explode(F.split("requirements", ",")))
    failed = {s: F.sort_array(F.collect_set(F.when(~F.col("success") & (F.col("severity") == s), F.col("rule_id"))))
              for s in SEVERITY_RANK}
    worst = F.coalesce(*(F.when(F.size(f"failed_{s}") > 0, F.lit(s)) for s in SEVERITY_RANK))
    return checks.groupBy("requirement").agg(
        F.count_distinct("rule_id").alias("rules"), *(rules.alias(f"failed_{s}") for s, rules in failed.items())
    ).withColumn("worst_severity", worst)


def save_report(spark: SparkSession, path: str, summary: dict) -> None:
    """Save one stage report as JSON."""
    write_json(spark, path, summary)


def enforce(*summaries: dict) -> None:
    """Raise ``GateBlocked`` if critical checks failed, naming the stages, rules and counts."""
    failures = [(s["stage"], r["rule_id"], r["unexpected_count"]) for s in summaries for r in s["results"]
                if not r["success"] and r["severity"] == CRITICAL]
    if failures:
        raise GateBlocked(failures)


# ------------------------------------------------------------------ suites

def raw_catalogue_checks() -> list[Check]:
    return [
        Check("DQ-S1", "not_null", "track_id"),
        Check("DQ-S2", "not_null", "artists", mostly=0.999),
        Check("DQ-S6", "not_null", "track_genre", mostly=0.999),
        Check("DQ-S3", "range", "popularity", min_value=0, max_value=100),
        Check("DQ-S4", "range", "duration_ms", severity=WARNING, mostly=0.99, min_value=1, max_value=600000),
        Check("DQ-S5", "range", "danceability", min_value=0, max_value=1),
        Check("DQ-S5", "range", "energy", min_value=0, max_value=1),
        Check("DQ-S5", "range", "valence", min_value=0, max_value=1),
        Check("DQ-S7", "column_set", columns=P.CATALOGUE_COLUMNS),
    ]


def raw_awards_checks(max_year: int | None = None) -> list[Check]:
    max_year = max_year or date.today().year
    return [
        Check("DQ-G1", "not_null", "year"),
        Check("DQ-G1", "range", "year", min_value=1958, max_value=max_year),
        Check("DQ-G2", "not_null", "category"),
        Check("DQ-G3", "in_set", "winner", values=("True", "False")),
        Check("DQ-G4", "not_null", "nominee", severity=WARNING, mostly=0.995),
        Check("DQ-G5", "not_null", "artist", severity=WARNING, mostly=0.60),
    ]


def prepared_track_checks() -> list[Check]:
    return [
        Check("DQ-P1", "not_null", "track_id"),
        Check("DQ-P2", "not_null", "artist_key"),
        Check("DQ-P3", "range", "popularity", min_value=0, max_value=100),
        Check("DQ-P4", "range", "danceability", min_value=0, max_value=1),
        Check("DQ-P4", "range", "energy", min_value=0, max_value=1),
        Check("DQ-P4", "range", "valence", min_value=0, max_value=1),
        Check("DQ-P5", "in_set", "is_grammy_artist", values=(0, 1)),
        Check("DQ-G8", "in_set", "genre_family", values=P.GENRE_FAMILIES),
        Check("DQ-P13", "mean_range", "is_zero_popularity", severity=WARNING, min_value=0, max_value=0.20),
        Check("DQ-G10", "unique", columns=("song_key", "artist_key"), condition="is_primary_song = 1"),
    ]


def prepared_award_checks(max_year: int | None = None) -> list[Check]:
    max_year = max_year or date.today().year
    return [
        Check("DQ-P6", "range", "year", min_value=1958, max_value=max_year),
        Check("DQ-P7", "not_null", "category"),
        Check("DQ-P8", "in_set", "winner_flag", values=(0, 1)),
        Check("DQ-P9", "not_null", "artist_key", severity=WARNING, mostly=0.60),
        Check("DQ-G6", "in_set", "match_method", values=P.MATCH_METHODS),
        Check("DQ-G7", "in_set", "artist_source", values=P.ARTIST_SOURCES),
        Check("DQ-G13", "in_set", "recognition_tier", values=P.RECOGNITION_TIERS),
        Check("DQ-G9", "not_null", "category_family"),
        Check("DQ-G9", "in_set", "category_family", values=P.CATEGORY_FAMILIES, mostly=0.90),
        Check("DQ-G14", "in_set", "recognition_tier", values=("none",), condition="match_method = 'none'"),
        Check("DQ-G14", "not_in_set", "recognition_tier", values=("none",), condition="match_method != 'none'"),
    ]


def metrics_checks(min_fact_rows: int = 100_000, max_fact_rows: int = 10_000_000) -> list[Check]:
    return [
        Check("DQ-P10", "range", "duplicate_grain_rows", min_value=0, max_value=0),
        Check("DQ-P11", "range", "grammy_match_rate_pct", severity=WARNING, min_value=25, max_value=100),
        Check("DQ-P12", "range", "fact_track_rows", min_value=min_fact_rows, max_value=max_fact_rows),
        Check("DQ-P14", "range", "grammy_match_rate_pct", severity=WARNING, min_value=40, max_value=100),
        Check("DQ-P15", "range", "song_confirmation_rate_pct", severity=INFO, min_value=0, max_value=100),
        Check("DQ-P16", "range", "genre_tie_share_pct", severity=WARNING, min_value=0, max_value=15),
        Check("DQ-P17", "range", "tier_c_share_pct", severity=WARNING, min_value=0, max_value=17.1),
    ]


def link_checks(placeholders=P.PLACEHOLDER_KEYS) -> list[Check]:
    return [
        Check("DQ-G11", "unique", columns=("award_bk", "artist_key")),
        Check("DQ-G12", "not_in_set", "artist_key", values=tuple(placeholders)),
    ]
