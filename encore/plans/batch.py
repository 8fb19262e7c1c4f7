"""Composed jobs: transform and integrate, warehouse load, gated batch.

A batch is one Spark application: the gates are actions that run before any
publication, the load stages all seven star tables in a new version and then
publishes them with one commit record, and the batch log is upserted by
batch_id after every load attempt.  Several batches may load at the same time:
one that finds a newer version than it started from counts again and retries.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import presets as P
from encore.operators import kpis, metrics, quality, star, stats
from encore.plans.workspace import Workspace
from encore.session import Scratch, run_concurrently
from encore.sources.export import export_tables
from encore.sources.extract import awards_extract, read_catalogue_csv, write_awards_extract, write_catalogue_extract
from encore.sources.files import write_json
from encore.sources.store import Commit, Conflict, VersionedStore

LOGGER = logging.getLogger(__name__)

STAR_NAMESPACE = "warehouse"
LOG_NAMESPACE = "batch_log"

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("strategy", T.StringType()),
    T.StructField("target_rows_before", T.StringType()), T.StructField("target_rows_after", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()), T.StructField("notes", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])


def prepared_tables(ws: Workspace) -> dict[str, DataFrame]:
    """The four prepared tables of a batch."""
    return {
        "prepared_tracks": ws.prepared_tracks,
        "prepared_grammys": ws.prepared_awards,
        "prepared_bridge": ws.bridge,
        "prepared_metrics": integration_metrics(ws),
    }


def integration_metrics(ws: Workspace) -> DataFrame:
    """The batch's one-row metrics table (built once per workspace)."""
    return ws.batch_metrics


def transform_and_integrate(ws: Workspace, output_dir: str) -> DataFrame:
    """Build the four prepared tables; one summary row per table with its location.

    Tracks, awards and links are the workspace's own written tables; the
    metrics row is written to ``output_dir`` with its JSON copy.
    """
    spark = ws.spark
    ws.build_prepared()
    tables = prepared_tables(ws)
    metrics_path = f"{output_dir}/prepared_metrics"
    tables["prepared_metrics"].write.mode("overwrite").parquet(metrics_path)
    metrics_row = spark.read.parquet(metrics_path).first().asDict()
    write_json(spark, f"{output_dir}/integration_metrics.json", metrics_row)
    rows = [
        ("prepared_tracks", metrics_row["fact_track_rows"], ws.scratch.table_path("prepared_tracks")),
        ("prepared_grammys", metrics_row["rows_grammy_raw"], ws.scratch.table_path("prepared_awards")),
        ("prepared_bridge", metrics_row["bridge_rows"], ws.scratch.table_path("bridge")),
        ("prepared_metrics", 1, metrics_path),
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, path string")


def published_rows(store: VersionedStore, at: Commit | None = None) -> dict[str, int]:
    """Row count of each star table in the current version, or in the one in ``at``; 0 without a version."""
    rows = (at or store.latest(STAR_NAMESPACE)).rows
    return {name: rows.get(name, 0) for name in P.STAR_TABLES}


def append_log(store: VersionedStore, writes: DataFrame) -> DataFrame:
    """Upsert batch-log writes by batch_id into the stored log; other writers' entries stay."""
    table = "etl_batch_log"
    return store.update(LOG_NAMESPACE, lambda base: {
        table: metrics.upsert_batch_log(store.read(LOG_NAMESPACE, table, base), writes)})[table]


def _publish(store: VersionedStore, version: str, after: dict[str, int]) -> dict[str, int]:
    """Publish a staged version; returns the row counts of the version it follows."""
    while True:
        base = store.latest(STAR_NAMESPACE)
        try:
            store.publish(STAR_NAMESPACE, version, base, after)
            return published_rows(store, base)
        except Conflict:
            LOGGER.info("another batch was published in the meantime; counting again")


def warehouse_load(ws: Workspace, store: VersionedStore, dag_id: str = "encore", run_id: str | None = None,
                   strategy: str = "replace", summary_path: str | None = None) -> DataFrame:
    """Publish the seven star tables all at once, log the batch, return before/after counts."""
    spark = ws.spark
    started = datetime.now(timezone.utc)
    before = published_rows(store)
    status, after, error = "failed", before, None
    try:
        tables = ws.star_tables()
        # the constraint check and the (still invisible) staging writes overlap
        done = run_concurrently({
            "violations": lambda: star.constraint_violations(tables).filter(F.col("violations") > 0).collect(),
            "staged": lambda: store.stage(STAR_NAMESPACE, tables),
        }, workers=2)
        if done["violations"]:
            detail = ", ".join(f"{r.table_name}: {r.constraint_name} ({r.violations})" for r in done["violations"])
            raise star.LoadError(f"constraint violations: {detail}")
        version, staged = done["staged"]
        after = run_concurrently({name: staged[name].count for name in P.STAR_TABLES})
        before = _publish(store, version, after)
        status = "success"
    except Exception as exc:
        error = exc
    finished = datetime.now(timezone.utc)
    notes = integration_metrics(ws).first().asDict() if status == "success" else {"error": str(error)}
    notes["match_rate_pct"] = notes.get("grammy_match_rate_pct")
    log_row = spark.createDataFrame([(
        ws.batch_id, dag_id, run_id or ws.batch_id, strategy, json.dumps(before), json.dumps(after), status,
        started, finished, json.dumps(notes, default=str), finished,
    )], LOG_SCHEMA)
    append_log(store, log_row)
    result = spark.createDataFrame(
        [(name, before[name], after[name]) for name in P.STAR_TABLES],
        "table_name string, rows_before bigint, rows_after bigint",
    )
    if summary_path:
        write_json(spark, summary_path, {"batch_id": ws.batch_id, "status": status, "rows_before": before,
                                        "rows_after": after})
    if error is not None:
        raise error
    return result


def star_tables(store: VersionedStore, at: Commit | None = None) -> dict[str, DataFrame]:
    """The seven star tables of one published version."""
    at = at or store.latest(STAR_NAMESPACE)
    if at.version is None:
        raise star.LoadError("no warehouse has been published yet")
    return {name: store.read(STAR_NAMESPACE, name, at) for name in P.STAR_TABLES}


def recognition_statistics(artist_level: DataFrame) -> DataFrame:
    """Rank test, effect size and bootstrap interval side by side, per recognition and basis."""
    keys = ["recognition", "basis"]
    effect = stats.effect_size(artist_level).drop("n_grammy", "n_non")
    return stats.rank_test(artist_level).join(effect, keys, "full").join(stats.bootstrap_interval(artist_level), keys, "full")


def kpi_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The KPI reports of a warehouse's star tables; the popularity of each artist is stored, as several build on it."""
    fa, ft, b = tables["fact_grammy_award"], tables["fact_track_artist"], tables["bridge_award_artist"]
    y, c, a, g = tables["dim_year"], tables["dim_award_category"], tables["dim_artist"], tables["dim_genre"]
    artist_level = Scratch(ft.sparkSession, "kpis").materialise(kpis.artist_level_popularity(ft, a), "artist_level", "zstd")
    return {
        "kpi_integration_coverage": kpis.integration_coverage(fa),
        "kpi_coverage_by_method": kpis.coverage_by_method(fa),
        "kpi_coverage_by_tier": kpis.coverage_by_tier(fa),
        "kpi_coverage_by_decade": kpis.coverage_by_decade(fa, y),
        "kpi_awards_per_year": kpis.awards_per_year(fa, y),
        "kpi_awards_by_family_decade": kpis.awards_by_family_decade(fa, y, c),
        "kpi_popularity_by_recognition": kpis.popularity_by_recognition(ft),
        "kpi_artist_level_popularity": artist_level,
        "kpi_within_genre_gap": kpis.within_genre_gap(ft, g, b),
        "kpi_awards_by_dominant_genre": kpis.awards_by_dominant_genre(b, fa, a),
        "kpi_genre_category_heatmap": kpis.genre_category_heatmap(b, fa, a, c),
        "kpi_awards_profile_by_decade": kpis.awards_profile_by_decade(fa, y, b, ft),
        "kpi_top_awarded_catalogue_artists": kpis.top_awarded_catalogue_artists(b, fa, y, a),
        "kpi_top_awarded_all": kpis.top_awarded_all(b, fa, y, a),
        "kpi_dedupe_impact": kpis.dedupe_impact(ft),
        "kpi_statistics": recognition_statistics(artist_level),
    }


def export_kpis(tables: dict[str, DataFrame], folder: str) -> dict:
    """Write every KPI report as CSV, with a summary of row counts and first rows; returns the summary."""
    return export_tables(kpi_tables(tables), folder, "csv", summary_name="kpi_summary.json")


def run_gates(stage_inputs: dict[str, tuple[DataFrame, list[quality.Check]]], report_dir: str) -> list[dict]:
    """Run every suite of a gate stage concurrently, save each report, return the summaries.

    A stage that is not in ``quality.STAGES`` is an error, raised before any suite runs.
    """
    if unknown := sorted(set(stage_inputs) - set(quality.STAGES)):
        raise ValueError(f"unknown gate stage: {', '.join(unknown)}")

    def run(stage: str) -> dict:
        df, checks = stage_inputs[stage]
        summary = quality.stage_summary(stage, quality.run_suite(df, checks))
        quality.save_report(df.sparkSession, f"{report_dir}/{stage}.json", summary)
        return summary

    return list(run_concurrently({stage: (lambda s=stage: run(s)) for stage in stage_inputs}).values())


def raw_gates(ws: Workspace, report_dir: str, max_year: int | None = None) -> list[dict]:
    """The gates of both raw tables."""
    return run_gates({
        "raw_catalogue": (ws.raw_catalogue, quality.raw_catalogue_checks()),
        "raw_awards": (awards_extract(ws.nominations), quality.raw_awards_checks(max_year)),
    }, report_dir)


def prepared_gates(ws: Workspace, report_dir: str, min_fact_rows: int = 100_000, max_fact_rows: int = 10_000_000,
                   max_year: int | None = None) -> list[dict]:
    """The gates of the four prepared tables."""
    return run_gates({
        "prepared_tracks": (ws.prepared_tracks, quality.prepared_track_checks()),
        "prepared_grammys": (ws.prepared_awards, quality.prepared_award_checks(max_year)),
        "prepared_metrics": (integration_metrics(ws), quality.metrics_checks(min_fact_rows, max_fact_rows)),
        "prepared_bridge": (ws.bridge, quality.link_checks()),
    }, report_dir)


def check_regression(ws: Workspace, store: VersionedStore, report_dir: str, min_rate: float, max_drop: float) -> dict | None:
    """Compare the match rate with the last successful batch; save the verdict and log a warning if it fell."""
    log = store.read(LOG_NAMESPACE, "etl_batch_log")
    if log is None:
        return None
    verdict = metrics.match_rate_regression(integration_metrics(ws), log, min_rate, max_drop).first().asDict()
    write_json(ws.spark, f"{report_dir}/match_rate_regression.json", verdict)
    if not verdict["success"]:
        LOGGER.warning("match rate %s after %s in the last successful batch", verdict["current_rate"],
                       verdict["previous_rate"])
    return verdict


OUTCOME = ("status string, blocked_rules array<string>, track_fact_rows bigint, award_fact_rows bigint, "
           "bridge_rows bigint")


def gated_batch(ws: Workspace, store: VersionedStore, report_dir: str, kpi_dir: str,
                min_fact_rows: int = 100_000, max_fact_rows: int = 10_000_000, max_year: int | None = None,
                min_rate: float = 0.40, max_drop: float = 0.02) -> tuple[DataFrame, dict]:
    """Extracts, raw gates, integration, prepared gates, load and KPIs.

    Returns the one-row outcome and its details: the gates' summaries, the match-rate verdict and, if blocked, the
    message with failed rules and counts, which is also saved beside the reports.  A failed gate ends the batch before
    the next step; such a batch publishes nothing and writes neither a KPI nor a log entry.
    """
    out = ws.scratch.table_path("batch")
    details: dict = {}
    try:
        details["raw"] = run_concurrently({
            "catalogue": lambda: write_catalogue_extract(ws.raw_catalogue, f"{out}/raw_catalogue"),
            "awards": lambda: write_awards_extract(awards_extract(ws.nominations), f"{out}/raw_awards"),
            "gates": lambda: raw_gates(ws, report_dir, max_year),
        })["gates"]
        quality.enforce(*details["raw"])
        transform_and_integrate(ws, f"{out}/prepared")
        details["prepared"] = prepared_gates(ws, report_dir, min_fact_rows, max_fact_rows, max_year)
        quality.enforce(*details["prepared"])
        details["regression"] = check_regression(ws, store, report_dir, min_rate, max_drop)
        warehouse_load(ws, store)
        export_kpis(star_tables(store), kpi_dir)
        status, blocked = "success", []
    except quality.GateBlocked as reason:
        LOGGER.warning("batch %s is blocked: %s", ws.batch_id, reason)
        details["blocked"] = str(reason)
        write_json(ws.spark, f"{report_dir}/blocked.json", {"batch_id": ws.batch_id, "reason": str(reason)})
        status, blocked = "blocked", reason.rules
    rows = published_rows(store)
    outcome = ws.spark.createDataFrame([(status, blocked, rows["fact_track_artist"], rows["fact_grammy_award"],
                                         rows["bridge_award_artist"])], OUTCOME)
    return outcome, details


def fingerprint(table: DataFrame) -> tuple[int, ...]:
    """Row count and two sums of row hashes: equal for tables with the same rows in any order."""
    columns = sorted(table.columns)
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(int(x or 0) for x in table.agg(F.count(F.lit(1)), *sums).first())


def rerun_batch(run: Callable[[int], DataFrame], store: VersionedStore) -> DataFrame:
    """Run a gated batch twice and compare the star tables.

    ``run`` takes the number of the run, reads, gates and loads everything anew into ``store`` and returns the outcome.
    Returns per star table the second run's status and its rows after the first run, before and after the second.  A
    second successful run that changes the content of a table is an error.
    """
    run(1).collect()
    first = published_rows(store)
    earlier = store.latest(STAR_NAMESPACE)
    status = run(2).first()["status"]
    after = published_rows(store)
    if status == "success":
        versions = [star_tables(store, at) for at in (earlier, store.latest(STAR_NAMESPACE))]
        prints = run_concurrently({(i, name): (lambda t=tables[name]: fingerprint(t))
                                   for i, tables in enumerate(versions) for name in P.STAR_TABLES})
        if changed := [name for name in P.STAR_TABLES if prints[0, name] != prints[1, name]]:
            raise star.LoadError(f"the rerun changed the content of {', '.join(changed)}")
    return store.spark.createDataFrame(
        [(name, status, first[name], published_rows(store, earlier)[name], after[name]) for name in P.STAR_TABLES],
        "table_name string, status string, first_rows bigint, rows_before bigint, rows_after bigint",
    )


def load_deliveries(spark: SparkSession, source_dir: str, exports: dict[int, str], store: VersionedStore, folder: str,
                    min_fact_rows: int = 100_000) -> DataFrame:
    """Run a gated batch for each CSV export of the catalogue in turn, with the awards in ``source_dir``.

    Returns per delivery the batch's status and blocked rules, and what the warehouse holds after it: the delivery that
    the live tables came from, their row counts and the entries of the batch log.  Reports are saved in ``folder``.
    """
    rows = []
    for delivery, path in exports.items():
        ws = Workspace(spark, source_dir, f"delivery-{delivery}")
        ws.inputs["catalogue_listings"] = read_catalogue_csv(spark, path, ws.materialise)
        outcome, _ = gated_batch(ws, store, f"{folder}/reports-{delivery}", f"{folder}/kpis", min_fact_rows)
        live = store.read(STAR_NAMESPACE, "fact_track_artist")
        batch_id = None if live is None else live.agg(F.max("batch_id")).first()[0]
        log = store.read(LOG_NAMESPACE, "etl_batch_log")
        status, blocked, *counts = outcome.first()
        rows.append((delivery, status, blocked, batch_id and int(batch_id.removeprefix("delivery-")), *counts,
                     0 if log is None else log.count()))
    return spark.createDataFrame(rows, "delivery int, status string, blocked_rules array<string>, live_delivery int, "
                                       "track_fact_rows bigint, award_fact_rows bigint, bridge_rows bigint, log_rows bigint")
