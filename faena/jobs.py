"""Runnable jobs: each reads an export folder and returns one result DataFrame.

Every job takes the Spark session and the folder holding the exported tables
(``projects``, ``field_catalog``, ``issue_pages``, ``issue_comments``, ``issue_changes`` as Parquet),
plus its own parameters with defaults. Jobs that depend on "today" take an
``as_of`` UTC instant; the default is the as-of of the bundled snapshot.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena import config, session
from faena.functions.render import render_cells
from faena.operators import history as history_ops
from faena.operators import ingest, links
from faena.plans import analytics, daily, graph, history, reports
from faena.plans.snapshot import Export
from faena.sources import sheets

AS_OF = config.SNAPSHOT_AS_OF
log = logging.getLogger(__name__)


def _export(spark: SparkSession, root: str, as_of: datetime = AS_OF, **kw) -> Export:
    return Export(spark, root, config.ReportConfig(as_of=as_of, **kw))


def _written(spark: SparkSession, rows: DataFrame, output: str | None, purpose: str) -> DataFrame:
    path = output or session.scratch_path(spark, purpose)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- reading the export ------------------------------------------------------------

def read_projects(spark: SparkSession, root: str) -> DataFrame:
    """Exported projects with the name of their optional category."""
    return ingest.project_list(_export(spark, root).projects)


def category_projects(spark: SparkSession, root: str, category: str = config.DEFAULT_CATEGORY) -> DataFrame:
    """Projects of the report category: the reporting scope."""
    return ingest.category_projects(_export(spark, root).projects, category)


def read_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Field ids with display name, report column and whether the export asks for them."""
    return ingest.field_columns(_export(spark, root).field_catalog)


def read_issue_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed issue, rank order and repeats kept."""
    return _export(spark, root).listings


def select_fields(spark: SparkSession, root: str) -> DataFrame:
    """The requested fields of each listing, as raw JSON text per field id."""
    return ingest.select_fields(_export(spark, root).listings)


def flatten_issues(spark: SparkSession, root: str) -> DataFrame:
    """One flat text row per listing under the report column names."""
    return _export(spark, root).flat


def clean_issues(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The typed issue table, written to ``output`` (a scratch folder by default) and read back."""
    return _written(spark, _export(spark, root).clean, output, "clean_issues")


def scoped_issues(spark: SparkSession, root: str, category: str = config.DEFAULT_CATEGORY) -> DataFrame:
    """Typed issues of the report category's projects."""
    return _export(spark, root, category=category).scoped


def read_comments(spark: SparkSession, root: str) -> DataFrame:
    """The comment log, each comment once in its latest version; logs how many creation times cannot be read."""
    ex = _export(spark, root)
    log.warning("comments: %s exported rows have an unreadable creation time", analytics.unreadable_comment_dates(ex))
    return analytics.comment_log(ex)


def issues_by_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The flat issue table of an export whose tracker gave its fields new ids: each column's field is found by name.

    Logs every column whose field has a new id or none.
    """
    ex = _export(spark, root)
    columns = ingest.fields_by_catalog(ex.field_catalog)
    for (column, found), (_, expected) in zip(columns, config.FIELD_COLUMNS):
        if found != expected:
            log.warning("%s: field %s is now %s", column, expected, found or "missing, so the column is empty")
    return ingest.flatten(ex.listings, columns=columns)


def issue_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Status and responsible of every issue over time, written to ``output`` (a scratch folder by default)."""
    ex = _export(spark, root)
    return _written(spark, history_ops.issue_history(ex.changes, ex.cfg), output, "issue_history")


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    return analytics.drop_empty_columns(_export(spark, root))


# -- the five reports ---------------------------------------------------------------

def _published(ex: Export, build, order: list[str], name: str, out_root: str | None) -> DataFrame:
    return daily.publish_report(ex, build(ex), order, out_root or session.scratch_path(ex.spark, "published"), name)


def issue_register(spark: SparkSession, root: str, as_of: datetime = AS_OF, out_root: str | None = None) -> DataFrame:
    """REGISTROS: its rows, also published below ``out_root`` (a scratch folder by default), as all five reports are."""
    ex = _export(spark, root, as_of).share_issues()
    return _published(ex, reports.issue_register_ordered, ["_o_issue_pos"], config.REPORT_REGISTROS, out_root)


def phase_matrix(spark: SparkSession, root: str, as_of: datetime = AS_OF, out_root: str | None = None) -> DataFrame:
    """FASES."""
    return _published(_export(spark, root, as_of), reports.phase_matrix, ["SOLUCION", "CENTRO"], config.REPORT_FASES, out_root)


def blocker_report(spark: SparkSession, root: str, as_of: datetime = AS_OF, out_root: str | None = None) -> DataFrame:
    """BLOQUEOS."""
    order = ["_o_issue_pos", "_o_edge_pos", "_o_link_pos", "_o_blocker_pos"]
    ex = _export(spark, root, as_of).share_issues()
    return _published(ex, reports.blocker_report_ordered, order, config.REPORT_BLOQUEOS, out_root)


def monthly_workload(spark: SparkSession, root: str, as_of: datetime = AS_OF, out_root: str | None = None) -> DataFrame:
    """HBS."""
    order = ["SOLUCION", "CENTRO", "MES"]
    return _published(_export(spark, root, as_of), reports.monthly_workload, order, config.REPORT_HBS, out_root)


def monthly_workload_keep_null_centre(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """HBS keeping tasks without a centre under a null centre."""
    return reports.monthly_workload(_export(spark, root, as_of), keep_null_centre=True)


def blocker_comments(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                     days: int = config.LOOKBACK_DAYS, out_root: str | None = None) -> DataFrame:
    """COMENTARIOS_BLOQUEO."""
    ex = _export(spark, root, as_of, lookback_days=days).share_issues()
    order = ["CLAVE", "_o_comment_pos"]
    return _published(ex, reports.blocker_comments_ordered, order, config.REPORT_COMENTARIOS, out_root)


def daily_reports(spark: SparkSession, root: str, out_root: str | None = None,
                  as_of: datetime = AS_OF) -> DataFrame:
    """The daily run: publish the five reports below ``out_root``."""
    out_root = out_root or session.scratch_path(spark, "published")
    return daily.daily_reports(_export(spark, root, as_of), out_root)


def blocked_time_report(spark: SparkSession, root: str, as_of: datetime = AS_OF, out_root: str | None = None,
                        name: str = config.REPORT_TIEMPO_BLOQUEO) -> DataFrame:
    """TIEMPO_BLOQUEO: how often and how long each in-scope issue has been blocked, as text cells."""
    return render_cells(_published(_export(spark, root, as_of), history.blocked_time, ["CLAVE"], name, out_root))


def daily_changes(spark: SparkSession, root: str, as_of: datetime = AS_OF, days: int = 1,
                  out_root: str | None = None) -> DataFrame:
    """CAMBIOS: what changed in the in-scope issues in the last ``days``."""
    build = partial(history.daily_changes, days=days)
    return _published(_export(spark, root, as_of), build, ["CLAVE"], config.REPORT_CAMBIOS, out_root)


# -- report building blocks ----------------------------------------------------------

def blocked_last_comments(spark: SparkSession, root: str) -> DataFrame:
    return reports.blocked_last_comments(_export(spark, root))


def last_comment_by_date(spark: SparkSession, root: str) -> DataFrame:
    return analytics.last_comment_by_date(_export(spark, root))


def recent_comments(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                    days: int = config.LOOKBACK_DAYS) -> DataFrame:
    return analytics.recent_comments(_export(spark, root, as_of, lookback_days=days))


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, root).edges


def relations_text(spark: SparkSession, root: str) -> DataFrame:
    return links.relations_text(_export(spark, root).edges)


def blocking_edges(spark: SparkSession, root: str) -> DataFrame:
    return _export(spark, root).blocking


def blocker_lookup(spark: SparkSession, root: str) -> DataFrame:
    ex = _export(spark, root)
    return links.blocker_lookup(ex.clean, ex.blocking)


def task_windows(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return reports.task_windows(_export(spark, root, as_of))


def task_month_shares(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return reports.task_month_shares(_export(spark, root, as_of))


def monthly_totals(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    return analytics.monthly_totals(_export(spark, root, as_of))


def render_cells_of_workload(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """The HBS report rendered as text cells."""
    return render_cells(reports.monthly_workload(_export(spark, root, as_of)))


def write_report(spark: SparkSession, root: str, out_root: str | None = None,
                 name: str = config.REPORT_FASES, as_of: datetime = AS_OF) -> DataFrame:
    """Publish the phase matrix as ``out_root/name``; returns the rows written."""
    out_root = out_root or session.scratch_path(spark, "published")
    ex = _export(spark, root, as_of)
    rows = daily.publish_report(ex, reports.phase_matrix(ex), ["SOLUCION", "CENTRO"], out_root, name)
    return spark.createDataFrame([(name, rows.count())], "name string, rows bigint")


def read_report(spark: SparkSession, root: str, out_root: str | None = None,
                name: str = config.REPORT_FASES, as_of: datetime = AS_OF) -> DataFrame:
    """A published report below ``out_root`` as text cells; an unknown name gives an empty table.

    Without an ``out_root`` there is nothing to read yet, so the phase matrix is published to a scratch folder first.
    """
    if out_root is None:
        out_root = session.scratch_path(spark, "published")
        write_report(spark, root, out_root, name, as_of)
    return sheets.read_sheet(spark, out_root, name)


# -- analyses ------------------------------------------------------------------------

def _analysis(fn):
    def job(spark: SparkSession, root: str, as_of: datetime = AS_OF, **params) -> DataFrame:
        days = params.pop("days", config.LOOKBACK_DAYS)
        return fn(_export(spark, root, as_of, lookback_days=days), **params)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


comment_activity_by_author = _analysis(analytics.comment_activity_by_author)
comment_thread_stats = _analysis(analytics.comment_thread_stats)
comment_date_failures_table = _analysis(analytics.comment_date_failures)
blocked_issue_recent_comments = _analysis(analytics.blocked_issue_recent_comments)
stale_blocked_issues = _analysis(analytics.stale_blocked_issues)
approx_distinct_commenters = _analysis(analytics.approx_distinct_commenters)
approx_top_commented_issues = _analysis(analytics.approx_top_commented_issues)
blocked_hours_by_blocker = _analysis(analytics.blocked_hours_by_blocker)
top_blockers = _analysis(analytics.top_blockers)
blocker_age_by_project = _analysis(analytics.blocker_age_by_project)
approx_blocker_age_quantiles = _analysis(analytics.approx_blocker_age_quantiles)
out_of_scope_blockers = _analysis(analytics.out_of_scope_blockers)
closed_blockers = _analysis(analytics.closed_blockers)
blocked_without_blocker = _analysis(analytics.blocked_without_blocker)
dangling_links = _analysis(analytics.dangling_links)
status_counts_by_project = _analysis(analytics.status_counts_by_project)
milestones_by_month = _analysis(analytics.milestones_by_month)
overdue_open_tasks = _analysis(analytics.overdue_open_tasks)
deadline_risk = _analysis(analytics.deadline_risk)
unscheduled_tasks = _analysis(analytics.unscheduled_tasks)
estimate_vs_remaining = _analysis(analytics.estimate_vs_remaining)
phase_code_anomalies = _analysis(analytics.phase_code_anomalies)
phase_groups_left_out = _analysis(analytics.phase_groups_left_out)
work_code_collisions = _analysis(analytics.work_code_collisions)
multi_centre_issues = _analysis(analytics.multi_centre_issues)
duplicate_listings = _analysis(analytics.duplicate_listings)
date_parse_failures_table = _analysis(analytics.date_parse_failures)
field_catalog_check = _analysis(analytics.field_catalog_check)
monthly_status_flow = _analysis(history.monthly_status_flow)
comment_response_times = _analysis(history.comment_response_times)
delivery_times = _analysis(history.delivery_times)
dependency_schedule = _analysis(graph.dependency_schedule)
capacity_forecast = _analysis(history.capacity_forecast)
blocker_resolution_lag = _analysis(graph.blocker_resolution_lag)
workload_by_project_month = _analysis(analytics.workload_by_project_month)
workload_by_centre_forecast = _analysis(analytics.workload_by_centre_forecast)
workload_by_responsible = _analysis(analytics.workload_by_responsible)
closed_hours_reconciliation_table = _analysis(analytics.closed_hours_reconciliation)
export_profile_table = _analysis(analytics.export_profile)


def comment_date_failures(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantine list of comments whose creation time cannot be read, written as its own output."""
    return _written(spark, comment_date_failures_table(spark, root), output, "comment_date_failures")


def date_parse_failures(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Quarantine list of unreadable issue dates, written as its own output."""
    return _written(spark, date_parse_failures_table(spark, root), output, "date_parse_failures")


class ValidationError(RuntimeError):
    """A run check failed; nothing should be published."""


def export_profile(spark: SparkSession, root: str) -> DataFrame:
    """Export size per project; fails when no listing is in the report scope."""
    profile = export_profile_table(spark, root)
    if profile.filter(F.col("in_scope")).limit(1).count() == 0:
        raise ValidationError("no listing of the export belongs to the report category")
    return profile


def closed_hours_reconciliation(spark: SparkSession, root: str, as_of: datetime = AS_OF,
                                tolerance: float = 1e-6) -> DataFrame:
    """Closed hours of HBS against the register; fails on a difference above ``tolerance``."""
    rec = closed_hours_reconciliation_table(spark, root, as_of)
    worst = rec.agg(F.max(F.abs("difference"))).first()[0]
    if worst is not None and worst > tolerance:
        raise ValidationError(f"closed hours differ by up to {worst} h between HBS and the register")
    return rec


# -- graph analyses ------------------------------------------------------------------

def blocker_chains(spark: SparkSession, root: str) -> DataFrame:
    return graph.blocker_chains(_export(spark, root))


def root_blockers(spark: SparkSession, root: str) -> DataFrame:
    return graph.root_blockers(_export(spark, root))


def link_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.link_components(_export(spark, root))


def dependency_reach(spark: SparkSession, root: str) -> DataFrame:
    return graph.dependency_reach(_export(spark, root))


# -- current-issue table ---------------------------------------------------------------

def current_issues(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the export into the current-issue table at ``table`` and return it."""
    from faena.plans import current

    table = table or session.scratch_path(spark, "current_issues")
    return current.merge_export(_export(spark, root), table)


# -- blocking risk ---------------------------------------------------------------------

def blocked_risk_model(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Open tasks scored by a model of which tasks become blocked (with its held-out AUC)."""
    from faena.plans import risk

    return risk.blocked_risk(_export(spark, root, as_of))
