"""One export snapshot and the shared tables derived from it.

``Export`` reads the five exported tables with their declared schemas and builds,
lazily, the tables every report shares: the listings, the typed issue table (all
projects and in scope), link edges and the comment log. ``stage()`` writes the
typed issues and comments once to the shared checkpoint folder and reads them
back, so the reports of one run reuse them instead of parsing the JSON again,
and a lost executor recomputes from the written table rather than from the raw
export. ``share_issues()`` does so for the issues alone, for a report that reads
them in several branches. Nothing is kept in the session, so an export that is
replaced in place is read anew.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faena import config, schemas, session
from faena.operators import comments as comments_ops
from faena.operators import history, ingest, links
from faena.sources import export

log = logging.getLogger(__name__)


class Export:
    """Lazily derived tables of one export folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cfg: config.ReportConfig | None = None,
    ) -> None:
        self.spark = session.prepare(spark)
        self.root = root
        self.cfg = cfg or config.ReportConfig()
        self.comment_dates = Observation("comment_dates")
        self._staged: dict[str, DataFrame] = {}

    # -- exported tables ---------------------------------------------------------
    @cached_property
    def projects(self) -> DataFrame:
        return export.projects(self.spark, self.root)

    @cached_property
    def field_catalog(self) -> DataFrame:
        return export.field_catalog(self.spark, self.root)

    @cached_property
    def pages(self) -> DataFrame:
        return export.issue_pages(self.spark, self.root)

    @cached_property
    def raw_comments(self) -> DataFrame:
        return export.issue_comments(self.spark, self.root)

    @cached_property
    def changes(self) -> DataFrame:
        return export.issue_changes(self.spark, self.root)

    # -- shared derived tables ---------------------------------------------------
    @cached_property
    def listings(self) -> DataFrame:
        return ingest.listings(self.pages)

    @cached_property
    def flat(self) -> DataFrame:
        return ingest.flatten(self.listings)

    @property
    def issues(self) -> DataFrame:
        """Typed listings of all projects, with their typed ``links``."""
        if "issues" in self._staged:
            return self._staged["issues"]
        return self._issues_unstaged

    @cached_property
    def _issues_unstaged(self) -> DataFrame:
        """Typed listings, derived anew by each plan that reads them, with only the fields it needs."""
        return ingest.clean(ingest.flatten(self.listings, keep_links=True), self.cfg)

    @property
    def clean(self) -> DataFrame:
        return self.issues.select(*schemas.CLEAN_ISSUE_COLUMNS)

    @cached_property
    def scope(self) -> DataFrame:
        return ingest.category_projects(self.projects, self.cfg.category)

    @property
    def scoped_with_links(self) -> DataFrame:
        return ingest.in_scope(self.issues, self.scope)

    @property
    def scoped(self) -> DataFrame:
        return self.scoped_with_links.select(*schemas.CLEAN_ISSUE_COLUMNS)

    @property
    def edges(self) -> DataFrame:
        """Link edges of the in-scope listings."""
        return links.link_edges(self.scoped_with_links)

    @property
    def all_edges(self) -> DataFrame:
        """Link edges of every listing of every project."""
        return links.link_edges(self.issues)

    @property
    def blocking(self) -> DataFrame:
        return links.blocking_edges(self.edges)

    @cached_property
    def history(self) -> DataFrame:
        """The periods of every issue in the change log, written once for all that read them."""
        path = session.scratch_path(self.spark, "issue_history")
        history.issue_history(self.changes, self.cfg).write.parquet(path)
        return self.spark.read.parquet(path)

    @property
    def comments(self) -> DataFrame:
        """Typed comment log, each comment once."""
        if "comments" in self._staged:
            return self._staged["comments"]
        return self._comments_unstaged

    def comments_near(self, keys: DataFrame, key_col: str = "CLAVE") -> DataFrame:
        """At least the comments on the issues among ``keys``; cheaper than ``comments`` when these are few."""
        if "comments" in self._staged:
            return self._staged["comments"]
        return comments_ops.read_comments_near(self.raw_comments, keys, key_col)

    @cached_property
    def _comments_unstaged(self) -> DataFrame:
        return comments_ops.read_comments(self.raw_comments, self.comment_dates)

    # -- staging -----------------------------------------------------------------
    def share_issues(self) -> "Export":
        """Write the typed issues once, for a report that reads them in several branches."""
        path = session.scratch_path(self.spark, "issues")
        self._issues_unstaged.write.parquet(path)
        self._staged["issues"] = self.spark.read.parquet(path)
        return self

    def stage(self, folder: str | None = None) -> "Export":
        """Write the typed issues and comments once and read them back."""
        folder = folder or session.scratch_path(self.spark, "stage")
        for name, df in (("issues", self._issues_unstaged), ("comments", self._comments_unstaged)):
            path = f"{folder}/{name}"
            df.write.parquet(path)
            self._staged[name] = self.spark.read.parquet(path)
        try:
            metrics = self.comment_dates.get
            log.warning(
                "comments: %s exported rows, %s with an unreadable creation time",
                metrics.get("rows"), metrics.get("unreadable_created"),
            )
        except Exception:
            log.warning("comments: creation-time metrics unavailable")
        return self

    def unreadable_comment_dates(self) -> int | None:
        """Rows whose creation time did not parse, once the comments have been read."""
        try:
            return int(self.comment_dates.get.get("unreadable_created"))
        except Exception:
            return None


def today(cfg: config.ReportConfig):
    return F.to_date(F.lit(cfg.as_of).cast("timestamp_ntz"))
