"""Streaming jobs that keep report tables current while data arrives.

Each job reads a folder where exported files arrive (comments, or issue pages),
keeps its per-key state in Spark's state store across micro-batches (the daily
comment counts keep theirs in the sink), and writes every batch's changed keys to
an exactly-once changelog sink (see ``faena.streaming.changelog``). All state is a ``max`` of a struct ordered by
the fields that rank versions, so the final table does not depend on the order
in which files arrive or on where batch boundaries fall. Restarting with the
same checkpoint folder continues where the last run stopped.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena import config, schemas, session
from faena.functions import scalars
from faena.operators import comments as comments_ops
from faena.operators import ingest
from faena.plans import reports
from faena.plans.snapshot import Export
from faena.streaming import changelog


BATCHES_PER_RUN = 6


def comment_arrivals(spark: SparkSession, folder: str, batches: int = BATCHES_PER_RUN) -> DataFrame:
    """Exported comment rows as a stream of the Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schemas.ISSUE_COMMENTS).option(
        "maxBytesPerTrigger", changelog.batch_bytes(spark, folder, batches)
    ).parquet(folder)


def page_arrivals(spark: SparkSession, folder: str, batches: int = BATCHES_PER_RUN) -> DataFrame:
    """Export pages as a stream of the Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schemas.ISSUE_PAGES).option(
        "maxBytesPerTrigger", changelog.batch_bytes(spark, folder, batches)
    ).parquet(folder)


# -- comment versions -----------------------------------------------------------------

VERSION_SCHEMA = (
    "comment_id bigint, CLAVE string, comment_pos bigint, created timestamp_ntz, "
    "author string, body string, deleted boolean"
)


def comment_version_updates(arrivals: DataFrame) -> DataFrame:
    """Newest version of every comment seen so far, emitted when it changes.

    The state store keeps one struct per ``comment_id`` (newest export, then
    newest edit, then greatest body), the same choice as the batch comment log.
    The shuffle is on ``comment_id``, which spreads evenly however busy an
    issue is.
    """
    v = comments_ops.comment_versions(arrivals)
    best = F.max(F.struct(
        "exported_at", "updated_at", "body", "CLAVE", "comment_pos", "created", "author"
    )).alias("m")
    return v.groupBy("comment_id").agg(best).select(
        "comment_id", "m.CLAVE", "m.comment_pos", "m.created", "m.author", "m.body"
    )


# -- last listed comment of every issue ---------------------------------------------

LAST_COMMENT_SCHEMA = (
    "CLAVE string, comment_id bigint, comment_pos bigint, created timestamp_ntz, "
    "author string, body string, deleted boolean"
)


def last_comment_version_updates(arrivals: DataFrame) -> DataFrame:
    """Newest version of every comment, plus every issue the comment id was ever listed under.

    The extra set is tiny (one issue for a well-formed export) and tells the
    batch handler which issues may have lost a comment to another issue.
    """
    v = comments_ops.comment_versions(arrivals)
    best = F.max(F.struct(
        "exported_at", "updated_at", "body", "CLAVE", "comment_pos", "created", "author"
    )).alias("m")
    return v.groupBy("comment_id").agg(best, F.collect_set("CLAVE").alias("seen")).select(
        "comment_id", "m.CLAVE", "m.comment_pos", "m.created", "m.author", "m.body", "seen"
    )


def last_comment_batch(spark: SparkSession, versions_sink: str, last_sink: str):
    """``foreachBatch`` handler keeping the last comment of every issue.

    A batch holds the comments whose newest version changed. An issue that only
    gained or updated comments gets a new last comment if the best of its changed
    comments is not below its present one, so only the ids and positions of the
    (per-issue) last-comment table are read. An issue that may have lost its last
    comment, because a comment id moved to another issue or was exported again at
    a lower position, is recomputed from the versions changelog; in a well-formed
    export that set is empty and the versions are never scanned. Tables that grow
    with the issues are joined by merging, so no batch collects them on the driver.
    """
    pick = F.max_by(
        F.struct("comment_id", "comment_pos", "created", "author", "body"),
        F.struct("comment_pos", "comment_id"),
    ).alias("m")
    cols = ["CLAVE", "comment_id", "comment_pos", "created", "author", "body"]

    def best(comments: DataFrame) -> DataFrame:
        return comments.groupBy("CLAVE").agg(pick).select("CLAVE", "m.*", F.lit(False).alias("deleted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        changed = batch.select(*cols, F.lit(False).alias("deleted"))
        changelog.batch_writer(versions_sink, ["comment_id"], VERSION_SCHEMA)(changed, batch_id)
        previous = changelog.current(
            spark, last_sink, ["CLAVE"], "CLAVE string, comment_id bigint, comment_pos bigint, deleted boolean",
            before_batch=batch_id,
        ).select("CLAVE", F.col("comment_id").alias("_id"), F.col("comment_pos").alias("_pos")).hint("merge")
        moved = batch.select(F.explode("seen").alias("CLAVE"), F.col("CLAVE").alias("_now")).filter(
            F.col("CLAVE") != F.col("_now")
        ).select("CLAVE")
        lowered = batch.select("CLAVE", "comment_pos", F.col("comment_id").alias("_id")).join(
            previous, ["CLAVE", "_id"]
        ).filter(F.coalesce(F.col("comment_pos") < F.col("_pos"), F.lit(True))).select("CLAVE")
        lost = moved.unionByName(lowered).distinct().persist()
        out = best(batch).join(previous, "CLAVE", "left").filter(
            F.col("_id").isNull() | (F.struct("comment_pos", "comment_id") >= F.struct("_pos", "_id"))
        ).drop("_pos", "_id")
        if not lost.isEmpty():
            ids = changelog.current(
                spark, versions_sink, ["comment_id"], "comment_id bigint, CLAVE string, deleted boolean"
            ).join(lost, "CLAVE", "left_semi").select("comment_id")
            now = changelog.current(spark, versions_sink, ["comment_id"], VERSION_SCHEMA)
            redone = best(now.join(ids, "comment_id", "left_semi"))
            gone = lost.join(redone.hint("merge"), "CLAVE", "left_anti").select(
                "CLAVE", F.lit(None).cast("bigint").alias("comment_id"),
                F.lit(None).cast("bigint").alias("comment_pos"),
                F.lit(None).cast("timestamp_ntz").alias("created"),
                F.lit(None).cast("string").alias("author"), F.lit(None).cast("string").alias("body"),
                F.lit(True).alias("deleted"),
            )
            out = out.join(lost.hint("merge"), "CLAVE", "left_anti").unionByName(redone).unionByName(gone)
        changelog.batch_writer(last_sink, ["CLAVE"], LAST_COMMENT_SCHEMA)(out, batch_id)
        lost.unpersist()
        batch.unpersist()

    return handle


def stream_last_comment(spark: SparkSession, arrivals_folder: str, checkpoint: str, sink: str) -> DataFrame:
    """Last listed comment of every issue, kept current from the comment stream."""
    session.prepare(spark)
    versions, last = f"{sink}/versions", f"{sink}/last"
    changelog.run_available(
        last_comment_version_updates(comment_arrivals(spark, arrivals_folder)), checkpoint,
        each_batch=last_comment_batch(spark, versions, last),
    )
    return changelog.current(spark, last, ["CLAVE"], LAST_COMMENT_SCHEMA)


# -- comments per project and day ---------------------------------------------------

COMMENT_RANK_SCHEMA = (
    "comment_id bigint, exported_at timestamp, updated_at timestamp_ntz, body string, CLAVE string, "
    "comment_pos bigint, created timestamp_ntz"
)
COMMENT_DAY_SCHEMA = "comment_id bigint, exported_at timestamp, updated_at timestamp_ntz, SOLUCION string, day date"
DAILY_STEP_SCHEMA = "SOLUCION string, day date, step bigint, batch_id bigint"


def daily_comment_batch(spark: SparkSession, versions_sink: str, days_sink: str, steps_sink: str):
    """``foreachBatch`` handler that counts comments per project and day as their newest versions change.

    A comment whose newest version changes adds one to the group of its new version and takes one from that of its
    previous version, so it counts once however often and wherever it is exported. Each batch writes its steps, which
    replace those of an earlier attempt at the same batch; a count is the sum of its steps.

    Earlier batches are read without their texts: times of export and edit decide between almost all versions. Where
    these are equal and the groups differ, the greater text decides, and only then the stored versions are read.
    """
    def newest(versions: DataFrame) -> DataFrame:
        best = F.max(F.struct("exported_at", "updated_at", "body", "CLAVE", "comment_pos", "created")).alias("m")
        return versions.groupBy("comment_id").agg(best).select("comment_id", "m.*")

    def with_group(versions: DataFrame) -> DataFrame:
        return versions.select(
            "comment_id", "exported_at", "updated_at",
            scalars.project_of(F.col("CLAVE")).alias("SOLUCION"), F.to_date("created").alias("day"),
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.batch_writer(versions_sink)(newest(batch), batch_id)
        arrived = spark.read.schema(COMMENT_RANK_SCHEMA).parquet(f"{versions_sink}/batch_id={batch_id}")
        # Few comments arrive again, so the earlier rows are cut to them by hashing, before any sort.
        before = changelog.current(spark, days_sink, ["comment_id"], COMMENT_DAY_SCHEMA, before_batch=batch_id).join(
            arrived.select("comment_id").hint("shuffle_hash"), "comment_id", "left_semi"
        ).select(
            "comment_id", F.struct("exported_at", "updated_at").alias("_rank"),
            F.col("SOLUCION").alias("old_SOLUCION"), F.col("day").alias("old_day"),
        ).persist()
        rank, known = F.struct("exported_at", "updated_at"), with_group(arrived).join(before, "comment_id", "left")
        changed = known.filter(F.col("_rank").isNull() | (rank > F.col("_rank"))).drop("_rank")
        same_group = F.struct("SOLUCION", "day").eqNullSafe(F.struct("old_SOLUCION", "old_day"))
        tied = known.filter((rank == F.col("_rank")) & ~same_group).select("comment_id", "old_SOLUCION", "old_day")
        if tied.count():
            stored = spark.read.schema(f"{COMMENT_RANK_SCHEMA}, batch_id bigint").parquet(versions_sink)
            rivals = stored.filter(F.col("batch_id") <= batch_id).join(tied, "comment_id", "left_semi")
            changed = changed.unionByName(with_group(newest(rivals)).join(tied, "comment_id"))
        changelog.batch_writer(days_sink, ["comment_id"], COMMENT_DAY_SCHEMA)(changed, batch_id)
        before.unpersist()
        written = spark.read.schema(f"{COMMENT_DAY_SCHEMA}, old_SOLUCION string, old_day date").parquet(
            f"{days_sink}/batch_id={batch_id}"
        )
        steps = written.select("SOLUCION", "day", F.lit(1).alias("step")).unionByName(
            written.select(F.col("old_SOLUCION").alias("SOLUCION"), F.col("old_day").alias("day"), F.lit(-1).alias("step"))
        ).filter(F.col("day").isNotNull()).groupBy("SOLUCION", "day").agg(F.sum("step").alias("step"))
        changelog.batch_writer(steps_sink)(steps.filter(F.col("step") != 0), batch_id)

    return handle


def stream_daily_comment_counts(spark: SparkSession, arrivals_folder: str, checkpoint: str, sink: str) -> DataFrame:
    """Comments per project and creation day, each comment once in its newest version, kept current from the stream.

    What a restart needs lies in ``sink``, so the stream itself keeps no state.
    """
    session.prepare(spark)
    versions, days, steps = f"{sink}/versions", f"{sink}/days", f"{sink}/steps"
    changelog.run_available(
        comments_ops.comment_versions(comment_arrivals(spark, arrivals_folder)), checkpoint,
        each_batch=daily_comment_batch(spark, versions, days, steps),
    )
    if not changelog.exists(spark, steps):
        return spark.createDataFrame([], "SOLUCION string, day date, comments bigint")
    counts = spark.read.schema(DAILY_STEP_SCHEMA).parquet(steps).groupBy("SOLUCION", "day")
    return counts.agg(F.sum("step").alias("comments")).filter(F.col("comments") > 0)


# -- recent comments on the blockers ------------------------------------------------

BLOCKER_COMMENT_SCHEMA = (
    "comment_id bigint, CLAVE string, created timestamp_ntz, author string, body string, deleted boolean"
)


def blocker_comment_batch(spark: SparkSession, blocker_keys: DataFrame, sink: str):
    """``foreachBatch`` handler keeping the comments whose newest version is on a blocker.

    A changed comment on a blocker is written; a changed comment that was on a
    blocker before but no longer is gets a tombstone. Only the ids in the (small)
    sink of blocker comments are read, never the whole comment log. The batch is
    used once, since each use would update the stream's state again.
    """
    keys = blocker_keys.select(F.col("CLAVE_BLOQUEO").alias("CLAVE")).distinct().withColumn("_on", F.lit(True))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = changelog.current(
            spark, sink, ["comment_id"], "comment_id bigint, deleted boolean", before_batch=batch_id
        ).withColumn("_was", F.lit(True))
        found = batch.join(keys, "CLAVE", "left").join(before, "comment_id", "left").filter("_on OR _was").select(
            "comment_id",
            *[F.when(F.col("_on"), F.col(c)).alias(c) for c in ("CLAVE", "created", "author", "body")],
            F.col("_on").isNull().alias("deleted"),
        )
        changelog.batch_writer(sink, ["comment_id"], BLOCKER_COMMENT_SCHEMA)(found, batch_id)

    return handle


def stream_blocker_comments(
    spark: SparkSession,
    export_root: str,
    arrivals_folder: str,
    checkpoint: str,
    sink: str,
    as_of: datetime = config.SNAPSHOT_AS_OF,
    days: int = config.LOOKBACK_DAYS,
) -> DataFrame:
    """Recent comments on the blockers, kept current from the comment stream."""
    ex = Export(spark, export_root, config.ReportConfig(as_of=as_of, lookback_days=days))
    keys = reports.blocker_keys(ex)
    staged = session.scratch_path(spark, "blocker_keys")
    keys.write.parquet(staged)
    keys = spark.read.parquet(staged)
    changelog.run_available(
        comment_version_updates(comment_arrivals(spark, arrivals_folder)), checkpoint,
        each_batch=blocker_comment_batch(spark, keys, sink),
    )
    latest = changelog.current(spark, sink, ["comment_id"], BLOCKER_COMMENT_SCHEMA)
    threshold = F.lit(as_of - timedelta(days=days)).cast("timestamp_ntz")
    return latest.filter(F.col("created") >= threshold).select(
        "comment_id", "CLAVE", F.col("created").alias("FECHA_COMENTARIO"),
        F.col("author").alias("AUTOR_COMENTARIO"), F.col("body").alias("COMENTARIO"),
    )


# -- current issue table ------------------------------------------------------------

CURRENT_ISSUE_SCHEMA = (
    "CLAVE string, issue_pos bigint, updated timestamp_ntz, ESTADO string, "
    "ESTADO_AGRUPADO string, HBS_ESTIMADAS double, HBS_RESTANTES double, listings bigint"
)


def current_issue_updates(pages: DataFrame, cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """Per key, its newest listing so far (latest update, then greatest position) and listing count."""
    issues = ingest.clean(ingest.flatten(ingest.listings(pages)), cfg).select(
        "CLAVE", "issue_pos", scalars.parse_utc(F.col("ACTUALIZACION")).alias("updated"),
        "ESTADO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES",
    )
    best = F.max(F.struct(
        "updated", "issue_pos", "ESTADO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES"
    )).alias("m")
    return issues.groupBy("CLAVE").agg(best, F.count(F.lit(1)).alias("listings")).select(
        "CLAVE", "m.issue_pos", "m.updated", "m.ESTADO", "m.ESTADO_AGRUPADO",
        "m.HBS_ESTIMADAS", "m.HBS_RESTANTES", "listings",
    )


def stream_current_issues(spark: SparkSession, arrivals_folder: str, checkpoint: str, sink: str) -> DataFrame:
    """Newest listing of every issue and how often it was listed, kept current from the arriving pages."""
    session.prepare(spark)
    changelog.run_available(
        current_issue_updates(page_arrivals(spark, arrivals_folder)), checkpoint,
        each_batch=changelog.batch_writer(sink, ["CLAVE"], CURRENT_ISSUE_SCHEMA),
    )
    return changelog.current(spark, sink, ["CLAVE"], CURRENT_ISSUE_SCHEMA)
