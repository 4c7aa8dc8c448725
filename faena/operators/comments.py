"""The typed comment log and what the reports take from it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faena.functions import scalars

COMMENT_COLUMNS = ("comment_id", "CLAVE", "comment_pos", "created", "author", "body")


def comment_versions(raw: DataFrame) -> DataFrame:
    """Exported comment rows, typed, with the fields that rank their versions."""
    return raw.select(
        "comment_id",
        F.col("issue_key").alias("CLAVE"),
        F.col("position").alias("comment_pos"),
        scalars.parse_utc(F.col("created")).alias("created"),
        F.col("author.display_name").alias("author"),
        "body",
        F.col("created").alias("raw_created"),
        "exported_at",
        scalars.parse_utc(F.col("updated")).alias("updated_at"),
        F.col("author.account_id").alias("account_id"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per comment_id: its latest export, then latest edit, then greatest body.

    ``max`` of a struct led by the ranking fields is a partial aggregate, so
    exact repeats collapse before the shuffle on ``comment_id`` (a uniformly
    spread key, so the shuffle is not skewed by busy issues). Nulls rank lowest.
    """
    best = F.max(F.struct(
        "exported_at", "updated_at", "body",
        "CLAVE", "comment_pos", "created", "author", "raw_created", "account_id",
    )).alias("v")
    return versions.groupBy("comment_id").agg(best).select(
        "comment_id",
        *[F.col(f"v.{c}").alias(c) for c in (
            "CLAVE", "comment_pos", "created", "author", "body", "raw_created",
            "exported_at", "updated_at", "account_id",
        )],
    )


def read_comments(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Each comment once, in its latest version, with a parsed creation time.

    With an ``observation``, the rows whose creation time does not parse are
    counted while the comments are read (``unreadable_created``), at no extra pass.
    """
    versions = comment_versions(raw)
    if observation is not None:
        versions = versions.observe(
            observation,
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("created").isNull()).alias("unreadable_created"),
        )
    return latest_versions(versions)


def read_comments_near(raw: DataFrame, keys: DataFrame, key_col: str = "CLAVE") -> DataFrame:
    """The latest versions of all comments that some version lists under one of ``keys``.

    A first pass over ids and issue keys alone finds them, so that a report on few issues neither shuffles nor ranks
    the bodies of all comments. The latest version may lie under another issue, so the result is still to be filtered.
    """
    wanted = keys.select(F.col(key_col).alias("_k")).distinct()
    ids = raw.join(wanted, F.col("issue_key") == F.col("_k"), "left_semi").select("comment_id").distinct()
    return latest_versions(comment_versions(raw.join(ids, "comment_id", "left_semi")))


def comments_of(comments: DataFrame, keys: DataFrame, key_col: str = "CLAVE") -> DataFrame:
    """Comments whose issue is among ``keys`` (a semi-join; keys stay distributed).

    Statistics per issue are taken before this filter: their partial aggregate then
    runs ahead of any shuffle on the issue, so a busy issue sends one row per task.
    """
    k = keys.select(F.col(key_col).alias("_k"))
    return comments.join(k, F.col("CLAVE") == F.col("_k"), "left_semi")


def since(comments: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Comments created at or after ``as_of - days``; no upper bound."""
    threshold = as_of - timedelta(days=days)
    return comments.filter(F.col("created") >= F.lit(threshold).cast("timestamp_ntz"))


def last_listed(comments: DataFrame) -> DataFrame:
    """Per issue, the comment with the greatest list position.

    ``max_by`` is a partial aggregate: a busy issue is reduced map-side.
    """
    best = F.max_by(
        F.struct("created", "author", "body"), F.struct("comment_pos", "comment_id")
    ).alias("c")
    return comments.groupBy("CLAVE").agg(best).select(
        "CLAVE",
        F.col("c.created").alias("FECHA_ULTIMO_COMENTARIO"),
        F.col("c.author").alias("AUTOR_ULTIMO_COMENTARIO"),
        F.col("c.body").alias("ULTIMO_COMENTARIO"),
    )


def newest_by_date(comments: DataFrame) -> DataFrame:
    """Per issue, the comment with the latest creation time, ties to the greater position.

    Comments without a creation time rank below every dated one.
    """
    rank = F.struct(
        F.col("created").isNotNull().alias("dated"), "created", "comment_pos", "comment_id"
    )
    best = F.max_by(F.struct("created", "author", "body"), rank).alias("c")
    return comments.groupBy("CLAVE").agg(best).select(
        "CLAVE",
        F.col("c.created").alias("FECHA_ULTIMO_COMENTARIO"),
        F.col("c.author").alias("AUTOR_ULTIMO_COMENTARIO"),
        F.col("c.body").alias("ULTIMO_COMENTARIO"),
    )
