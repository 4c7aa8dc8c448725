"""From the change log to validity periods: which status and responsible an issue had, and from when to when.

A period needs the values that held before it and the start of the next one, which may lie anywhere in the issue's
log. One busy issue can hold a large share of all changes, so its log is never sorted in one task: it is cut into
days, each day is searched on its own, and only one row per issue and day is searched for what lies beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faena import config
from faena.functions import scalars


def nearest(rows: DataFrame, values: dict[str, Column], later: bool = False, order: str = "at") -> DataFrame:
    """Adds to each row the nearest non-null value of another row before it (or after it, if ``later``).

    ``rows`` has ``CLAVE`` and the timestamp ``at``; ``values`` gives an expression for each new column. Rows of an
    issue are compared by ``order``, which must be unique for it and ordered like ``at``.
    """
    marked = rows.withColumns({"_day": F.to_date("at"), **{f"_{name}": value for name, value in values.items()}})
    key, day = (F.desc(order), F.desc("_day")) if later else (F.asc(order), F.asc("_day"))
    pick = F.min_by if later else F.max_by
    days = marked.groupBy("CLAVE", "_day").agg(*[
        pick(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.col(order))).alias(f"_{name}") for name in values
    ])
    beyond = Window.partitionBy("CLAVE").orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("CLAVE", "_day", *[
        F.last(f"_{name}", ignorenulls=True).over(beyond).alias(f"_far_{name}") for name in values
    ])
    within = Window.partitionBy("CLAVE", "_day").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    near = {f"_near_{name}": F.last(f"_{name}", ignorenulls=True).over(within) for name in values}
    return marked.withColumns(near).join(days, ["CLAVE", "_day"]).select(
        *rows.columns, *[F.coalesce(f"_near_{name}", f"_far_{name}").alias(name) for name in values]
    )


def _with_end(starts: DataFrame) -> DataFrame:
    """Adds ``valid_to``, the start of the issue's next row."""
    return nearest(starts, {"valid_to": F.col("at")}, later=True).withColumnRenamed("at", "valid_from")


def issue_history(changes: DataFrame, cfg: config.ReportConfig = config.ReportConfig()) -> DataFrame:
    """One row per issue and longest period without a change of status or responsible.

    Of one field's changes at the same instant the one with the greatest ``change_id`` counts. The history starts at
    the first change of status, with the responsible who was known by then. Periods of an issue follow each other
    without gaps; the last one has no end.
    """
    def latest(name: str, *values: str) -> Column:
        own = F.col("field") == name
        return F.max_by(F.struct(*values), F.when(own, F.col("change_id")))

    instants = changes.filter(F.col("field").isin(config.STATUS_CHANGES, config.RESPONSIBLE_CHANGES)).groupBy(
        F.col("issue_key").alias("CLAVE"), F.col("changed_at").cast("timestamp_ntz").alias("at")
    ).agg(
        latest(config.STATUS_CHANGES, "to_text").alias("status"),
        latest(config.RESPONSIBLE_CHANGES, "to_id", "to_text").alias("person"),
    )
    known = nearest(instants, {"old_status": F.col("status"), "old_person": F.col("person")})
    status, person = F.coalesce("status", "old_status"), F.coalesce("person", "old_person")
    changed = F.col("old_status").isNull() | ~(
        status["to_text"].eqNullSafe(F.col("old_status.to_text"))
        & person["to_id"].eqNullSafe(F.col("old_person.to_id"))
        & person["to_text"].eqNullSafe(F.col("old_person.to_text"))
    )
    starts = known.filter(status.isNotNull() & changed).select(
        "CLAVE", "at", status["to_text"].alias("ESTADO"),
        person["to_id"].alias("RESPONSABLE_ID"), person["to_text"].alias("RESPONSABLE"),
    )
    return _with_end(starts).select(
        "CLAVE", "valid_from", "valid_to", "ESTADO",
        scalars.status_group(F.col("ESTADO"), cfg.status_groups, cfg.status_default).alias("ESTADO_AGRUPADO"),
        "RESPONSABLE_ID", "RESPONSABLE",
    )


def stretches(history: DataFrame) -> DataFrame:
    """One row per issue and unbroken run of periods of one status group, whoever was responsible."""
    periods = history.select("CLAVE", F.col("valid_from").alias("at"), "ESTADO_AGRUPADO")
    starts = nearest(periods, {"before": F.col("ESTADO_AGRUPADO")}).filter(
        ~F.col("before").eqNullSafe(F.col("ESTADO_AGRUPADO"))
    )
    return _with_end(starts.drop("before")).select("CLAVE", "valid_from", "valid_to", "ESTADO_AGRUPADO")


def responsible_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Adds to each of ``moments`` (``CLAVE``, ``at`` and others) who was responsible then, as ``RESPONSABLE_ID``.

    An as-of join without pairs: periods and moments are laid on one time line, and each moment takes the nearest
    period start at or before it.
    """
    person, none = F.struct(F.col("RESPONSABLE_ID").alias("id")), F.lit(None)
    others = [c for c in moments.columns if c not in ("CLAVE", "at")]
    periods = history.select(
        "CLAVE", F.col("valid_from").alias("at"), person.alias("_who"), F.lit(0).cast("bigint").alias("_row"),
        *[none.cast(moments.schema[c].dataType).alias(c) for c in others],
    )
    points = moments.select("CLAVE", "at", none.cast("struct<id: string>").alias("_who"), F.lit(1).cast("bigint").alias("_row"), *others)
    line = periods.unionByName(points).withColumn("_order", F.struct("at", "_row"))
    found = nearest(line, {"_held": F.col("_who")}, order="_order").filter(F.col("_row") == 1)
    return found.select("CLAVE", "at", *others, F.col("_held.id").alias("RESPONSABLE_ID"))
