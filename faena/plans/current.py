"""The current-issue table: one row per key, each issue's newest version.

The table lives in versioned folders ``table/v=NNNNNN``; a merge reads the
newest version, combines it with an export and writes the next version, so a
reader always sees a complete version and a failed merge leaves the table as
it was. A key's row is replaced only when the incoming listing was updated
later; merging the same export again leaves the content unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faena.functions import scalars
from faena.plans.snapshot import Export

COLUMNS = (
    "CLAVE", "issue_pos", "updated", "ESTADO", "ESTADO_AGRUPADO",
    "HBS_ESTIMADAS", "HBS_RESTANTES", "listings",
)
SCHEMA = (
    "CLAVE string, issue_pos bigint, updated timestamp_ntz, ESTADO string, "
    "ESTADO_AGRUPADO string, HBS_ESTIMADAS double, HBS_RESTANTES double, listings bigint"
)


def newest_listings(issues: DataFrame) -> DataFrame:
    """Per key: the listing with the latest update (unreadable counts as earliest),
    ties to the greatest position, and the number of listings of the key."""
    typed = issues.select(
        "CLAVE", "issue_pos", scalars.parse_utc(F.col("ACTUALIZACION")).alias("updated"),
        "ESTADO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES",
    )
    best = F.max(F.struct(
        "updated", "issue_pos", "ESTADO", "ESTADO_AGRUPADO", "HBS_ESTIMADAS", "HBS_RESTANTES"
    )).alias("m")
    return typed.groupBy("CLAVE").agg(best, F.count(F.lit(1)).alias("listings")).select(
        "CLAVE", "m.issue_pos", "m.updated", "m.ESTADO", "m.ESTADO_AGRUPADO",
        "m.HBS_ESTIMADAS", "m.HBS_RESTANTES", "listings",
    )


def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by key: an incoming row wins only when its ``updated`` is later."""
    ranked = existing.select(*COLUMNS, F.lit(1).alias("_keep")).unionByName(
        incoming.select(*COLUMNS, F.lit(0).alias("_keep"))
    )
    values = [c for c in COLUMNS if c != "CLAVE"]
    best = F.max_by(F.struct(*values), F.struct("updated", "_keep")).alias("m")
    return ranked.groupBy("CLAVE").agg(best).select("CLAVE", *[F.col(f"m.{c}").alias(c) for c in values])


def _versions(spark: SparkSession, table: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the table (empty when there is none)."""
    versions = _versions(spark, table)
    if not versions:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(f"{table.rstrip('/')}/v={versions[-1]:06d}")


def merge_export(ex: Export, table: str) -> DataFrame:
    """Merge one export into the table and return the new version."""
    spark = ex.spark
    existing = read_current(spark, table)
    merged = merge(existing, newest_listings(ex.clean))
    versions = _versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 0
    path = f"{table.rstrip('/')}/v={nxt:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMA).parquet(path)
