"""A failed daily run leaves published outputs as they were; the current-issue
merge is idempotent and replaces a row only on a later update."""

import os
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from faena import jobs, session
from faena.plans import current
from faena.plans.snapshot import Export
from faena.streaming import changelog
from faena.streaming.jobs import LAST_COMMENT_SCHEMA, last_comment_batch
from tests.sample_export import AS_OF, write_export


@pytest.fixture(scope="module")
def export_root(spark, tmp_path_factory):
    return write_export(spark, str(tmp_path_factory.mktemp("publish")))


def _snapshot(folder):
    out = {}
    for base, _, files in os.walk(folder):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(base, f), "rb") as fh:
                    out[os.path.relpath(os.path.join(base, f), folder)] = fh.read()
    return out


def test_current_issue_merge(spark, export_root, scratch):
    table = f"{scratch}/current"
    ex = Export(spark, export_root)
    first = {r.CLAVE: r for r in current.merge_export(ex, table).collect()}
    assert len(first) == 10 and all(r.listings == 1 for r in first.values())
    again = current.merge_export(ex, table)
    assert again.exceptAll(current.newest_listings(ex.clean)).count() == 0
    assert len(again.collect()) == 10

    later = ex.clean.filter(F.col("CLAVE").isin("ALFA-1", "ALFA-2")).withColumn(
        "ACTUALIZACION", F.when(F.col("CLAVE") == "ALFA-1", F.lit("2024-04-01T10:00:00.000+0100"))
        .otherwise(F.lit("2024-01-01T10:00:00.000+0100"))
    ).withColumn("ESTADO", F.lit("Cerrada"))
    merged = {r.CLAVE: r for r in current.merge(current.read_current(spark, table), current.newest_listings(later)).collect()}
    assert merged["ALFA-1"].ESTADO == "Cerrada" and merged["ALFA-1"].updated == datetime(2024, 4, 1, 9)
    assert merged["ALFA-2"].ESTADO == first["ALFA-2"].ESTADO
    assert merged["ALFA-2"].updated == first["ALFA-2"].updated


NAMES = ["REGISTROS", "FASES", "BLOQUEOS", "HBS", "COMENTARIOS_BLOQUEO"]


def test_replaced_export_is_read_anew(spark, scratch):
    root = write_export(spark, f"{scratch}/export")
    assert jobs.issue_register(spark, root, as_of=AS_OF).count() == 9
    pages = spark.read.parquet(f"{root}/issue_pages.parquet").filter("start_at = 0")
    pages = spark.createDataFrame(pages.collect(), pages.schema)
    pages.write.mode("overwrite").parquet(f"{root}/issue_pages.parquet")
    assert jobs.issue_register(spark, root, as_of=AS_OF).count() == 6


def test_only_local_sessions_get_a_local_scratch_folder():
    conf = SimpleNamespace(get=lambda key, default: default)
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="checkpoint"):
        session.checkpoint_root(SimpleNamespace(conf=conf, sparkContext=context))


def test_last_comment_that_moves_down_gives_way(spark, scratch):
    handle = last_comment_batch(spark, f"{scratch}/versions", f"{scratch}/last")
    schema = ("comment_id bigint, CLAVE string, comment_pos bigint, created timestamp_ntz, author string, body string, "
              "seen array<string>")
    row = lambda i, pos: (i, "A-1", pos, None, "x", f"c{i}", ["A-1"])
    handle(spark.createDataFrame([row(1, 2), row(2, 3), row(3, 5)], schema), 0)
    handle(spark.createDataFrame([row(3, 1)], schema), 1)
    last = changelog.current(spark, f"{scratch}/last", ["CLAVE"], LAST_COMMENT_SCHEMA).collect()
    assert [(r.comment_id, r.comment_pos) for r in last] == [(2, 3)]
