"""Streaming jobs against their batch definitions, with a restart in the middle.

The comment rows are made up for the test: repeated exports, an edited copy, a
late row, a comment id reused on another issue, and unreadable dates.
"""

import os
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from faena import schemas
from faena.operators import comments as comments_ops
from faena.functions import scalars
from faena.streaming import changelog
from faena.streaming import jobs as stream_jobs

ROWS = [
    # comment_id, issue, position, created, updated, author, body, exported_at
    (1, "A-1", 1, "2025-07-01T10:00:00.000+0200", None, "ana", "hola", datetime(2025, 7, 1, 9)),
    (2, "A-1", 5, "2025-07-02T10:00:00.000+0200", None, "bea", "segundo", datetime(2025, 7, 2, 9)),
    (2, "A-1", 5, "2025-07-02T10:00:00.000+0200", None, "bea", "segundo", datetime(2025, 7, 2, 9)),
    (3, "A-1", 3, "2025-07-03T10:00:00.000+0200", None, "ana", "tarde", datetime(2025, 7, 20, 9)),
    (4, "B-1", 1, "", None, None, "sin fecha", datetime(2025, 7, 3, 9)),
    (5, "B-1", 2, "2025-07-04T10:00:00.000+0200", None, "cris", "v1", datetime(2025, 7, 4, 9)),
    (5, "B-1", 2, "2025-07-04T10:00:00.000+0200", "2025-07-05T10:00:00.000+0200", "cris", "v2", datetime(2025, 7, 5, 9)),
    (6, "C-1", 9, "2025-07-05T10:00:00.000+0200", None, "dani", "movido", datetime(2025, 7, 5, 10)),
    (6, "B-1", 9, "2025-07-05T10:00:00.000+0200", None, "dani", "movido", datetime(2025, 7, 6, 10)),
    (7, "C-1", 1, "not a date", None, "eva", "x", datetime(2025, 7, 6, 11)),
]


def write_arrivals(spark, folder, parts):
    for i, part in enumerate(parts):
        rows = [(c, k, p, cr, up, None if a is None else (f"id-{a}", a, True), b, None, ex)
                for c, k, p, cr, up, a, b, ex in part]
        spark.createDataFrame(rows, schemas.ISSUE_COMMENTS).write.parquet(f"{folder}/slice={i:04d}")


def batch_last(spark):
    raw = spark.createDataFrame(
        [(c, k, p, cr, up, None if a is None else (f"id-{a}", a, True), b, None, ex)
         for c, k, p, cr, up, a, b, ex in ROWS], schemas.ISSUE_COMMENTS)
    log = comments_ops.read_comments(raw)
    best = F.max_by(F.struct("comment_id", "comment_pos", "created", "author", "body"),
                    F.struct("comment_pos", "comment_id")).alias("m")
    return raw, {r.CLAVE: tuple(r.m) for r in log.groupBy("CLAVE").agg(best).collect()}


def test_last_comment_with_restart(spark, scratch):
    arrivals, cp, sink = f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink"
    write_arrivals(spark, arrivals, [ROWS[:4], ROWS[4:7]])
    stream_jobs.stream_last_comment(spark, arrivals, cp, sink)
    write_arrivals_later = [ROWS[7:]]
    for i, part in enumerate(write_arrivals_later, start=2):
        rows = [(c, k, p, cr, up, None if a is None else (f"id-{a}", a, True), b, None, ex)
                for c, k, p, cr, up, a, b, ex in part]
        spark.createDataFrame(rows, schemas.ISSUE_COMMENTS).write.parquet(f"{arrivals}/slice={i:04d}")
    got = stream_jobs.stream_last_comment(spark, arrivals, cp, sink)
    _, expected = batch_last(spark)
    assert {r.CLAVE: (r.comment_id, r.comment_pos, r.created, r.author, r.body) for r in got.collect()} == expected
    assert expected["A-1"][0] == 2 and expected["B-1"][0] == 6 and expected["C-1"][0] == 7


def test_daily_counts_with_restart(spark, scratch):
    """Comment 6 moves to another project after the restart, and is counted there only."""
    arrivals, cp, sink = f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink"
    write_arrivals(spark, arrivals, [ROWS[:5], ROWS[5:8]])
    before = stream_jobs.stream_daily_comment_counts(spark, arrivals, cp, sink).collect()
    assert ("C", date(2025, 7, 5), 1) in before
    write_arrivals(spark, f"{scratch}/in2", [ROWS[8:]])
    spark.read.parquet(f"{scratch}/in2/slice=0000").write.parquet(f"{arrivals}/slice=0002")
    got = stream_jobs.stream_daily_comment_counts(spark, arrivals, cp, sink).collect()
    raw, _ = batch_last(spark)
    log = comments_ops.read_comments(raw).filter("created is not null")
    expected = log.groupBy(scalars.project_of(F.col("CLAVE")), F.to_date("created")).count().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert ("C", date(2025, 7, 5)) not in {row[:2] for row in got}


def test_late_batches_read_one_snapshot_and_what_follows(spark, scratch):
    """Keys 0 to 4 change, vanish and come back over eight batches; batch 5 is replayed."""
    schema, expected = "k bigint, v string, deleted boolean", {}
    write = changelog.batch_writer(scratch, ["k"], schema, snapshot_every=3)
    for batch in [0, 1, 2, 3, 4, 5, 5, 6, 7]:
        rows = [(k, None if (k + batch) % 4 == 0 else f"{k}-{batch}", (k + batch) % 4 == 0) for k in range(batch % 3, 5, 2)]
        write(spark.createDataFrame(rows, schema), batch)
        expected |= {k: v for k, v, _ in rows}
        found = changelog.current(spark, scratch, ["k"], schema)
        assert {r.k: r.v for r in found.collect()} == {k: v for k, v in expected.items() if v}
    sources = {name.rsplit("/", 2)[1] for name in found.inputFiles()}
    assert "upto=5" in sources and "upto=2" not in sources
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan


def _stopped_and_whole(spark, scratch, rows, key, run):
    """What a stream returns after a stop in the middle, and what it returns if all rows arrive at once."""
    first = F.pmod(F.xxhash64(key), F.lit(2)) == 0
    rows.filter(first).write.parquet(f"{scratch}/in/slice=0")
    run(f"{scratch}/in", f"{scratch}/checkpoint", f"{scratch}/sink")
    rows.filter(~first).write.parquet(f"{scratch}/in/slice=1")
    stopped = run(f"{scratch}/in", f"{scratch}/checkpoint", f"{scratch}/sink").collect()
    rows.coalesce(1).write.parquet(f"{scratch}/all/slice=0")
    whole = run(f"{scratch}/all", f"{scratch}/checkpoint-all", f"{scratch}/sink-all").collect()
    return sorted(map(str, stopped)), sorted(map(str, whole))


def test_current_issues_with_restart(spark, data_dir, scratch):
    pages = spark.read.schema(schemas.ISSUE_PAGES).parquet(f"{data_dir}/sf0.001/issue_pages.parquet")
    stopped, whole = _stopped_and_whole(
        spark, scratch, pages, "start_at", lambda *paths: stream_jobs.stream_current_issues(spark, *paths)
    )
    assert stopped == whole and stopped


def test_blocker_comments_with_restart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    comments = spark.read.schema(schemas.ISSUE_COMMENTS).parquet(f"{root}/issue_comments.parquet")
    stopped, whole = _stopped_and_whole(
        spark, scratch, comments, "exported_at", lambda *paths: stream_jobs.stream_blocker_comments(spark, root, *paths)
    )
    assert stopped == whole and stopped


def _batches(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def _comments_in_many_files(spark, folder):
    """48 made-up comments on four issues of two projects, in 24 files."""
    part = [(i, f"{'AB'[i % 2]}-{i % 4}", i, "2025-07-01T10:00:00.000+0000", None, "ana", f"text {i}",
             datetime(2025, 7, 1, 9) + timedelta(minutes=i)) for i in range(48)]
    write_arrivals(spark, f"{folder}-once", [part])
    spark.read.parquet(f"{folder}-once/slice=0000").repartition(24).write.parquet(f"{folder}/slice=0000")


def test_last_comment_takes_many_files_in_few_batches(spark, scratch):
    _comments_in_many_files(spark, f"{scratch}/in")
    got = stream_jobs.stream_last_comment(spark, f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink").collect()
    assert {r.CLAVE: r.comment_id for r in got} == {"A-0": 44, "B-1": 45, "A-2": 46, "B-3": 47}
    assert 1 < _batches(f"{scratch}/cp") <= 2 * stream_jobs.BATCHES_PER_RUN


def test_blocker_comments_use_each_batch_once(spark, scratch):
    """A second use of a streamed batch would update the state store again. Comment 1 leaves the blocker."""
    uses = spark.sparkContext.accumulator(0)

    def counted(comment_id):
        uses.add(1)
        return comment_id

    keys = spark.createDataFrame([("A-1",)], "CLAVE_BLOQUEO string")
    handle = stream_jobs.blocker_comment_batch(spark, keys, f"{scratch}/sink")
    count = F.udf(counted, "bigint").asNondeterministic()
    for number, issues in enumerate([["A-1", "A-1", "B-1"], ["A-1", "B-1", "B-1"]]):
        rows = [(i, key, datetime(2025, 7, 1), "ana", f"text {number}") for i, key in enumerate(issues)]
        batch = spark.createDataFrame(rows, "comment_id bigint, CLAVE string, created timestamp_ntz, author string, body string")
        handle(batch.withColumn("comment_id", count("comment_id")), number)
    found = changelog.current(spark, f"{scratch}/sink", ["comment_id"], stream_jobs.BLOCKER_COMMENT_SCHEMA)
    assert [(r.comment_id, r.CLAVE, r.body) for r in found.collect()] == [(0, "A-1", "text 1")]
    assert uses.value == 6


def test_daily_counts_take_many_files_in_few_batches(spark, scratch):
    _comments_in_many_files(spark, f"{scratch}/in")
    got = stream_jobs.stream_daily_comment_counts(spark, f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink").collect()
    assert sorted(map(tuple, got)) == [("A", date(2025, 7, 1), 24), ("B", date(2025, 7, 1), 24)]
    assert 1 < _batches(f"{scratch}/cp") <= 2 * stream_jobs.BATCHES_PER_RUN


def test_daily_counts_read_no_texts_of_earlier_batches(spark, scratch):
    """Comment 1 arrives again and comment 2 is new. Damaged files stand for the texts, which no reader may need."""
    parts = [[ROWS[0]], [(*ROWS[0][:7], datetime(2025, 7, 2)), ROWS[1]]]
    write_arrivals(spark, f"{scratch}/in", parts)
    handle = stream_jobs.daily_comment_batch(spark, *[f"{scratch}/{name}" for name in ("versions", "days", "steps")])
    for number in range(2):
        arrived = spark.read.parquet(f"{scratch}/in/slice={number:04d}")
        handle(comments_ops.comment_versions(arrived), number)
        for name in os.listdir(f"{scratch}/versions/batch_id={number}"):
            with open(f"{scratch}/versions/batch_id={number}/{name}", "w") as file:
                file.write("damaged for the test")
    steps = spark.read.parquet(f"{scratch}/steps").select("SOLUCION", "day", "step").collect()
    assert sorted(map(tuple, steps)) == [("A", date(2025, 7, 1), 1), ("A", date(2025, 7, 2), 1)]


def test_daily_counts_keep_no_stream_state_and_settle_ties_by_text(spark, scratch):
    """Made-up copies of one export and edit that differ in text and project arrive apart: the greater text counts."""
    exported, created = datetime(2025, 7, 5, 9), "2025-07-05T10:00:00.000+0000"
    copies = [(1, "A-1", 1, created, None, "ana", "m", exported), (1, "B-1", 1, created, None, "ana", "k", exported),
              (1, "C-1", 1, created, None, "ana", "z", exported), (1, "D-1", 1, created, None, "ana", "b", exported)]
    expected = ["A", "A", "C", "C"]
    for number, copy in enumerate(copies):
        write_arrivals(spark, f"{scratch}/part{number}", [[copy]])
        spark.read.parquet(f"{scratch}/part{number}/slice=0000").write.parquet(f"{scratch}/in/slice={number:04d}")
        got = stream_jobs.stream_daily_comment_counts(spark, f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink")
        assert list(map(tuple, got.collect())) == [(expected[number], date(2025, 7, 5), 1)]
    assert not os.path.exists(f"{scratch}/cp/state")


def test_current_issues_take_many_files_in_few_batches(spark, scratch):
    """24 made-up pages, a file each, that list the same issue."""
    pages = spark.range(24).selectExpr(
        "id AS start_at", "1L AS max_results", "24L AS total", "TIMESTAMP '2025-07-31 23:00:00' AS fetched_at",
        "array(named_struct('id', '1', 'key', 'A-1', 'fields', '{}')) AS issues",
    )
    pages.repartitionByRange(24, "start_at").write.parquet(f"{scratch}/in/slice=0")
    got = stream_jobs.stream_current_issues(spark, f"{scratch}/in", f"{scratch}/cp", f"{scratch}/sink").collect()
    assert [(r.CLAVE, r.issue_pos, r.listings) for r in got] == [("A-1", 23, 24)]
    assert 1 < _batches(f"{scratch}/cp") <= 2 * stream_jobs.BATCHES_PER_RUN
