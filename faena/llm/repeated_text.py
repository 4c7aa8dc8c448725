"""Remove passages that an earlier document already has.

A window of fifty words is judged by whether a document with a smaller id holds it too. Sending every window by itself
would multiply the text, so windows are grouped the way genome tools group k-mers: each belongs to the bucket of its
minimiser, the least hash among its five-word grams. Neighbouring windows mostly share their minimiser and travel as
one packed string of fingerprints. In its bucket, sorting brings equal windows together.

Windows that repeat within a piece of the input are settled before anything is sent, so copies add little. A bucket
that is too large for a task's memory is passed on window by window and settled by a second, finer exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.stored import stored
from faena.llm.words import NOT_SPACE, covered, find_words, hash_runs, hash_words, mix, pieces, runs, within_rows

WINDOW = 50
GRAM = 5
#: Windows that a task sorts at once.
MOST_WINDOWS = 1 << 20

_ROW = "doc_id bigint, digest bigint, start int, count int"


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """The least gram hash of each window, by doubling."""
    least, size, grams = hash_runs(hashes, GRAM), 1, WINDOW - GRAM + 1
    while 2 * size <= grams:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - (grams - size)], least[grams - size :])


def _repeats(prints: np.ndarray, bucket: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows a document with a smaller id has too."""
    by_doc = np.argsort(doc, kind="stable")
    order = by_doc[np.argsort(prints[by_doc], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = (prints[order[1:]] != prints[order[:-1]]) | (bucket[order[1:]] != bucket[order[:-1]])
    first = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(order), bool)
    later[order] = doc[order] > first
    return later


def _batch(row: np.ndarray, start: np.ndarray, count: np.ndarray, doc, digest, bucket=None, prints=None) -> pa.RecordBatch:
    size = len(row)
    return pa.record_batch(
        {
            "doc_id": pa.array(doc[row], pa.int64()),
            "digest": pa.array(digest[row], pa.int64()),
            "start": pa.array(start, pa.int32()),
            "count": pa.array(count, pa.int32()),
            "bucket": pa.nulls(size, pa.int64()) if bucket is None else pa.array(bucket, pa.int64()),
            "prints": pa.nulls(size, pa.binary()) if prints is None else pa.array(prints, pa.binary()),
        }
    )


def _packed_windows(documents: DataFrame) -> DataFrame:
    """Runs of windows of one minimiser, and runs that are known to be repeated (without a bucket)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 4 << 20):
            words = find_words(piece["text"], NOT_SPACE)
            at = within_rows(words, WINDOW)
            if not len(at):
                continue
            hashes, row = hash_words(words), words.row[at]
            prints, bucket = hash_runs(hashes, WINDOW)[at], _minimisers(hashes)[at]
            doc, digest = (piece[name].to_numpy() for name in ("doc_id", "digest"))
            later = _repeats(prints, bucket, doc[row])
            place = at - words.first[row]
            bounds = np.searchsorted(row, np.arange(piece.num_rows + 1))
            start, end = runs(later, bounds)
            yield _batch(row[start], place[start], end - start, doc, digest)

            rest = np.flatnonzero(~later)
            new = np.ones(len(rest), bool)
            new[1:] = (bucket[rest[1:]] != bucket[rest[:-1]]) | (row[rest[1:]] != row[rest[:-1]]) | (np.diff(rest) > 1)
            start = np.flatnonzero(new)
            end = np.append(start[1:], len(rest))
            packed, first = prints[rest].tobytes(), rest[start]
            own = [packed[8 * a : 8 * b] for a, b in zip(start.tolist(), end.tolist())]
            yield _batch(row[first], place[first], end - start, doc, digest, bucket[first].view(np.int64), own)

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").cast("string").alias("text"),
    ).where(F.col("doc_id").isNotNull())
    return texts.mapInArrow(run, f"{_ROW}, bucket bigint, prints binary")


def _settle(table: pa.Table) -> pa.RecordBatch:
    """The repeated runs among whole buckets."""
    count, start = table["count"].to_numpy(), table["start"].to_numpy()
    prints = np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint64)
    row = np.repeat(np.arange(len(count)), count)
    bucket, doc = table["bucket"].to_numpy()[row], table["doc_id"].to_numpy()
    later = _repeats(prints, bucket, doc[row])
    bounds = np.concatenate([[0], np.cumsum(count)])
    first, end = runs(later, bounds)
    own = row[first]
    return _batch(own, start[own] + first - bounds[own], end - first, doc, table["digest"].to_numpy())


def _settle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle batches that are sorted by bucket. Runs of a bucket that is too large are given back as they are."""
    held: list[pa.RecordBatch] = []
    windows, large = 0, None
    for batch in batches:
        known = pc.is_null(batch["bucket"])
        yield batch.filter(known)
        batch = batch.filter(pc.invert(known))
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            bucket = part["bucket"].to_numpy()
            if large is not None:
                same = int(np.searchsorted(bucket, large, side="right"))
                yield part.slice(0, same)
                part, bucket = part.slice(same), bucket[same:]
                if not len(bucket):
                    continue
                large = None
            held.append(part)
            windows += int(pc.sum(part["count"]).as_py())
            if windows < MOST_WINDOWS:
                continue
            table = pa.Table.from_batches(held)
            whole = int(np.searchsorted(table["bucket"].to_numpy(), bucket[-1], side="left"))
            if whole:
                yield _settle(table.slice(0, whole))
            rest = table.slice(whole)
            held, windows = rest.to_batches(), int(pc.sum(rest["count"]).as_py())
            if windows >= MOST_WINDOWS:
                yield from held
                held, windows, large = [], 0, bucket[-1]
    if held:
        yield _settle(pa.Table.from_batches(held))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per window of the runs that are still open."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            count = part["count"].to_numpy()
            row = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            prints = np.frombuffer(b"".join(part["prints"].to_pylist()), np.uint64)
            bucket = part["bucket"].to_numpy().view(np.uint64)[row]
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"].take(pa.array(row)),
                    "digest": part["digest"].take(pa.array(row)),
                    "start": pa.array(part["start"].to_numpy()[row] + place, pa.int32()),
                    "count": pa.array(np.ones(len(row)), pa.int32()),
                    "window": pa.array(mix(prints ^ bucket).view(np.int64), pa.int64()),
                }
            )


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of windows that a document with a smaller id has too: `doc_id`, the text's `digest`, `start` and `count`."""
    rows = _packed_windows(documents)
    # Runs that are known already have no bucket; their own digest spreads them.
    spread = F.coalesce("bucket", F.xxhash64("digest", "start"))
    settled = rows.repartition(spread).sortWithinPartitions("bucket").mapInArrow(_settle_buckets, rows.schema)
    settled = stored(settled, "repeated-runs")
    open_windows = settled.where(F.col("bucket").isNotNull()).mapInArrow(_unpack, f"{_ROW}, window bigint")
    least = open_windows.groupBy("window").agg(F.min("doc_id").alias("least"))
    later = open_windows.join(least, "window").where(F.col("doc_id") > F.col("least"))
    columns = ["doc_id", "digest", "start", "count"]
    return settled.where(F.col("bucket").isNull()).select(*columns).unionByName(later.select(*columns))


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """`doc_id`, `n_words`, `n_removed` and the `kept` text of every document row.

    Words are runs without white space. Each word is removed that lies in a window of fifty words which also starts in
    a document with a smaller id; the kept words are joined by one space. Windows are judged on the input, so the
    result does not depend on any order. `doc_id` is an integer; a document without one loses nothing and takes
    nothing from others, and documents of the same id take nothing from each other. A null text has no words. Other
    columns are ignored.
    """
    found = repeated_runs(documents).groupBy("doc_id", "digest").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").cast("string").alias("text"),
    )

    def run(batches):
        for piece in pieces(batches, "text"):
            words = find_words(piece["text"], NOT_SPACE)
            lists = piece["runs"]
            row = pc.list_parent_indices(lists).to_numpy()
            flat = lists.flatten()
            start = words.first[row] + flat.field("start").to_numpy()
            size = len(words.start)
            gone = covered(size, start, start + flat.field("count").to_numpy() + WINDOW - 1)
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            length = np.where(gone, 0, words.end - words.start + 1)
            keep = np.flatnonzero(~gone)
            # Copy the kept words, each with one more byte, which becomes the space after it.
            to = np.cumsum(length[keep]) - length[keep]
            index = np.arange(int(length.sum())) + np.repeat(words.start[keep] - to, length[keep])
            joined = words.data[index]
            joined[to + length[keep] - 1] = 32
            ends = np.concatenate([[0], np.cumsum(length)])[words.first]
            whole = joined.tobytes()
            kept = [whole[a : max(a, b - 1)].decode() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "n_words": pa.array(words.counts, pa.int64()),
                    "n_removed": pa.array(np.diff(removed), pa.int64()),
                    "kept": pa.array(kept, pa.string()),
                }
            )

    return texts.join(found, ["doc_id", "digest"], "left").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )
