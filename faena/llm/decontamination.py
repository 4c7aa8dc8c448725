"""Find benchmark passages in documents by winnowing.

Of every six consecutive five-word grams of a text, winnowing keeps the one with the least hash. Two texts that share
ten words in a row share those six grams, so they keep the same one: every shared span of ten words is found, while
only about a third of the grams is compared. Documents' fingerprints are tested against a bitmap of the benchmark's
fingerprints, whose size is fixed, so that almost nothing but real hits is shuffled; the join on the hash and the
extension by neighbouring words decide on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena.llm.words import ALPHANUMERIC, Words, find_words, hash_runs, hash_words, pieces, within_rows

GRAM = 5
WINDOW = 10
_CONTEXT = WINDOW - GRAM
_KEPT_OF = WINDOW - GRAM + 1
#: The bitmap of benchmark fingerprints has 2 ** 24 bits (2 MB), however large the benchmark is. A fuller bitmap lets
#: more grams through to the join, which alone decides.
_BITS = 24
_PRINT = "struct<hash: bigint, at: int, gram: string, before: array<string>, after: array<string>>"


def _winnow(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The words at which a kept gram starts, in rows of `WINDOW` words or more."""
    grams = hash_runs(hashes, GRAM)
    windows = len(hashes) - WINDOW + 1
    if windows <= 0:
        return np.zeros(0, np.int64)
    least = grams[:windows].copy()
    for step in range(1, _KEPT_OF):
        np.minimum(least, grams[step : step + windows], out=least)
    valid = np.zeros(windows, bool)
    valid[within_rows(words, WINDOW)] = True
    kept = np.zeros(len(grams), bool)
    for step in range(_KEPT_OF):
        kept[step : step + windows] |= valid & (grams[step : step + windows] == least)
    return np.flatnonzero(kept)


def _prints(
    words: Words, at: np.ndarray, length: int, values: np.ndarray, around: int = _CONTEXT
) -> Iterator[tuple[int, dict]]:
    """Row and fingerprint of each gram, with the words around it that a shared window can hold."""
    row = np.searchsorted(words.first, at, side="right") - 1
    low, high = words.first[row], words.first[row + 1]
    signed = values.view(np.int64).tolist()
    for i, (r, a, lo, hi) in enumerate(zip(row.tolist(), at.tolist(), low.tolist(), high.tolist())):
        before = words.text(max(lo, a - around), a).split(" ")[::-1] if a > lo and around else []
        after = words.text(a + length, min(hi, a + length + around)).split(" ") if a + length < hi and around else []
        yield r, {"hash": signed[i], "at": a - lo, "gram": words.text(a, a + length), "before": before, "after": after}


def _arrow_prints(found: list[list[dict]]) -> pa.Array:
    words = pa.list_(pa.string())
    fields = [("hash", pa.int64()), ("at", pa.int32()), ("gram", pa.string()), ("before", words), ("after", words)]
    return pa.array(found, pa.list_(pa.struct(fields)))


def _benchmark_prints(benchmark: DataFrame) -> DataFrame:
    """One row per fingerprint of an item: item_id, need (words that a hit must span), length and the gram."""

    def run(batches):
        for piece in pieces(batches, "text"):
            words = find_words(piece["text"], ALPHANUMERIC, lower=True)
            hashes, found, need = hash_words(words), [[] for _ in range(piece.num_rows)], words.counts
            at = _winnow(words, hashes)
            for row, item in _prints(words, at, GRAM, hash_runs(hashes, GRAM)[at]):
                found[row].append(item)
            for length in set(need[(need > 0) & (need < WINDOW)].tolist()):
                at = words.first[:-1][need == length]
                for row, item in _prints(words, at, length, hash_runs(hashes, length)[at], around=0):
                    found[row].append(item)
            yield pa.record_batch(
                {
                    "item_id": piece["item_id"],
                    "need": pa.array(np.minimum(need, WINDOW), pa.int32()),
                    "prints": _arrow_prints(found),
                }
            )

    items = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, need int, prints array<{_PRINT}>"
    return items.mapInArrow(run, schema).select("item_id", "need", F.inline("prints"))


def _bitmap(prints: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Which low bits the benchmark's hashes have, and the lengths of the items that are shorter than a window."""
    place = F.col("hash").bitwiseAND((1 << _BITS) - 1)
    parts = (
        prints.groupBy(F.shiftright(place, 15).alias("part"))
        .agg(
            F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits"),
            F.collect_set(F.when(F.col("need") < WINDOW, F.col("need"))).alias("short"),
        )
        .collect()
    )
    bits = np.zeros(1 << (_BITS - 3), np.uint8)
    for part in parts:
        bits[part["part"] * 4096 : (part["part"] + 1) * 4096] = np.frombuffer(part["bits"], np.uint8)
    return bits, sorted({length for part in parts for length in part["short"]})


def _document_prints(documents: DataFrame, bits: np.ndarray, short: list[int]) -> DataFrame:
    """One row per document: its word count and the fingerprints that the benchmark may have too."""

    def known(values: np.ndarray) -> np.ndarray:
        place = values & np.uint64((1 << _BITS) - 1)
        return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def run(batches):
        for piece in pieces(batches, "text"):
            words = find_words(piece["text"], ALPHANUMERIC, lower=True)
            hashes, found = hash_words(words), [[] for _ in range(piece.num_rows)]
            at = _winnow(words, hashes)
            values = hash_runs(hashes, GRAM)[at]
            hit = known(values)
            for row, item in _prints(words, at[hit], GRAM, values[hit]):
                found[row].append(item)
            for length in short:
                at = within_rows(words, length)
                values = hash_runs(hashes, length)[at]
                hit = known(values)
                for row, item in _prints(words, at[hit], length, values[hit], around=0):
                    found[row].append(item)
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "digest": piece["digest"],
                    "n_words": pa.array(words.counts, pa.int64()),
                    "prints": _arrow_prints(found),
                }
            )

    texts = documents.select("doc_id", F.xxhash64("text").alias("digest"), F.col("text").cast("string").alias("text"))
    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {key}, digest bigint, n_words bigint, prints array<{_PRINT}>")


def _shared(left: Column, right: Column) -> Column:
    """How many words two lists have in common from their start."""
    same = [
        F.when((F.size(left) >= n) & (F.slice(left, 1, n) == F.slice(right, 1, n)), 1).otherwise(0)
        for n in range(1, _CONTEXT + 1)
    ]
    return sum(same[1:], same[0])


def _passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`find_benchmark_passages` for distinct rows, with the text's `digest` and the number of `copies` of the row."""
    prints = _benchmark_prints(benchmark)
    found = _document_prints(documents, *_bitmap(prints))
    # A row without a gram keeps each document, hits or none; the text's digest spreads these rows in the join.
    nothing = [F.lit(None).alias(name) for name in ("at", "gram", "before", "after")]
    itself = F.array(F.struct(F.col("digest").alias("hash"), *nothing).cast(_PRINT))
    rows = found.select("doc_id", "digest", "n_words", F.inline(F.concat(itself, "prints")))
    items = prints.select(
        "hash", "gram", "item_id", "need", F.col("before").alias("item_before"), F.col("after").alias("item_after")
    )
    left, right = _shared(F.col("before"), F.col("item_before")), _shared(F.col("after"), F.col("item_after"))
    hits = (
        rows.join(items, ["hash", "gram"], "left")
        .withColumn("start", F.col("at") - left)
        .withColumn("end", F.col("at") + F.size(F.split("gram", " ")) + right)
        .withColumn("hit", F.col("end") - F.col("start") >= F.col("need"))
    )
    return hits.groupBy("doc_id", "digest").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(F.col("gram").isNull()).alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item_id")))).alias("items"),
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat a benchmark item: `doc_id`, `n_words`, `spans` and `items`, one row per document row.

    Texts are lower-cased (A-Z) and cut into runs of letters, digits and non-ASCII characters. A span (`start`, `end`,
    in words, end exclusive) lies where at least ten words in a row are an item's; an item of fewer words counts where
    it stands whole. `spans` are sorted and may overlap; `items` lists the distinct items that have a span.

    A null or empty text has no words and no spans. Items without words match nothing; an item without an id gives
    spans but isn't listed. Repeated rows each get their result. Other columns are ignored.
    """
    return (
        _passages(documents, benchmark)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("doc_id", "n_words", "spans", "items")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Rows are told apart by `doc_id` and text, nulls being values like any other, so a clean text stays even where its
    id repeats.
    """
    hit = _passages(documents, benchmark).where(F.size("spans") > 0).select(F.col("doc_id").alias("hit_id"), "digest")
    same = documents["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(documents["text"]) == hit["digest"])
    return documents.join(hit, same, "left_anti")


def span_words(spans: Column) -> Column:
    """How many words sorted spans cover together."""
    nothing = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))
        return F.struct((done["total"] + new).alias("total"), F.greatest(done["end"], span["end"]).alias("end"))

    return F.aggregate(spans, nothing, add, lambda done: done["total"].cast("bigint"))
