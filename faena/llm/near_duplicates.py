"""Group near-duplicate documents: those linked by a Jaccard similarity of 0.8 or more of their word shingles.

Texts with the same set of shingles are one node from the start, so exact copies cost nothing. Banded MinHash
signatures put similar nodes into common buckets. Comparing all members of a bucket would square its size, so links are
sought in two steps:

1. Each bucket's most central node is its hub. Every node is compared with the hub that it shares most buckets with,
   which joins most of any group.
2. What is left are nodes that share a bucket with a group they don't belong to. Only these are compared with the
   others there, in blocks of bounded size.

Candidates are verified in sequence: signatures are compared batch by batch, and a pair is dropped as soon as the
posterior probability that its similarity reaches the threshold is below `MISS`. Those that survive are confirmed on
their full sets, so no link is wrong, and one is missed only by the stated chances of banding and pruning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.stored import stored
from faena.llm.words import NOT_SPACE, find_words, hash_runs, hash_words, mix, pieces, within_rows
from faena.operators.graph import components

PERCENT = 80
#: 25 bands of 5 hashes miss a pair at the threshold with a chance of 0.00005, and a closer one more rarely.
BANDS, ROWS = 25, 5
HASHES = 128
BATCH = 32
#: The chance at which a pair is given up that may reach the threshold.
MISS = 1e-4
#: Members of a bucket that are compared with each other at once.
BLOCK = 500
#: The filter that finds most nodes that share no bucket has 2 to this power bits, whatever the number of nodes.
FILTER_BITS = 24

_FACTORS = np.random.default_rng(7).integers(1 << 20, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def least_matches(seen: int) -> int:
    """How many of `seen` hashes must agree for the pair to stay: the posterior of a flat prior, summed on a grid."""
    similarity = (np.arange(2000) + 0.5) / 2000
    agree = similarity + (1 - similarity) / 256  # one byte of a hash agrees by chance, too
    reaches = similarity >= PERCENT / 100
    for matches in range(seen + 1):
        weight = np.exp(matches * np.log(agree) + (seen - matches) * np.log1p(-np.minimum(agree, 1 - 1e-12)))
        if weight[reaches].sum() >= MISS * weight.sum():
            return matches
    return seen


_LEAST = {seen: least_matches(seen) for seen in range(BATCH, HASHES + 1, BATCH)}


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, by row; a text of fewer words than `size` is one shingle."""
    words = find_words(column, NOT_SPACE, lower=True)
    hashes, counts, row = hash_words(words), words.counts, words.row
    at = within_rows(words, size)
    values, own = [hash_runs(hashes, size)[at]], [row[at]]
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        values.append(hash_runs(hashes, length)[words.first[short]])
        own.append(short)
    values, own = np.concatenate(values), np.concatenate(own)
    order = np.lexsort((values, own))
    values, own = values[order], own[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (own[1:] != own[:-1])
    return values[new], own[new]


def _sign(documents: DataFrame, size: int) -> DataFrame:
    """Each row's shingles, the name of their `set`, a `sketch` of a byte per hash, and its band keys.

    `shingles` holds the upper halves of the sorted 64-bit hashes, which tell the shingles of two texts apart.
    """

    def run(batches):
        for piece in pieces(batches, "text"):
            values, row = shingles(piece["text"], size)
            count = np.bincount(row, minlength=piece.num_rows)
            filled = np.flatnonzero(count)
            sets, sketches, bands, whole = ([None] * piece.num_rows for _ in range(4))
            if len(filled):
                start = np.searchsorted(row, filled)
                names = [np.add.reduceat(mix(values ^ np.uint64(salt)), start) for salt in (0x1B873593, 0xCC9E2D51)]
                short = (values >> np.uint64(32)).astype(np.uint32)
                least = np.stack([np.minimum.reduceat(short * factor, start) for factor in _FACTORS], axis=1)
                sketch = (least ^ (least >> np.uint32(16)) ^ (least >> np.uint32(8))).astype(np.uint8)
                keys = np.zeros((len(filled), BANDS), np.uint64)
                for place in range(ROWS):
                    keys = mix(keys ^ least[:, place * BANDS : (place + 1) * BANDS]) + np.arange(BANDS, dtype=np.uint64)
                for i, at in enumerate(filled.tolist()):
                    sets[at] = f"{names[0][i]:016x}{names[1][i]:016x}"
                    sketches[at], bands[at] = sketch[i].tobytes(), keys[i].tobytes()
                    whole[at] = short[start[i] : start[i] + count[at]].tobytes()
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "digest": piece["digest"],
                    "n_shingles": pa.array(count, pa.int64()),
                    "set": pa.array(sets, pa.string()),
                    "sketch": pa.array(sketches, pa.binary()),
                    "bands": pa.array(bands, pa.binary()),
                    "shingles": pa.array(whole, pa.binary()),
                }
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").cast("string").alias("text"),
    )
    signed = texts.mapInArrow(
        run,
        "doc_id bigint, digest bigint, n_shingles bigint, set string, sketch binary, bands binary, shingles binary",
    )
    return signed.withColumn("node", F.monotonically_increasing_id())


def _buckets(nodes: DataFrame) -> DataFrame:
    """(node, bucket) for every band of every node."""
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(F.col("bands"), i * 8 + 1, F.lit(8)))
    return nodes.select("node", F.explode(keys).alias("bucket"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _survivors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of sketches pass every batch."""
    left_over, matches = np.arange(len(right)), np.zeros(len(right), np.int64)
    for seen in range(BATCH, HASHES + 1, BATCH):
        part = slice(seen - BATCH, seen)
        matches = matches + (left[left_over, part] == right[left_over, part]).sum(1)
        keep = matches >= _LEAST[seen]
        left_over, matches = left_over[keep], matches[keep]
    return left_over


def _linked(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Which of the other sets are similar enough to the own one; all are sorted and not empty."""
    sizes = np.array([len(other) for other in others])
    values = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
    common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return (common > 0) & (100 * common >= PERCENT * (len(own) + sizes - common))


def _likely(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """All nodes that are wanted, and few others, without a shuffle of the nodes.

    Each wanted node sets one bit of a filter of fixed size, which is sent to the executors in words of 64 bits. Others
    pass by chance, and the more nodes are wanted, the more do.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(1 << FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(node), {1 << FILTER_BITS}) % 64 AS INT))")
    words = wanted.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = nodes.withColumn("word", word).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    return found.select(*nodes.columns)


def _similar_size(a, b):
    return (100 * a >= PERCENT * b) & (100 * b >= PERCENT * a)


def _hub_links(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """Links (a, b) of nodes with the hub that they share most buckets with."""
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    centre = F.max(F.struct("weight", "node"))
    hubs = shared.join(weights, "node").groupBy("bucket").agg(centre.alias("hub"))
    common = shared.join(hubs, "bucket").where("node <> hub.node").groupBy("node", "hub").agg(F.count(F.lit(1)).alias("n"))
    pairs = common.groupBy("node").agg(F.max(F.struct("n", "hub")).alias("best")).select("node", "best.hub.node")
    pairs = stored(pairs.toDF("a", "b"), "pairs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = _survivors(_matrix(batch["sketch"], np.uint8), _matrix(batch["hub_sketch"], np.uint8))
            near = batch.take(pa.array(kept, pa.int64()))
            sets = [[np.frombuffer(x, np.uint32) for x in near[n].to_pylist()] for n in ("shingles", "hub_shingles")]
            links = [bool(_linked(own, [hub])[0]) for own, hub in zip(*sets)]
            yield near.select(["a", "b"]).filter(pa.array(links, pa.bool_()))

    own = nodes.select(F.col("node").alias("a"), "n_shingles", "sketch", "shingles")
    hub = nodes.select(F.col("node").alias("b"), *[F.col(n).alias(f"hub_{n}") for n in ("n_shingles", "sketch", "shingles")])
    pairs = own.join(pairs.hint("merge"), "a").join(hub, "b").where(_similar_size(F.col("n_shingles"), F.col("hub_n_shingles")))
    return pairs.select("a", "b", "sketch", "hub_sketch", "shingles", "hub_shingles").mapInArrow(run, "a bigint, b bigint")


def _compare_block(table: pa.Table) -> pa.RecordBatch:
    """Links of the block's strangers with members of other groups, one for each stranger and group."""
    table = table.combine_chunks()
    stranger, names = table["stranger"].to_numpy(), table["node"].to_numpy()
    sizes, labels = table["n_shingles"].to_numpy(), table["label"].to_numpy()
    column = {name: table[name].combine_chunks() for name in ("sketch", "bands", "bucket", "shingles")}
    sketches, bands = _matrix(column["sketch"], np.uint8), _matrix(column["bands"], np.uint64)
    bucket = _matrix(column["bucket"][:1], np.uint64)[0, 0]
    sets = [np.frombuffer(value, np.uint32) for value in column["shingles"].to_pylist()]
    others = np.flatnonzero(~stranger)
    a, b = [], []
    for i in np.flatnonzero(stranger).tolist():
        fit = others[(labels[others] != labels[i]) & _similar_size(sizes[others], sizes[i])]
        # A pair that shares several buckets is compared in the first of them.
        fit = fit[bands[i][(bands[fit] == bands[i]).argmax(1)] == bucket]
        fit = fit[_survivors(np.broadcast_to(sketches[i], (len(fit), HASHES)), sketches[fit])]
        if len(fit):
            fit = fit[_linked(sets[i], [sets[j] for j in fit.tolist()])]
            _, first = np.unique(labels[fit], return_index=True)
            a += [names[i]] * len(first)
            b += names[fit[first]].tolist()
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each block, for rows sorted by block."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        block = table["block"].to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(block[1:] != block[:-1]) + 1])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield _compare_block(table.slice(start, end - start))
        rest = table.slice(int(bounds[-1]))
    if rest is not None and rest.num_rows:
        yield _compare_block(rest)


def _stranger_links(nodes: DataFrame, shared: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (a, b) between different groups that share a bucket.

    In each bucket the nodes outside its largest group, the strangers, meet all others. Both are dealt to blocks, and
    every block of strangers meets every block of members in a task's group of bounded size.
    """
    members = shared.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    groups = members.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = groups.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("all"))
    mixed = mixed.where("all > main.n").select(
        "bucket",
        F.col("main.label").alias("main"),
        F.ceil(F.col("all") / BLOCK).cast("int").alias("member_blocks"),
        F.ceil((F.col("all") - F.col("main.n")) / BLOCK).cast("int").alias("stranger_blocks"),
    )
    members = members.join(mixed, "bucket")

    def dealt(rows: DataFrame, stranger: bool) -> DataFrame:
        own, other = ("stranger_blocks", "member_blocks") if stranger else ("member_blocks", "stranger_blocks")
        mine, met = F.pmod(F.hash("node"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = rows.withColumn("mine", mine).withColumn("met", met)
        block = F.xxhash64("bucket", *(["mine", "met"] if stranger else ["met", "mine"]))
        return rows.select(block.alias("block"), "bucket", "node", "label", F.lit(stranger).alias("stranger"))

    rows = dealt(members.where("label <> main"), True).unionByName(dealt(members, False))
    rows = rows.join(nodes, "node").repartition("block").sortWithinPartitions("block")
    return rows.mapInArrow(_compare_blocks, "a bigint, b bigint")


def _grouped(documents: DataFrame, size: int) -> DataFrame:
    """`doc_id`, the text's `digest`, `n_shingles` and the `group` of every row; null without words."""
    signed = stored(_sign(documents, size), "signatures")
    own = F.min(F.struct("node", "bands")).alias("own")
    first = stored(signed.where("n_shingles > 0").groupBy("set").agg(own).select("set", "own.*"), "sets")
    buckets = _buckets(first)
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, "bucket"), "buckets")
    nodes = signed.select("node", "n_shingles", "sketch", "bands", "shingles")
    nodes = stored(_likely(nodes, shared), "candidates")

    def groups(links: DataFrame) -> DataFrame:
        ends = links.select(F.explode(F.array("a", "b")).alias("v"))
        return stored(components(ends, links).toDF("node", "label"), "groups")

    links = stored(_hub_links(nodes, shared), "links")
    more = stored(_stranger_links(nodes, shared, groups(links)), "links")
    labels = groups(links.unionByName(more))

    known = signed.select("doc_id", "digest", "n_shingles", "set").join(first.select("set", "node"), "set", "left")
    known = known.join(labels, "node", "left")
    return known.select("doc_id", "digest", "n_shingles", F.coalesce("label", "node").alias("group"))


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` of every document row.

    Texts are lower-cased (A-Z) and cut at white space; a text of fewer words than a shingle is one shingle as a
    whole. `component_id` is the least `doc_id` that can be reached over links. A text without words, and a null one,
    has no shingles and is linked with nothing, so its component is its own id. `doc_id` is an integer; rows without
    one are grouped like others, and a group in which no row has one gets a null. Repeated rows each get their
    result. Other columns are ignored.
    """
    known = _grouped(documents, shingle_words)
    least = known.where(F.col("group").isNotNull()).groupBy("group").agg(F.min("doc_id").alias("least"))
    return known.join(least, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The documents with all their columns, but only one of each group of near-duplicates: that of the least id.

    Texts without words are no duplicates of anything, so they stay. Rows of equal id and text are one document.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "digest")
    known = _grouped(documents, shingle_words).where(F.col("group").isNotNull()).withColumn("rank", rank)
    first = known.groupBy("group").agg(F.min("rank").alias("first"))
    none = F.lit(-(1 << 63))
    others = known.join(first, "group").where("rank > first").select(
        F.coalesce("doc_id", none).alias("__id"), F.col("digest").alias("__digest")
    )
    keyed = documents.withColumns(
        {"__id": F.coalesce(F.col("doc_id").cast("bigint"), none), "__digest": F.xxhash64("text")}
    )
    kept = keyed.join(others, ["__id", "__digest"], "left_anti").dropDuplicates(["__id", "__digest"])
    return kept.select(*documents.columns)
