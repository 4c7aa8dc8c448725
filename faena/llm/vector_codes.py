"""Compress vectors to short codes, with codebooks learned by exact k-means over their parts.

Vectors become whole numbers and are cut into equal parts; each position has a codebook, and a code names the nearest
entry for each part. Learning compares every part with every entry again in each round. Metric trees save most of that:
each task arranges its parts once into balls that know the sum and the number of their members. They are built from the
middle out: anchors first gather the parts nearest to them, then anchors are joined upwards, pair by pair, and split
downwards in the same way. In a round, a ball drops the entries that cannot be the nearest for any member and hands the
rest down. Once one entry is left, the ball is its own as a whole and gives its cached sum, unread. All sums are
of whole numbers, so neither the order nor the number of tasks changes a codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from faena.llm.stored import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Vectors whose parts share trees, and the members of a ball that is not split further.
CHUNK, LEAF = 4096, 48
#: Whole numbers stay below this, so that errors fit into 64 bits.
LARGEST = 1 << 27


def _ball(dimensions: int) -> np.dtype:
    """Members `start` to `end` of the part's order; `left` and `right` are balls, or -1 for one that isn't split."""
    places = [(name, "i4") for name in ("part", "start", "end", "left", "right")]
    return np.dtype([*places, ("radius", "f8"), ("sums", "i8", (dimensions,))])


class _Node:
    """A ball while its tree is built: its members' rows, or the two balls that it joins."""

    __slots__ = ("rows", "left", "right", "count", "sums", "centre", "radius")

    def __init__(self, points: np.ndarray, rows: np.ndarray | None, left: _Node | None = None, right: _Node | None = None):
        self.rows, self.left, self.right = rows, left, right
        if rows is not None:
            own = points[rows]
            self.count, self.sums = len(rows), own.sum(0)
            self.centre = self.sums / self.count
            self.radius = float(np.sqrt(np.square(own - self.centre).sum(1).max()))
        else:
            self.count, self.sums = left.count + right.count, left.sums + right.sums
            self.centre = self.sums / self.count
            self.radius = max(float(np.sqrt(np.square(self.centre - side.centre).sum())) + side.radius for side in (left, right))


def _anchored(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """The rows by their nearest anchor; each new anchor is the member that lies farthest from its own."""
    own = points[rows].astype(np.float64)
    anchors, owner = own[:1], np.zeros(len(rows), np.int64)
    distance = np.sqrt(np.square(own - anchors[0]).sum(1))
    for number in range(1, int(np.sqrt(len(rows))) + 1):
        far = int(distance.argmax())
        if not distance[far]:
            break
        apart = np.sqrt(np.square(anchors - own[far]).sum(1))
        # A member nearer to its anchor than half the way to the new one stays without being measured.
        unsure = np.flatnonzero(2 * distance > apart[owner])
        new = np.sqrt(np.square(own[unsure] - own[far]).sum(1))
        nearer = new < distance[unsure]
        owner[unsure[nearer]], distance[unsure[nearer]] = number, new[nearer]
        anchors = np.concatenate([anchors, own[far : far + 1]])
    order = np.argsort(owner, kind="stable")
    return np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)


def _grown(points: np.ndarray, rows: np.ndarray) -> _Node:
    """The tree over some rows: anchors are split downwards, then joined upwards, the closest pair first."""
    groups = _anchored(points, rows) if len(rows) > LEAF else [rows]
    if len(groups) == 1:
        return _Node(points, rows)
    nodes = [_grown(points, group) for group in groups]
    centres, radii = np.array([node.centre for node in nodes]), np.array([node.radius for node in nodes])
    spread = np.sqrt(np.square(centres[:, None] - centres).sum(2)) + radii[:, None] + radii
    np.fill_diagonal(spread, np.inf)
    for _ in range(len(nodes) - 1):
        a, b = divmod(int(spread.argmin()), len(nodes))
        joined = nodes[a] = _Node(points, None, nodes[a], nodes[b])
        centres[a], radii[a], gone = joined.centre, joined.radius, np.isinf(spread[a])
        width = np.sqrt(np.square(centres - joined.centre).sum(1)) + radii + joined.radius
        width[gone | (np.arange(len(nodes)) == b)] = np.inf
        spread[a], spread[:, a], spread[b], spread[:, b] = width, width, np.inf, np.inf
    return joined


def grow_trees(vectors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree for each part of the vectors: the rows in its order, and all balls, of which the first `parts` are roots."""
    size = vectors.shape[1] // parts
    order, waiting = np.zeros((parts, len(vectors)), np.int32), []
    for part in range(parts):
        waiting.append((part, 0, _grown(vectors[:, part * size : (part + 1) * size], np.arange(len(vectors)))))
    balls, at = [], 0
    while at < len(waiting):
        part, start, node = waiting[at]
        left = right = -1
        if node.rows is not None:
            order[part, start : start + node.count] = node.rows
        else:
            left, right = len(waiting), len(waiting) + 1
            waiting += [(part, start, node.left), (part, start + node.left.count, node.right)]
        balls.append((part, start, start + node.count, left, right, node.radius, node.sums))
        at += 1
    return order, np.array(balls, _ball(size))


def nearest_entries(vectors: np.ndarray, order: np.ndarray, balls: np.ndarray, codebooks: np.ndarray):
    """Balls that one entry owns, with that entry, and part, row and entry of each member of the other balls.

    `codebooks` holds whole numbers by part, entry and place in the part. Of equally near entries, the first counts.
    """
    parts, entries, size = codebooks.shape
    at, open_ = np.arange(parts), np.ones((parts, entries), bool)
    owned, owners, single = [], [], []
    while len(at):
        ball = balls[at]
        centre = ball["sums"] / (ball["end"] - ball["start"])[:, None]
        distance = np.sqrt(np.square(centre[:, None] - codebooks[ball["part"]]).sum(2))
        distance[~open_] = np.inf
        # An entry stays if it may be nearest for a member, with some room for rounding.
        most = distance.min(1) + 2 * ball["radius"]
        open_ = distance <= (most * (1 + 1e-9) + 1e-6)[:, None]
        sole = open_.sum(1) == 1
        owned.append(at[sole])
        owners.append(open_[sole].argmax(1))
        leaf = ~sole & (ball["left"] < 0)
        single.append((ball[leaf], open_[leaf]))
        split = ~sole & ~leaf
        at, open_ = np.concatenate([ball["left"][split], ball["right"][split]]), np.concatenate([open_[split]] * 2)
    leaves, open_ = np.concatenate([own for own, _ in single]), np.concatenate([mask for _, mask in single])
    count = leaves["end"] - leaves["start"]
    ball = np.repeat(np.arange(len(leaves)), count)
    part = leaves["part"][ball]
    row = order[part, np.arange(len(ball)) + np.repeat(leaves["start"] - (np.cumsum(count) - count), count)]
    entry = np.zeros(len(ball), np.int64)
    for number in range(parts):
        own = np.flatnonzero(part == number)
        values, book = vectors[row[own], number * size : (number + 1) * size].astype(np.int64), codebooks[number]
        # The squared distance without the part's own square, which is the same for all entries.
        distance = np.square(book).sum(1) - 2 * np.einsum("ij,kj->ik", values, book)
        entry[own] = np.where(open_[ball[own]], distance, np.iinfo(np.int64).max).argmin(1)
    return np.concatenate(owned), np.concatenate(owners), part, row, entry


def _whole_numbers(column: pa.Array) -> np.ndarray:
    values = np.floor(column.flatten().to_numpy().astype(np.float64) * SCALE).reshape(len(column), -1)
    if values.size and np.abs(values).max() >= LARGEST:
        raise ValueError(f"A vector has a component beyond {LARGEST // SCALE}, so its error may not fit into 64 bits")
    return values.astype(np.int32)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `label` and `embedding` of the rows whose vector has no null, infinite or NaN component."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & ~unusable)


def _trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Up to `CHUNK` vectors a row, with their trees."""
    kinds = {name: vectors.schema[name].dataType for name in ("vec_id", "label")}

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                own = batch.slice(at, CHUNK)
                values = _whole_numbers(own["embedding"])
                order, balls = grow_trees(values, parts)
                lists = {name: pa.ListArray.from_arrays(pa.array([0, own.num_rows], pa.int32()), own[name].cast(to_arrow_type(kind))) for name, kind in kinds.items()}
                arrays = {name: pa.array([array.tobytes()], pa.binary()) for name, array in (("vectors", values), ("order", order), ("balls", balls))}
                yield pa.record_batch(lists | arrays)

    names = ", ".join(f"{name} array<{kind.simpleString()}>" for name, kind in kinds.items())
    return vectors.mapInArrow(run, f"{names}, vectors binary, order binary, balls binary")


def _assigned(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray):
    """Each chunk as it was stored, its vectors and balls, and what `nearest_entries` finds."""
    parts, _, size = codebooks.shape
    for batch in batches:
        for at in range(batch.num_rows):
            chunk = batch.slice(at, 1)
            vectors, order, balls = (chunk[name][0].as_py() for name in ("vectors", "order", "balls"))
            vectors = np.frombuffer(vectors, np.int32).reshape(-1, parts * size)
            order, balls = np.frombuffer(order, np.int32).reshape(parts, -1), np.frombuffer(balls, _ball(size))
            yield chunk, vectors, order, balls, nearest_entries(vectors, order, balls, codebooks)


def _next_codebooks(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of the parts nearest to it; one without any stays."""
    parts, entries, size = codebooks.shape

    def run(batches):
        # The last place holds the number of parts.
        total = np.zeros((parts, entries, size + 1), np.int64)
        for _, vectors, _, balls, (owned, owner, part, row, entry) in _assigned(batches, codebooks):
            own = balls[owned]
            np.add.at(total, (own["part"], owner), np.column_stack([own["sums"], own["end"] - own["start"]]))
            values = vectors.reshape(-1, parts, size)[row, part]
            np.add.at(total, (part, entry), np.column_stack([values, np.ones(len(row), np.int64)]))
        filled = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(filled), "value": pa.array(total.ravel()[filled])})

    sums = np.zeros(parts * entries * (size + 1), np.int64)
    for at, value in trees.mapInArrow(run, "at bigint, value bigint").groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    sums = sums.reshape(parts, entries, size + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors (`vec_id`, `label`, `code`, `error`), and the codebooks (by part, entry, place in the part).

    `vectors` has `vec_id`, `embedding` and `label`, which is passed on. Vectors with a null, infinite or NaN component
    are left out, and so are those of another length than the vector of the smallest id. The codebooks start from the
    vectors of the smallest ids; fewer vectors than `entries` give as many entries. A repeated row counts as often as
    it stands there. A code has two hexadecimal digits a part; `error` is the squared distance to what the code stands for,
    in units of 1 / `SCALE`. Without any vector there are no codes and the codebooks are empty.
    """
    usable = usable_vectors(vectors)
    in_order = usable.orderBy("vec_id", "embedding").select("embedding")
    first = in_order.first()
    length = len(first.embedding) if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    fits = F.size("embedding") == length
    start = [row.embedding for row in in_order.where(fits).limit(entries).collect()]
    whole = _whole_numbers(pa.array(start, pa.list_(pa.float64()))) if start else np.zeros((0, length))
    codebooks = whole.astype(np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    usable = usable.where(fits)

    trees = stored(_trees(usable, parts), "vector_trees")
    for _ in range(rounds if len(start) else 0):
        codebooks = _next_codebooks(trees, codebooks)

    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")}

    def run(batches):
        for chunk, vectors, order, balls, (owned, owner, part, row, entry) in _assigned(batches, codebooks):
            code = np.zeros((len(vectors), parts), np.int64)
            for ball, own in zip(balls[owned], owner.tolist()):
                code[order[ball["part"], ball["start"] : ball["end"]], ball["part"]] = own
            code[row, part] = entry
            near = codebooks[np.arange(parts), code].reshape(len(vectors), -1)
            yield pa.record_batch(
                {
                    "vec_id": chunk["vec_id"].flatten(),
                    "label": chunk["label"].flatten(),
                    "code": pa.array([bytes(own).hex() for own in code.astype(np.uint8)]),
                    "error": pa.array(np.square(vectors - near).sum(1)),
                }
            )

    columns = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    return trees.mapInArrow(run, f"{columns}, code string, error bigint"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
