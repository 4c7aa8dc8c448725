"""Repair the structure of damaged conversations at the least cost.

A conversation should hold an optional system message and then pairs of a user and an assistant message. Blank and
repeated messages go; others are kept, given another role or deleted, and empty messages are inserted, whatever costs
least in all. The edits of a conversation, written as letters, are its audit: D (delete), I (insert), K (keep) and R
(new role). Of several cheapest audits the first in alphabetical order counts.

How it scales: messages are put in order by a range-partitioned sort and cut into blocks of bounded size, so a long
conversation is worked on by many tasks. Each part of a conversation in a block is solved for every state in which it
may begin and end; joining the parts afterwards only reads these short results. Within a part, dynamic programming gives
the costs. The arcs of optimal paths are then ranked by the audits that start with them, first by one letter, then by
two, four and so on: a rank for twice the length comes from two ranks and the pointer between them. The last ranks
pick the least path, which the doubled pointers lay out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from faena.llm.stored import stored

#: What the edits cost, and what a truncated message costs that is not deleted.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Messages of a block are 2 to this power.
BLOCK_BITS = 12
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
_D, _I, _K, _R = 1, 2, 3, 4
_NEVER = 1 << 50

# States: nothing yet, after a system, a user, an assistant message. A new message always has the role that is due.
_DUE = np.array([2, 2, 3, 2])
#: The state after keeping a message, by state and by initial of its role (s, u, a, any other); 4 if it can't be kept.
_KEPT = np.array([[1, 2, 4, 4], [4, 2, 4, 4], [4, 4, 3, 4], [4, 2, 4, 4]])
#: How a conversation that stops in a state is completed.
_COMPLETION = [(0, None), (2 * INSERT, ("II", None)), (INSERT, ("I", None)), (0, None)]


def _least_costs(length: np.ndarray, first: np.ndarray, role: np.ndarray, must: np.ndarray, extra: np.ndarray) -> np.ndarray:
    """The cost of each message, state and final state (rows x 4 x 4) to get from there to the end of its part."""
    costs = np.full((len(role), 4, 4), _NEVER, np.int64)
    order = np.argsort(-length, kind="stable")
    behind = np.broadcast_to(np.where(np.eye(4, dtype=bool), 0, _NEVER), (len(length), 4, 4))
    for back in range(1, int(length.max()) + 1):
        active = order[: int(np.searchsorted(-length[order], -back, side="right"))]
        at, behind = first[active] + length[active] - back, behind[: len(active)]
        use = np.where(must[at], _NEVER, extra[at])[:, None, None]
        closed = np.concatenate([behind, np.full((len(at), 1, 4), _NEVER)], axis=1)
        kept = np.take_along_axis(closed, _KEPT[:, role[at]].T[:, :, None], axis=1)
        best = np.minimum(np.minimum(DELETE + behind, use + kept), use + REROLE + behind[:, _DUE])
        best = np.minimum(best, INSERT + best[:, _DUE])
        best = np.minimum(best, INSERT + best[:, _DUE])
        behind = np.minimum(best, _NEVER)
        costs[at] = behind
    return costs


def _optimal_arcs(costs: np.ndarray, ends: np.ndarray, role: np.ndarray, must: np.ndarray, extra: np.ndarray):
    """Node, letter and next node of every arc on a cheapest path, sorted by node.

    Node `16 * row + 4 * state + final state`; the last node stands for the end of a part. Ends of parts are known by `ends`.
    """
    n = len(role)
    after = np.full((n, 4, 4), _NEVER, np.int64)
    after[:-1] = costs[1:]
    after[ends] = np.where(np.eye(4, dtype=bool), 0, _NEVER)
    node = np.arange(16 * n).reshape(n, 4, 4)
    behind = node + 16
    behind[ends] = 16 * n
    closed = np.concatenate([after, np.full((n, 1, 4), _NEVER)], axis=1)
    onward = np.concatenate([behind, np.full((n, 1, 4), 16 * n)], axis=1)
    keep = _KEPT[:, role].T[:, :, None]
    use = np.where(must, _NEVER, extra)[:, None, None]
    ways = [
        (_D, DELETE + after, behind),
        (_I, INSERT + costs[:, _DUE], node[:, _DUE]),
        (_K, use + np.take_along_axis(closed, keep, axis=1), np.take_along_axis(onward, keep, axis=1)),
        (_R, use + REROLE + after[:, _DUE], behind[:, _DUE]),
    ]
    found = [((cost == costs) & (costs < _NEVER), letter, to) for letter, cost, to in ways]
    source = np.concatenate([node[own] for own, _, _ in found] + [[16 * n]])
    letter = np.concatenate([np.full(int(own.sum()), letter) for own, letter, _ in found] + [[0]])
    to = np.concatenate([to[own] for own, _, to in found] + [[16 * n]])
    order = np.argsort(source, kind="stable")
    return source[order], letter[order], to[order]


def _least_paths(source: np.ndarray, letter: np.ndarray, to: np.ndarray, starts: np.ndarray, longest: int):
    """The nodes and letters of the alphabetically least path from each start (one row each; letter 0 after its end)."""
    size = int(source[-1]) + 1
    begins = np.flatnonzero(np.append(True, source[1:] != source[:-1]))

    def chosen(rank: np.ndarray) -> np.ndarray:
        """The arc of least rank of each node; arcs of a node differ in their letter, so there is one."""
        least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(source))))
        arc = np.zeros(size, np.int64)
        own = np.flatnonzero(rank == least)
        arc[source[own]] = own
        return arc

    rank, reached, span = letter, to, 1
    while span < longest:
        best = chosen(rank)[reached]
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[best], return_inverse=True)
        reached, span = reached[best], 2 * span
    arc = chosen(rank)
    jump, path = to[arc], starts[:, None]
    while path.shape[1] < longest:
        path = np.concatenate([path, jump[path]], axis=1)
        jump = jump[jump]
    return path, letter[arc[path]]


def solve(length: np.ndarray, role: np.ndarray, must: np.ndarray, truncated: np.ndarray, copies: np.ndarray):
    """Cost and audit of each part for each first and last state: arrays of (parts x 16), null where there is no way.

    Messages are given one part after the other: the number of the role's initial (s, u, a, other), whether it must go,
    whether it is truncated, and how often it stands there in a row; copies are deleted.
    """
    first = np.cumsum(length) - length
    costs_out, audits = np.zeros((len(length), 16), np.int64), np.empty((len(length), 16), object)
    classes = np.ceil(np.log2(length + 1)).astype(int)
    for kind in np.unique(classes).tolist():  # parts of like length are solved together
        parts = np.flatnonzero(classes == kind)
        size = length[parts]
        begin = np.cumsum(size) - size
        rows = np.repeat(first[parts] - begin, size) + np.arange(int(size.sum()))
        own_role, own_must, extra, n = role[rows], must[rows], TRUNCATED * truncated[rows].astype(np.int64), copies[rows]
        costs = _least_costs(size, begin, own_role, own_must, extra)
        arcs = _optimal_arcs(costs, begin + size - 1, own_role, own_must, extra)
        starts = (16 * begin[:, None] + np.arange(16)).ravel()
        possible = costs[begin].reshape(-1) < _NEVER
        path, letter = _least_paths(*arcs, starts[possible], 3 * int(size.max()) + 1)
        # Lay the letters end to end, and let a D follow for each copy.
        there = letter > 0
        flat, row = letter[there], np.minimum(path[there] // 16, len(rows) - 1)
        times = np.where(flat == _I, 1, n[row])
        written = np.full(int(times.sum()), _D)
        written[np.cumsum(times) - times] = flat
        ends = np.append(0, np.cumsum(times))[np.cumsum(there.sum(1))]
        text = LETTERS[written].tobytes().decode()
        strings = np.full(len(starts), None, object)
        strings[possible] = [text[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        copied = DELETE * np.add.reduceat(n - 1, begin)
        costs_out[parts] = costs[begin].reshape(-1, 16) + copied[:, None]
        audits[parts] = strings.reshape(-1, 16)
    return costs_out, audits


def _known(turns: DataFrame) -> DataFrame:
    """The turns with empty strings for nulls, the start of the text, and two hashes that stand for role and text."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    hashes = {"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")}
    return turns.withColumns({"start": F.substring("text", 1, 40), **hashes})


def _order() -> list[Column]:
    """The order of a conversation. Different messages of one turn are taken by role, start of the text and hash."""
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), *map(F.col, ("role", "start", "h1", "h2"))]


def _messages(turns: DataFrame, block_bits: int) -> DataFrame:
    """Each distinct message of each turn once, with its faults, its number of copies and its place in the order."""
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    truncated = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    once = (
        _known(turns)
        .select("conv_id", "turn", "role", "start", "h1", "h2", blank.alias("blank"), truncated.alias("truncated"))
        .groupBy("conv_id", "turn", "role", "start", "h1", "h2", "blank", "truncated")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    once = stored(once, "messages")
    key, moment = ["conv_id", "h1", "h2"], F.struct(F.col("turn").isNotNull(), F.col("turn"))
    again = once.groupBy(*key).agg(F.min(moment).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = once.join(again, key, "left").withColumn("seen", F.coalesce(F.col("first") < moment, F.lit(False)))
    ordered = marked.drop("first").repartitionByRange(*_order()).sortWithinPartitions(*_order())
    ordered = ordered.select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "blank", "seen", "truncated", "copies",
        F.monotonically_increasing_id().alias("place"),
    )
    return stored(ordered.withColumn("block", F.shiftright("place", block_bits)), "ordered")


_PART = (
    "block bigint, initials array<string>, turns array<bigint>, n_turns bigint, blank bigint, duplicate bigint, "
    "truncated bigint, illegal bigint, costs array<bigint>, audits array<string>"
)


def _solve_parts(table: pa.Table, ids: pa.DataType) -> pa.RecordBatch:
    """One row for each part of a conversation in whole blocks that are sorted by place."""
    table = table.combine_chunks()
    block, conversation = table["block"].to_numpy(), table["conv_id"].combine_chunks().dictionary_encode()
    code = conversation.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    new = np.append(True, (block[1:] != block[:-1]) | (code[1:] != code[:-1]))
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(block)))
    last = begin + length - 1
    initials = np.array(table["initial"].to_pylist(), object)
    role = np.full(len(block), 3)
    for number, initial in enumerate("sua"):
        role[initials == initial] = number
    blank, seen, short = (table[name].to_numpy() for name in ("blank", "seen", "truncated"))
    copies = table["copies"].to_numpy()
    costs, audits = solve(length, role, blank | seen, short, copies)

    illegal = copies - 1  # copies stand beside each other
    legal = np.isin(3 * role[:-1] + role[1:], [1, 5, 7]) & (role[:-1] < 3) & (role[1:] < 3)
    illegal[1:] += ~legal & ~new[1:]
    turn = table["turn"].combine_chunks()
    dated, turn = turn.is_valid().to_numpy(zero_copy_only=False), turn.fill_null(0).to_numpy()
    fresh = dated & np.append(True, (turn[1:] != turn[:-1]) | ~dated[:-1] | new[1:])

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(values.astype(np.int64), begin))

    def edges(values: list) -> pa.Array:
        return pa.array([[values[a], values[b]] for a, b in zip(begin.tolist(), last.tolist())])

    # The first dated message of a part is where its turns start, since nulls come first.
    start = np.minimum(begin + np.add.reduceat((~dated).astype(np.int64), begin), last)
    turns = [[int(turn[a]), int(turn[b])] if dated[b] else None for a, b in zip(start.tolist(), last.tolist())]
    return pa.record_batch(
        {
            "conv_id": table["conv_id"].combine_chunks().take(pa.array(begin)).cast(ids),
            "block": pa.array(block[begin]),
            "initials": edges(initials).cast(pa.list_(pa.string())),
            "turns": pa.array(turns, pa.list_(pa.int64())),
            "n_turns": total(fresh),
            "blank": total(np.where(blank, copies, 0)),
            "duplicate": total(np.where(blank, 0, copies - 1 + seen)),
            "truncated": total(~blank & ~seen & short),
            "illegal": total(illegal),
            "costs": pa.array(costs.tolist(), pa.list_(pa.int64())),
            "audits": pa.array(audits.tolist(), pa.list_(pa.string())),
        }
    )


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows again, cut only between blocks."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        block = table["block"].to_numpy()
        cut = int(np.searchsorted(block, block[-1])) if len(block) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _join_parts(parts: Iterator[dict]) -> dict:
    """The findings of a conversation from those of its parts, given from the last to the first."""
    out = dict.fromkeys(("n_turns", "blank", "duplicate", "truncated", "illegal"), 0)
    ways, later, least, most = _COMPLETION, None, None, None
    for part in parts:
        for name in out:
            out[name] += part[name]
        if later:
            out["illegal"] += part["initials"][1] + later["initials"][0] not in ("su", "ua", "au")
            if part["turns"] and later["turns"] and part["turns"][1] == later["turns"][0]:
                out["n_turns"] -= 1
        if part["turns"]:
            least, most = part["turns"][0], part["turns"][1] if most is None else most
        costs, audits, onward = part["costs"], part["audits"], []
        for state in range(0, 16, 4):
            # Audits of one part never continue each other, so the first difference lies within them.
            open_ways = [(costs[state + end] + ways[end][0], audits[state + end], end) for end in range(4) if audits[state + end] and ways[end]]
            cost, audit, end = min(open_ways, default=(0, "", None))
            onward.append(None if end is None else (cost, (audit, ways[end][1])))
        ways, later = onward, part
    cost, link = ways[0]
    letters = []
    while link:
        letters.append(link[0])
        link = link[1]
    gaps = 0 if least is None else most - least + 1 - out["n_turns"]
    return out | {"gaps": gaps, "cost": cost, "audit": "".join(letters)}


FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from batch.slice(at, 500).to_pylist()


def inspect_conversations(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """What is wrong with each conversation of `turns` (`conv_id`, `turn`, `role`, `text`), and its cheapest edits.

    One row per `conv_id` with `gaps` (turn numbers missing between the least and the greatest), the number of `blank`,
    `duplicate` and `truncated` messages (the first of these faults counts), of `illegal` neighbours (anything but
    system-user, user-assistant and assistant-user, by initials), and `cost` and `audit` of the edits. A null role or
    text is empty; messages without a turn come first. Rows without a conversation form one of their own. Repeated rows
    are copies that stand next to each other. Other columns are ignored; an empty table gives no rows.
    """
    messages = _messages(turns, block_bits)
    key = messages.schema["conv_id"].dataType
    ids = to_arrow_type(key)

    def solve_all(batches):
        for table in _whole_blocks(batches):
            yield _solve_parts(table, ids)

    def join_all(batches):
        for rows in _batches(((own, _join_parts(parts)) for own, parts in groupby(_rows(batches), itemgetter("conv_id")))):
            columns = {name: pa.array([row[name] for _, row in rows], pa.int64()) for name in FINDINGS}
            audit = pa.array([row["audit"] for _, row in rows], pa.string())
            yield pa.record_batch({"conv_id": pa.array([own for own, _ in rows], ids), **columns, "audit": audit})

    kind = key.simpleString()
    parts = messages.repartition("block").sortWithinPartitions("block", "place").mapInArrow(solve_all, f"conv_id {kind}, {_PART}")
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block"))
    return parts.mapInArrow(join_all, f"conv_id {kind}, {', '.join(f'{name} bigint' for name in FINDINGS)}, audit string")


def _batches(values: Iterator, most: int = 1000) -> Iterator[list]:
    own: list = []
    for value in values:
        own.append(value)
        if len(own) == most:
            yield own
            own = []
    if own:
        yield own


def _edited(rows: Iterator[dict]) -> Iterator[tuple]:
    """`conv_id`, `place`, `role` and `text` of what is left of each conversation; its audit comes before its messages."""
    for conversation, own in groupby(rows, itemgetter("conv_id")):
        audit, state, place, at = next(own)["audit"], 0, 0, 0
        while at < len(audit):
            letter = audit[at]
            at += 1
            message = None if letter == "I" else next(own)
            if letter == "D":
                continue
            if letter == "K":
                role, state = message["role"], int(_KEPT[state, "sua".index(message["role"][0])])
            else:
                state = int(_DUE[state])
                role = "user" if state == 2 else "assistant"
            yield conversation, place, role, message["text"] if message else ""
            place += 1


def repair_conversations(turns: DataFrame, findings: DataFrame) -> DataFrame:
    """The messages that are left after the edits of `inspect_conversations`: `conv_id`, `place`, `role`, `text`.

    The messages of a conversation lie together and in order. They are read as a stream, so a long conversation takes
    time but no memory.
    """
    rows = _known(turns).withColumn("audit", F.lit(None).cast("string"))
    nothing = {"turn": "bigint", "role": "string", "text": "string", "start": "string", "h1": "bigint", "h2": "bigint"}
    audits = findings.select("conv_id", *[F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()], "audit")
    key = rows.schema["conv_id"].dataType
    ids = to_arrow_type(key)

    def run(batches):
        for found in _batches(_edited(_rows(batches))):
            kinds = {"conv_id": ids, "place": pa.int64(), "role": pa.string(), "text": pa.string()}
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), kinds.values())], names=list(kinds))

    order = _order()
    together = rows.unionByName(audits).repartition("conv_id").sortWithinPartitions(order[0], F.col("audit").isNull(), *order[1:])
    columns = together.select("conv_id", "role", "text", "audit")
    return columns.mapInArrow(run, f"conv_id {key.simpleString()}, place bigint, role string, text string")


def message_digests(repaired: DataFrame) -> DataFrame:
    """`conv_id` and the `sha256` of its messages as lines of `role:text`, from the rows of `repair_conversations` as they lie."""
    key = repaired.schema["conv_id"].dataType
    ids = to_arrow_type(key)

    def digest(messages: Iterator[dict]) -> str:
        total = hashlib.sha256()
        for message in messages:
            total.update(f"{chr(10) if message['place'] else ''}{message['role']}:{message['text']}".encode())
        return total.hexdigest()

    def run(batches):
        for found in _batches(((own, digest(rows)) for own, rows in groupby(_rows(batches), itemgetter("conv_id")))):
            yield pa.record_batch({"conv_id": pa.array([own for own, _ in found], ids), "sha256": pa.array([text for _, text in found])})

    return repaired.mapInArrow(run, f"conv_id {key.simpleString()}, sha256 string")
