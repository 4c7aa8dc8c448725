"""Rebuild conversations from their event logs and format them for training.

A chat service logs events, not messages: a message begins, its text streams in by deltas, somebody edits it, or an
answer is generated anew. The log is partitioned by conversation and sorted by sequence, and each conversation's
events are folded, in order, into the messages that stand at its end. These are rendered with a template whose
control strings cannot occur inside a text, so the formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BEGIN, HEADER_END, END = "<|turn|>", "<|text|>", "<|end|>"
#: What this template and other common ones treat as control strings; a backslash after the first character, or one
#: more where there are some, makes them plain text.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?SYS>>|/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)

EVENTS = "conv_id, seq, event, message, role, text"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """The messages (role, text) that are left after all events.

    `message` begins one with `role` and `text`; `delta` appends to it, `edit` replaces its text, `regenerate` drops it
    and all after it. Events name their message by `message`; without one they mean the last. An event for a message
    that isn't there is ignored, and so is one of another kind.
    """
    messages: list[list] = []  # name, role, parts of the text
    for event in events:
        kind, name, text = event["event"], event["message"], event["text"] or ""
        if kind == "message":
            messages.append([name, event["role"] or "", [text]])
            continue
        places = [i for i in range(len(messages) - 1, -1, -1) if name is None or messages[i][0] == name][:1]
        for place in places:
            if kind == "delta":
                messages[place][2].append(text)
            elif kind == "edit":
                messages[place][2] = [text]
            elif kind == "regenerate":
                del messages[place:]
    return [(role, "".join(parts)) for _, role, parts in messages]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of it that the loss counts: the texts of the assistant."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{BEGIN}{escape(role)}{HEADER_END}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation, as they were before."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield from batch.slice(at, 500).to_pylist()


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation of an event log: `conv_id`, `n_turns`, `formatted` and `loss_spans`.

    The log has `conv_id`, `seq`, `event`, `message`, `role` and `text` (see `fold`). Events of equal `seq` are taken
    in the order of their other columns, so repeated events and ties give one defined result; a null sequence comes
    first. A null text or role is empty, and rows without a conversation form one of their own. `loss_spans` (start,
    end exclusive) count characters. A task holds one conversation at a time.
    """
    columns = EVENTS.split(", ")
    log = events.select(*columns)
    key = log.schema["conv_id"].dataType.simpleString()

    def run(batches):
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for conversation, own in groupby(_rows(batches), key=itemgetter("conv_id")):
            messages = fold(own)
            formatted, spans = render(messages)
            yield pa.record_batch(
                {
                    "conv_id": pa.array([conversation], ids),
                    "n_turns": pa.array([len(messages)], pa.int64()),
                    "formatted": pa.array([formatted], pa.string()),
                    "loss_spans": pa.array([[{"start": a, "end": b} for a, b in spans]], pa.list_(span)),
                }
            )

    ids = to_arrow_type(log.schema["conv_id"].dataType)
    order = ["conv_id", "seq", F.expr("event <> 'message'"), "event", "message", "role", "text"]
    return (
        log.repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(run, f"conv_id {key}, n_turns bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")
    )


def turns_as_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (`conv_id`, `turn`, `role`, `text`) as an event log: each turn is one whole message."""
    nothing = F.lit(None).cast("string")
    return turns.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("event"), nothing.alias("message"), "role", "text"
    )


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, as counts and SHA-256 digests.

    `turns_sha256` is over role, line break, text, line break of every turn; `loss_chars` and `loss_sha256` are over
    the texts under the loss mask, unescaped, one after the other.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            out = []
            for row in batch.select(["formatted", "loss_spans"]).to_pylist():
                turns = "".join(f"{role}\n{text}\n" for role, text in read_back(row["formatted"]))
                loss = "".join(unescape(row["formatted"][s["start"] : s["end"]]) for s in row["loss_spans"])
                digests = [hashlib.sha256(text.encode()).hexdigest() for text in (turns, loss)]
                out.append((digests[0], len(loss), digests[1], len(row["formatted"])))
            columns = list(zip(*out)) or [[]] * 4
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            values = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.record_batch([batch["conv_id"], batch["n_turns"], *values], names=names)

    return conversations.mapInArrow(
        run,
        f"conv_id {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
