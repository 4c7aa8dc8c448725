"""Find personal data and credentials in texts.

Fixed patterns find the well-formed cases, credentials in known spellings among them. A semi-Markov conditional random field finds the rest: it scores whole
candidate spans of up to `MOST_CHUNKS` neighbouring chunks by what they look like (digits and letters, check sum,
grouping), and dynamic programming chooses boundaries and kinds of all entities of a passage together. It is trained
on what the patterns find in a bounded sample of the corpus, with features general enough to know other spellings.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faena.llm.words import pieces

#: Kinds that `pattern_spans` finds, then credentials.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "key")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match that starts within a run of digits could as well start at its first, so only those starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a credential is called, in any letter case, also within a longer name such as `DB_PASSWORD`.
_NAME = re.compile("(?i:password|passwd|secret|token|api[_-]?key)")
#: A value given to a name. After a colon, which prose has too, it must be quoted or hold a digit.
_VALUE = r"""["']?\s*(?:=\s*["']?[^\s"'=]\S{7,}|:(?!//)\s*(?:["']|(?=\S{0,80}[0-9]))\S{8,})"""
#: Known spellings of credentials, such as `password=...`, `token = "..."` and `"api_key": "..."`.
_KEY = re.compile(rf"(?<![0-9A-Za-z])AKIA[0-9A-Z]{{16}}(?![0-9A-Za-z])|{_NAME.pattern}[\w-]{{0,30}}{_VALUE}")
#: What a text must hold to be searched: a digit, `@`, or what a credential without either starts with.
_TELLING = f"[0-9@]|AKIA[A-Z]{{16}}|{_NAME.pattern}"

MOST_CHUNKS = 5
#: The field is trained on the passages of at most so many documents, and on at most so many passages.
MOST_DOCUMENTS = 20_000
MOST_PASSAGES = 20_000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, leftmost and without overlap for each kind, in time linear in the text."""
    spans, at, last = [], text.find("@"), 0
    while at >= 0:
        before = text[last:at]
        start, domain = len(before.rstrip(_LOCAL)) + last, _DOMAIN.match(text, at + 1)
        if start < at and domain:
            spans.append(("email", start, domain.end()))
        last = domain.end() if start < at and domain else at + 1
        at = text.find("@", last)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                spans.append(("phone", *match.span()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


@dataclass(frozen=True)
class Passage:
    """Neighbouring chunks (runs without white space) that may be part of an entity; `chunks` are spans of `text`."""

    text: str
    chunks: tuple[tuple[int, int], ...]

    def segment(self, first: int, last: int) -> tuple[int, int]:
        """The span of some chunks, without the punctuation around it but with the end of a quotation within."""
        start, end = self.chunks[first][0], self.chunks[last][1]
        end = start + len(self.text[start:end].rstrip(".,;:!?)\"']}>"))
        start = end - len(self.text[start:end].lstrip("\"'([{<"))
        after = self.text[end : end + 1]
        return start, end + (after in ("'", '"') and self.text.count(after, start, end) % 2)


def passages(text: str) -> Iterator[tuple[int, Passage]]:
    """Each passage of a text, with its start; its chunks hold digits or `@`, or belong to a credential."""
    own: list[tuple[int, int]] = []
    keys, at = [match.span() for match in _KEY.finditer(text)], 0
    for chunk in re.finditer(r"[^ \t-\r]+", text):
        while at < len(keys) and keys[at][1] <= chunk.start():
            at += 1
        if at < len(keys) and keys[at][0] < chunk.end() or re.search("[0-9@]", chunk[0]):
            own.append(chunk.span())
        elif own:
            yield _passage(text, own)
            own = []
    if own:
        yield _passage(text, own)


def _passage(text: str, chunks: list[tuple[int, int]]) -> tuple[int, Passage]:
    start = chunks[0][0]
    return start, Passage(text[start : chunks[-1][1]], tuple((a - start, b - start) for a, b in chunks))


def known_keys(passage: Passage) -> list[Span]:
    """The credentials in known spellings, name included."""
    starts, found = [start for start, _ in passage.chunks], []
    for match in _KEY.finditer(passage.text):
        first, last = (bisect_right(starts, at) - 1 for at in (match.start(), match.end() - 1))
        found.append(("key", *passage.segment(first, last)))
    return list(dict.fromkeys(found))


_ASSIGNED = re.compile(f"[A-Za-z_]{_VALUE}$")
_FEATURES = 27


def span_features(span: str) -> tuple[int, ...]:
    """Which of the whole-span features a candidate has."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    letters, chunks = sum(c.isalpha() for c in span), span.count(" ") + 1
    parts, count = span.split("."), len(digits)
    long = chunks == 1 and len(span) >= 14
    value = _ASSIGNED.search(span) if "=" in span or ":" in span else None
    return tuple(
        i
        for i, has in enumerate(
            (
                True,
                span.count("@") == 1,
                span.count("@") == 1 and "." in span.rpartition("@")[2],
                len(parts) == 4 and all(part.isdigit() and len(part) <= 3 for part in parts),
                not letters and 12 <= count <= 19 and passes_luhn(digits),
                not letters and 12 <= count <= 19,
                not letters and 9 <= count <= 15,
                not letters and count in (7, 8),
                count < 7,
                count > 19,
                span[:1] == "+",
                letters > 0,
                letters == 0,
                long and letters > 4 and count > 1,
                long and letters > 4 and count > 1 and not any("a" <= c <= "z" for c in span),
                long and bool(re.search(r"=[0-9a-f]{8,}$", span)),
                long and bool(re.search("[A-Za-z_]=", span)),
                chunks == 1,
                chunks == 2,
                chunks == 3,
                chunks > 3,
                "(" in span,
                "-" in span,
                "/" in span,
                value is not None,
                value is not None and bool(re.search("[^0-9A-Za-z][0-9A-Fa-f]{8,}[\"']?$", span)),
                value is not None and bool(_NAME.search(span, 0, value.start() + 1)),
            )
        )
        if has
    )


class SpanField:
    """The semi-Markov field: a weight for each kind and feature; chunks outside entities score nothing."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((len(KINDS), _FEATURES)) if weights is None else weights

    def find(self, passage: Passage) -> list[Span]:
        """The best segmentation's entities."""
        size = len(passage.chunks)
        best, back = [0.0] * (size + 1), [None] * (size + 1)
        for end in range(1, size + 1):
            best[end] = best[end - 1]
            for first in range(max(0, end - MOST_CHUNKS), end):
                start, stop = passage.segment(first, end - 1)
                if start < stop:
                    scores = self.weights[:, span_features(passage.text[start:stop])].sum(1)
                    kind = int(scores.argmax())
                    if best[first] + scores[kind] > best[end]:
                        best[end], back[end] = best[first] + scores[kind], (first, (KINDS[kind], start, stop))
        found, at = [], size
        while at:
            if back[at]:
                at, span = back[at]
                found.append(span)
            else:
                at -= 1
        return found[::-1]

    @staticmethod
    def fit(examples: list[tuple[Passage, list[Span]]], epochs: int = 150, rate: float = 0.5) -> SpanField:
        """Gradient ascent on the likelihood of the examples' segmentations, which forward and backward sums give.

        Passages of the same shape are counted, not repeated. One whose entities are no candidate spans is left out.
        """
        shapes: Counter = Counter()
        for passage, spans in examples:
            size, wanted, segments = len(passage.chunks), {(a, b): kind for kind, a, b in spans}, []
            if size > 40:
                continue
            for end in range(1, size + 1):
                for first in range(max(0, end - MOST_CHUNKS), end):
                    a, b = passage.segment(first, end - 1)
                    if a < b:
                        kind = wanted.pop((a, b), None)
                        gold = -1 if kind is None else KINDS.index(kind)
                        segments.append((first, end, span_features(passage.text[a:b]), gold))
            if not wanted:
                shapes[size, tuple(segments)] += 1
        field, total = SpanField(), sum(shapes.values())
        if not any(segment[3] >= 0 for _, segments in shapes for segment in segments):
            field.weights[:, 0] = -1
            return field
        moment = np.zeros_like(field.weights)
        for _ in range(epochs):
            gradient = -1e-3 * field.weights
            for (size, segments), count in shapes.items():
                scores = [field.weights[:, features].sum(1) for _, _, features, _ in segments]
                forward, backward = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
                forward[0] = backward[size] = 0
                whole = [np.logaddexp.reduce(score) for score in scores]
                by_end = sorted(range(len(segments)), key=lambda i: segments[i][1])
                done = 0
                for end in range(1, size + 1):
                    forward[end] = forward[end - 1]
                    while done < len(by_end) and segments[by_end[done]][1] == end:
                        i = by_end[done]
                        forward[end] = np.logaddexp(forward[end], forward[segments[i][0]] + whole[i])
                        done += 1
                by_first = sorted(range(len(segments)), key=lambda i: -segments[i][0])
                done = 0
                for first in range(size - 1, -1, -1):
                    backward[first] = backward[first + 1]
                    while done < len(by_first) and segments[by_first[done]][0] == first:
                        i = by_first[done]
                        backward[first] = np.logaddexp(backward[first], backward[segments[i][1]] + whole[i])
                        done += 1
                for (first, end, features, gold), score in zip(segments, scores):
                    change = -np.exp(forward[first] + score + backward[end] - forward[size])
                    if gold >= 0:
                        change[gold] += 1
                    gradient[:, features] += (change * count / total * min(total, 200))[:, None]
            moment = 0.8 * moment + gradient
            field.weights += rate * np.clip(moment, -5, 5) / 10
        return field


def learn_field(documents: DataFrame) -> SpanField:
    """Train the field on the passages of a bounded sample: the documents whose ids hash lowest."""
    ids = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_DOCUMENTS)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(_TELLING))

    def run(batches):
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = [passage.text for _, passage in passages(text)]
                yield pa.record_batch({"passage": pa.array(found, pa.string())})

    rows = texts.join(F.broadcast(ids), "doc_id").select("text").mapInArrow(run, "passage string")
    rows = rows.where(F.length("passage") < 500).orderBy(F.xxhash64("passage"), "passage").limit(MOST_PASSAGES).collect()
    examples = []
    for row in rows:
        passage = next(passages(row["passage"]))[1]
        taken = []
        for kind, start, end in known_keys(passage) + pattern_spans(passage.text):
            if not any(start < b and a < end for _, a, b in taken):
                taken.append((kind, start, end))
        examples.append((passage, taken))
    return SpanField.fit(examples)


def find_in_text(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The spans of `pattern_spans`, and those with credentials and the field's added.

    What the field finds is added where it overlaps nothing else. A credential in a known spelling always is, as a
    number or address within it is only a part of the secret.
    """
    base = pattern_spans(text)
    taken, at, more = sorted((start, end) for _, start, end in base), 0, []
    for offset, passage in passages(text):
        keys = known_keys(passage)
        more += [(kind, start + offset, end + offset) for kind, start, end in keys]
        for kind, start, end in field.find(passage):
            if any(a < end and start < b for _, a, b in keys):
                continue
            start, end = start + offset, end + offset
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if not any(a < end and start < b for a, b in taken[at : at + 4]):
                more.append((kind, start, end))
    return base, in_order(base + more)


def _texts_to_search(column: pa.Array) -> np.ndarray:
    """The rows that may hold something."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, _TELLING), False).to_numpy(zero_copy_only=False))


_SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """`doc_id`, `pattern_spans` and `spans` (kind, start, end exclusive, in characters) of every document row.

    `spans` holds those of the fixed patterns and those the field adds, by start. A null or empty text has none. Rows
    are independent, so repeated rows and ids each get their result; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(found: list[list[Span]]) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in own] for own in found], span)

    def run(batches):
        for piece in pieces(batches, "text"):
            base, spans = [[] for _ in range(piece.num_rows)], [[] for _ in range(piece.num_rows)]
            for row in _texts_to_search(piece["text"]).tolist():
                base[row], spans[row] = find_in_text(piece["text"][row].as_py(), field)
            yield pa.record_batch({"doc_id": piece["doc_id"], "pattern_spans": rows(base), "spans": rows(spans)})

    return texts.mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, pattern_spans {_SPANS}, spans {_SPANS}"
    )


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(documents: DataFrame, field: SpanField) -> DataFrame:
    """The documents with all their columns, and everything found in `text` masked; `n_chars`, if any, follows."""
    schema = T.StructType([T.StructField(f.name, f.dataType if f.name != "text" else T.StringType()) for f in documents.schema])

    def run(batches):
        for piece in pieces(batches, "text"):
            found = {}
            for row in _texts_to_search(piece["text"]).tolist():
                text = piece["text"][row].as_py()
                found[row] = masked(text, find_in_text(text, field)[1])
            if found:
                texts = pa.array([found.get(i, t) for i, t in enumerate(piece["text"].to_pylist())], pa.string())
                piece = piece.set_column(piece.schema.get_field_index("text"), "text", texts)
            yield piece

    done = documents.withColumn("text", F.col("text").cast("string")).mapInArrow(run, schema)
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        done = done.withColumn("n_chars", F.when(F.col("text").isNotNull(), length).otherwise(F.col("n_chars")))
    return done
