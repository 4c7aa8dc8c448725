"""Encode texts to the pieces of a SentencePiece model, and decode them.

The distinct words of a batch form a lattice: all their substrings up to the longest piece's length are looked up in
the table of pieces, and each hit is an edge of its word. A fold over the edges then finds every word's path, for all
words at once. The model merges by rank (byte-pair encoding), so the fold joins the best-ranked edge whose two halves
stand next to each other, until none is left; that gives the model's own pieces, which the path of the best total
score would not.

Words start at a white space that follows something else; no piece reaches over such a place.
"""

from __future__ import annotations

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faena.llm.words import hash_spans, pieces, text_bytes

_MARK = "\u2581"
#: Places between characters are kept in the bits of one integer; words of more bytes are merged one by one.
MOST_BYTES = 62
#: Words that are folded at once.
BLOCK = 1 << 13
#: Words whose ids a task remembers (about 60 MB).
MOST_WORDS = 1 << 20
_ONE = np.uint64(1)
_PREFIX = np.uint64(64 - 20)


@dataclass
class PieceTable:
    """The pieces by the hash of their text (with spaces for the model's marks), and the ids of single bytes."""

    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    longest: int
    of_byte: np.ndarray
    texts: list[bytes]
    rank_of: dict[bytes, int]
    #: Where the hashes with each first 20 bits begin.
    begins: np.ndarray

    @staticmethod
    def of_model(path: str) -> PieceTable:
        """Read the pieces of a byte-pair model with byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        of_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if not all(model.is_byte(int(i)) for i in of_byte):
            raise ValueError(f"{path}: the model has no pieces for single bytes")
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        texts = [b""] * size
        for i in normal:
            texts[i] = names[i].replace(_MARK, " ").encode()
        for b in range(256):
            texts[of_byte[b]] = bytes([b])
        best = sorted(normal, key=lambda i: -model.get_score(i))
        data, offsets = text_bytes(pa.array([texts[i].decode() for i in best]))
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        begins = np.searchsorted(hashes[order] >> _PREFIX, np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        return PieceTable(
            hashes[order],
            np.array(best, np.int32)[order],
            order.astype(np.int64),
            max(len(texts[i].decode()) for i in normal),
            of_byte,
            texts,
            {texts[i]: rank for rank, i in enumerate(best)},
            begins,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and where these stand in the table."""
        prefix = (hashes >> _PREFIX).astype(np.int64)
        place, end = self.begins[prefix], self.begins[1:][prefix]
        left = np.flatnonzero(place < end)
        hits, places = [], []
        while len(left):
            same = self.hashes[place[left]] == hashes[left]
            hits.append(left[same])
            places.append(place[left[same]])
            left = left[~same]
            place[left] += 1
            left = left[place[left] < end[left]]
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hit, place = np.concatenate(hits), np.concatenate(places)
        return hit, place


def _fold(table: PieceTable, data: np.ndarray, begin: np.ndarray, word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which characters start a piece. `begin` holds the characters' bytes and the end, `word` the word of each."""
    size, place = np.diff(first), np.arange(len(word)) - first[word]
    bounds = (_ONE << (size + 1).astype(np.uint64)) - _ONE
    edges = []
    for length in range(2, table.longest + 1):
        at = np.flatnonzero(place + length <= size[word])
        if not len(at):
            break
        hit, found = table.find(hash_spans(data, begin[at], begin[at + length]))
        # Word, rank, start and length in one number, so that one sort puts each word's best edge first.
        edge = (word[at[hit]] << 29) | (table.ranks[found] << 11) | (place[at[hit]] << 5) | (length - 1)
        edges.append(edge.astype(np.uint64))
    if not edges:
        return np.ones(len(word), bool)
    edge = np.sort(np.concatenate(edges))
    of = (edge >> np.uint64(29)).astype(np.int64)
    start, length = (edge >> np.uint64(5)) & np.uint64(63), (edge & np.uint64(31)) + _ONE
    ends = (_ONE << start) | (_ONE << (start + length))
    inside = ((_ONE << (length - _ONE)) - _ONE) << (start + _ONE)
    while len(of):
        now = bounds[of]
        inner = now & inside
        alive = ((now & ends) == ends) & (inner > 0)
        of, ends, inside, inner = of[alive], ends[alive], inside[alive], inner[alive]
        ready = np.flatnonzero((inner & (inner - _ONE)) == 0)
        best = ready[np.append(True, of[ready][1:] != of[ready][:-1])] if len(ready) else ready
        if not len(best):
            break
        bounds[of[best]] &= ~inner[best]
    return (bounds[word] >> place.astype(np.uint64)) & _ONE > 0


def merge_long(table: PieceTable, characters: list[bytes]) -> list[bytes]:
    """The same fold for one word of any length, in about linear time."""
    parts, after, before = list(characters), list(range(1, len(characters) + 1)), list(range(-1, len(characters) - 1))
    queue: list[tuple[int, int, int, bytes]] = []

    def offer(left: int) -> None:
        right = after[left] if left >= 0 else len(parts)
        if right < len(parts) and (rank := table.rank_of.get(parts[left] + parts[right])) is not None:
            heapq.heappush(queue, (rank, left, right, parts[left] + parts[right]))

    for left in range(len(parts)):
        offer(left)
    while queue:
        _, left, right, joined = heapq.heappop(queue)
        if after[left] != right or not parts[left] or parts[left] + parts[right] != joined:
            continue
        parts[left], parts[right], after[left] = joined, b"", after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        offer(before[left])
        offer(left)
    return [part for part in parts if part]


def _ids_of_words(table: PieceTable, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, one after the other, and where each word's begin. Words over `MOST_BYTES` come last."""
    # Words are laid end to end, so that a run of characters is a run of bytes.
    length = end - start
    offset = np.concatenate([[0], np.cumsum(length)])
    own = np.zeros(int(offset[-1]) + 8, np.uint8)
    own[:-8] = data[np.repeat(start - offset[:-1], length) + np.arange(int(offset[-1]))]
    begin = np.append(np.flatnonzero((own[:-8] & 0xC0) != 0x80), offset[-1])
    first = np.searchsorted(begin, offset)
    size = np.diff(first)
    word = np.repeat(np.arange(len(size)), size)

    heads, short = np.ones(len(word), bool), int(np.searchsorted(end - start > MOST_BYTES, True))
    for a in range(0, short, BLOCK):
        b = min(short, a + BLOCK)
        part = slice(first[a], first[b])
        heads[part] = _fold(table, own, begin[first[a] : first[b] + 1], word[part] - a, first[a : b + 1] - first[a])
    for number in range(short, len(size)):
        bounds = begin[first[number] : first[number + 1] + 1].tolist()
        characters = [own[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        ends = np.cumsum([0] + [len(part) for part in merge_long(table, characters)]) + bounds[0]
        heads[first[number] : first[number + 1]] = np.isin(bounds[:-1], ends)

    head = np.flatnonzero(heads)
    span = begin[np.append(head, len(word))]
    hit, found = table.find(hash_spans(own, span[:-1], span[1:]))
    ids = np.full(len(head), -1, np.int32)
    ids[hit] = table.ids[found]
    # A character that is no piece becomes its bytes.
    count = np.where(ids < 0, np.diff(span), 1)
    total = np.concatenate([[0], np.cumsum(count)])
    which = np.repeat(np.arange(len(head)), count)
    byte = own[span[which] + np.arange(int(total[-1])) - total[which]]
    ids = np.where(ids[which] < 0, table.of_byte[byte], ids[which])
    return ids, total[np.searchsorted(head, first)]


class Encoder:
    """Encodes texts batch by batch, and remembers up to `MOST_WORDS` words, since most come again."""

    def __init__(self, table: PieceTable):
        self.table = table
        self._forget()

    def _forget(self) -> None:
        self.words, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where the ids of each of the sorted distinct words are kept; new words are encoded first."""
        if len(self.words) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.words, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.words)
        new[inside] = self.words[at[inside]] != words[inside]
        new = np.flatnonzero(new)
        new = new[np.argsort(end[new] - start[new] > MOST_BYTES, kind="stable")]
        if len(new):
            ids, first = _ids_of_words(self.table, data, start[new], end[new])
            self.place = np.append(self.place, np.arange(len(new)) + len(self.first) - 1)
            self.first = np.append(self.first, first[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids)
            self.words = np.append(self.words, words[new])
            order = np.argsort(self.words, kind="stable")
            self.words, self.place = self.words[order], self.place[order]
        return self.place[np.searchsorted(self.words, words)]

    def encode(self, column: pa.Array) -> pa.Array:
        """The piece ids of each text."""
        column = pc.replace_substring(pc.fill_null(column, ""), _MARK, " ")
        marked = pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(" ", column, ""))
        data, offsets = text_bytes(marked)
        space = data[:-8] == 32
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(starts)
        end = np.append(start[1:], len(space))
        if not len(start):
            return pa.array([[]] * len(column), pa.list_(pa.int32()))
        words, one, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        place = self._learn(data, start[one], end[one], words)[which]
        count = self.first[place + 1] - self.first[place]
        total = np.concatenate([[0], np.cumsum(count)])
        flat = self.ids[np.repeat(self.first[place] - total[:-1], count) + np.arange(int(total[-1]))]
        bounds = total[np.searchsorted(start, offsets)]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))


def decode_ids(table: PieceTable, ids: list[int]) -> str:
    """The text of some ids; bytes that form no character become replacement characters."""
    return b"".join([table.texts[i] for i in ids]).decode(errors="replace")[1:]


def default_model() -> str:
    """`piece_bpe_32k.model` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, table: PieceTable) -> DataFrame:
    """`doc_id`, the piece `ids` of the whole text, and whether they decode to it (`same`), for every document row.

    The model writes white space as a mark of its own, so that mark in a text decodes to a space. A null or empty text
    has no ids. Rows are independent; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches):
        encoder = Encoder(table)
        for piece in pieces(batches, "text", 4 << 20):
            ids = encoder.encode(piece["text"])
            same = [
                decode_ids(table, own) == (text or "").replace(_MARK, " ")
                for own, text in zip(ids.to_pylist(), piece["text"].to_pylist())
            ]
            yield pa.record_batch({"doc_id": piece["doc_id"], "ids": ids, "same": pa.array(same, pa.bool_())})

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, same boolean")
