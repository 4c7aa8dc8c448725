"""Byte-pair encoding of whole texts, and back.

A byte-level vocabulary starts from the bytes of each word and merges neighbours by a ranked list of pairs. Merging word
by word would look for the best pair again after every step. Here all distinct words of a stretch of texts are merged
together: an index maps each pair to all its places, the ranks that occur are applied in ascending order, each at all
its places at once, and the lists of the pairs that arise next to them are extended. A merge only makes pairs of higher
rank, because a token must exist before a pair can hold it; so one pass over the ranks gives the same tokens as merging
each word by itself.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.words import pieces, text_bytes

#: How byte-level vocabularies cut a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Texts are encoded in stretches of so many bytes, or one by one if longer.
STRETCH = 6 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in a vocabulary file: itself if it is printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


@dataclass
class PairVocabulary:
    """`tokens` holds the bytes of each id; pair number r (left and right id in `keys`) merges into `merged[r]`."""

    tokens: list[bytes]
    of_byte: np.ndarray
    left: np.ndarray
    right: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    def __post_init__(self):
        keys = self.left.astype(np.int64) << 32 | self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @classmethod
    def of_file(cls, path: str) -> PairVocabulary:
        """Read a `tokenizers` file of a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        characters = byte_characters()
        byte_of = {character: byte for byte, character in enumerate(characters)}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, number in ids.items():
            tokens[number] = bytes([byte_of[character] for character in token])
        for token, number in special.items():
            tokens[number] = token.encode()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        if len(np.unique(merged)) < len(merged):
            raise ValueError(f"{path} makes one token from several pairs, so its pairs can't be merged in one pass over the ranks")
        return cls(
            tokens,
            np.array([ids[character] for character in characters], np.int64),
            np.array([ids[a] for a, _ in pairs], np.int64),
            np.array([ids[b] for _, b in pairs], np.int64),
            merged,
            special,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; -1 if it never merges."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)


def merge_words(vocabulary: PairVocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of words, one after the other, and where each word's begin; word w is `data[offsets[w]:offsets[w + 1]]`."""
    size = int(offsets[-1])
    # Places 0 and size + 1 border the first and the last word; a border between words is a missing neighbour there.
    token = np.full(size + 2, -1, np.int64)
    token[1:-1] = vocabulary.of_byte[data[:size]]
    before, after = np.arange(-1, size + 1), np.arange(1, size + 3)
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled + 1] = 0
    after[filled[1:]] = size + 1
    before[0], after[size:] = 0, size + 1

    found = np.flatnonzero(after[1 : size + 1] <= size) + 1
    ranks = vocabulary.ranks(token[found], token[after[found]])
    found, ranks = found[ranks >= 0], ranks[ranks >= 0]
    order = np.argsort(ranks, kind="stable")
    active, first = np.unique(ranks[order], return_index=True)
    places = {rank: [own] for rank, own in zip(active.tolist(), np.split(found[order], first[1:]))}
    waiting = active.tolist()
    heapify(waiting)
    while waiting:
        rank = heappop(waiting)
        own = places.pop(rank)
        at = own[0] if len(own) == 1 else np.concatenate(own)
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at):
            # In a run of one token, every second place is taken from the left.
            at = np.unique(at)
            starts = np.ones(len(at), bool)
            starts[1:] = after[at[:-1]] != at[1:]
            number = np.arange(len(at))
            at = at[(number - np.maximum.accumulate(np.where(starts, number, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        beyond = after[gone]
        token[at], token[gone] = vocabulary.merged[rank], -1
        after[at] = beyond
        before[beyond] = at
        at = np.concatenate([before[at], at])
        new = vocabulary.ranks(token[at], token[after[at]])
        at, new = at[new >= 0], new[new >= 0]
        if len(at) > 1:
            order = np.argsort(new, kind="stable")
            at, new = at[order], new[order]
        bounds = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1).tolist(), len(new)] if len(new) else []
        for a, b in zip(bounds, bounds[1:]):
            arisen = int(new[a])
            if arisen in places:
                places[arisen].append(at[a:b])
            else:
                places[arisen] = [at[a:b]]
                heappush(waiting, arisen)
    left_over = np.flatnonzero(token[1:-1] >= 0)
    return token[1:-1][left_over], np.searchsorted(left_over, offsets)


def _joined(values: np.ndarray, first: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists `which` of `values` (list l is `values[first[l]:first[l + 1]]`), end to end, and where each begins."""
    count = first[which + 1] - first[which]
    total = np.concatenate([[0], np.cumsum(count)])
    return values[np.repeat(first[which] - total[:-1], count) + np.arange(int(total[-1]))], total


def encode(vocabulary: PairVocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts, one after the other, and where each text's begin. A null is an empty text."""
    chunks, counts = [pa.array([], pa.large_string()).dictionary_encode()], []
    for piece in pieces([pa.record_batch({"text": column})], "text"):
        words: list[str] = []
        for text in piece["text"].to_pylist():
            before = len(words)
            if text and vocabulary.split and vocabulary.split.search(text):
                for part in vocabulary.split.split(text):
                    words += [part] if part in vocabulary.special else WORD.findall(part)
            elif text:
                words += WORD.findall(text)
            counts.append(len(words) - before)
        chunks.append(pa.array(words, pa.large_string()).dictionary_encode())
    coded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    data, offsets = text_bytes(coded.dictionary)
    ids, first = merge_words(vocabulary, data, offsets)
    which = coded.indices.to_numpy()
    for content, number in vocabulary.special.items():
        at = pc.index(coded.dictionary, content).as_py()
        if at >= 0:  # wherever its string stood, it was cut out as the token
            ids = np.concatenate([ids[: first[at]], [number], ids[first[at + 1] :]])
            first = first - np.where(np.arange(len(first)) > at, first[at + 1] - first[at] - 1, 0)
    flat, total = _joined(ids, first, which)
    return flat, total[np.cumsum([0, *counts])]


def decode(vocabulary: PairVocabulary, ids: np.ndarray) -> str:
    """The text of token ids; bytes that form no character become replacement characters."""
    sizes = vocabulary.sizes[ids]
    shift = np.repeat(vocabulary.begin[ids] - (np.cumsum(sizes) - sizes), sizes)
    return vocabulary.data[shift + np.arange(len(shift))].tobytes().decode(errors="replace")


def default_vocabulary() -> str:
    """`byte_bpe_50k.json` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Lists of token ids as bytes: little-endian unsigned 32-bit integers."""
    data = pa.py_buffer(values.astype("<u4"))
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(4 * first.astype(np.int64)), data])


def encode_documents(documents: DataFrame, vocabulary: PairVocabulary) -> DataFrame:
    """`doc_id` and the token `ids` of the whole text for every document row.

    `ids` is binary, four bytes a token (little-endian, unsigned), as training reads them. A null or empty text has no
    tokens. A special token's string in a text becomes that token. Rows are independent, so repeated rows and ids each
    get their result; other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches):
        for piece in pieces(batches, "text", STRETCH):
            ids = _binary(*encode(vocabulary, piece["text"]))
            yield pa.record_batch({"doc_id": piece["doc_id"], "ids": ids.cast(pa.binary())})

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: PairVocabulary) -> DataFrame:
    """`doc_id`, `ids` and the decoded `text` of every row of `encode_documents`; null ids are an empty text."""
    rows = encoded.select("doc_id", "ids")

    def run(batches):
        for batch in batches:
            texts = [decode(vocabulary, np.frombuffer(own or b"", "<u4")) for own in batch["ids"].to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
