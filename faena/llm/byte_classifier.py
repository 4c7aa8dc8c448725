"""A small convolutional network over bytes that scores a text's quality.

A document is cut into overlapping chunks that cover all of it. Learned filters of eight bytes slide over each chunk;
each keeps its greatest response, a hidden layer combines them, and the mean over the chunks gives one probability.
The network reads bytes only, so it needs no tokenizer and works for any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faena.llm.sampling import labelled_sample
from faena.llm.words import pieces, text_bytes

CHUNK, WIDTH = 256, 8
#: A filter looks at every second place of a chunk.
STEP = 2
STRIDE = CHUNK - WIDTH + STEP
PLACES = STRIDE // STEP
BLOCK = 16
FILTERS, HIDDEN, DEPTH = 16, 12, 6
#: The network is fitted on at most so many labelled documents, and on at most so many chunks of each in an epoch.
MOST_LABELLED = 6_000
MOST_CHUNKS = 8


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of each text, as rows of bytes padded with zeros, and the texts they are of.

    Neighbouring chunks overlap, so that every run of `WIDTH` bytes lies within one. An empty text is one empty chunk.
    """
    size = np.diff(offsets)
    count = np.maximum(1, -(-(size - WIDTH + STEP) // STRIDE))
    row = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = (offsets[:-1][row] + number * STRIDE)[:, None] + np.arange(CHUNK)
    inside = at < offsets[1:][row][:, None]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0), row


@dataclass
class Network:
    bytes: np.ndarray  # (256, DEPTH)
    filters: np.ndarray  # (WIDTH, DEPTH, FILTERS)
    hidden: np.ndarray  # (FILTERS + 1, HIDDEN)
    out: np.ndarray  # (HIDDEN + 1)

    @staticmethod
    def new(seed: int = 0) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"bytes": (256, DEPTH), "filters": (WIDTH, DEPTH, FILTERS), "hidden": (FILTERS + 1, HIDDEN), "out": (HIDDEN + 1,)}
        scale = {"bytes": 1, "filters": 0.2, "hidden": 0.3, "out": 0.3}
        return Network(**{name: (draw(shape) * scale[name]).astype(np.float32) for name, shape in shapes.items()})

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The greatest response of each filter in each chunk, and where it is."""
        tables = [self.bytes @ part for part in self.filters]
        greatest = np.empty((len(chunks), FILTERS), np.float32)
        where = np.empty((len(chunks), FILTERS), np.int64)
        part = np.empty((BLOCK, PLACES, FILTERS), np.float32)
        for at in range(0, len(chunks), BLOCK):  # small enough to stay in the processor's cache
            block = chunks[at : at + BLOCK].astype(np.intp)
            total = np.take(tables[0], block[:, :STRIDE:STEP], 0, mode="clip")
            for step in range(1, WIDTH):
                total += np.take(tables[step], block[:, step : step + STRIDE : STEP], 0, part[: len(block)], "clip")
            where[at : at + BLOCK] = most = total.argmax(axis=1)
            greatest[at : at + BLOCK] = np.take_along_axis(total, most[:, None], axis=1)[:, 0]
        return greatest, where * STEP

    def combine(self, greatest: np.ndarray) -> np.ndarray:
        return np.tanh(greatest @ self.hidden[:-1] + self.hidden[-1])

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality of each text."""
        chunks, row = cut(data, offsets)
        hidden = self.combine(self.responses(chunks)[0])
        texts = np.bincount(row)
        mean = np.stack([np.bincount(row, column) for column in hidden.T], axis=1) / texts[:, None]
        return 1 / (1 + np.exp(-(mean @ self.out[:-1] + self.out[-1])))


def fit(texts: list[str], good: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 0) -> Network:
    """Train by Adam on the log-loss. Without texts of both kinds, the score is the share of good ones everywhere."""
    network, random = Network.new(seed), np.random.default_rng(seed)
    share = (good.sum() + 1) / (len(good) + 2)
    network.out[-1] = np.log(share / (1 - share))
    if good.all() or not good.any():
        network.out[:-1] = 0
        return network
    data, offsets = text_bytes(pa.array(texts))
    chunks, row = cut(data, offsets)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    names = ("bytes", "filters", "hidden", "out")
    moments = {name: [np.zeros_like(getattr(network, name)), np.zeros_like(getattr(network, name))] for name in names}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            picked = [random.permutation(np.arange(first[i], first[i + 1]))[:MOST_CHUNKS] for i in batch]
            own = np.repeat(np.arange(len(batch)), [len(p) for p in picked])
            share = 1 / np.bincount(own)[own]
            part = chunks[np.concatenate(picked)]
            greatest, where = network.responses(part)
            hidden = network.combine(greatest)
            mean = np.stack([np.bincount(own, column * share) for column in hidden.T], axis=1)
            error = (1 / (1 + np.exp(-(mean @ network.out[:-1] + network.out[-1]))) - good[batch]) / len(batch)

            back = error[own, None] * share[:, None] * network.out[:-1] * (1 - hidden**2)
            back_greatest = (back @ network.hidden[:-1].T).astype(np.float32)
            seen = part[np.arange(len(part))[:, None, None], where[:, :, None] + np.arange(WIDTH)]  # (chunks, filters, width)
            vectors = network.bytes[seen]
            to_bytes = np.einsum("cf,wdf->cfwd", back_greatest, network.filters).reshape(-1, DEPTH)
            gradients = {
                "bytes": np.stack([np.bincount(seen.ravel(), column, 256) for column in to_bytes.T], axis=1),
                "filters": np.einsum("cf,cfwd->wdf", back_greatest, vectors),
                "hidden": np.vstack([greatest.T @ back, back.sum(0)]),
                "out": np.append(error @ mean, error.sum()),
            }
            step += 1
            slower = rate * (1 - epoch / epochs)
            for name in names:
                one, two = moments[name]
                one += 0.1 * (gradients[name] - one)
                two += 0.001 * (gradients[name] ** 2 - two)
                move = slower * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)
                getattr(network, name)[...] -= move
    return network


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, by checksum, that no model is fitted on; a null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def learn_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Network:
    """Fit a network to `labels.quality` on at most `most_labelled` documents, none of them held out."""
    labels = labels.where(~held_out(F.col("doc_id")))
    rows = labelled_sample(documents, labels, most_labelled).orderBy("doc_id").toPandas()
    return fit(rows["text"].fillna("").tolist(), rows["quality"].to_numpy(float) > 0)


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """`doc_id` and `score`, the probability of good quality, of every document row, from its whole text.

    A null text is scored as an empty one. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches):
        for piece in pieces(batches, "text", 1 << 20):
            yield pa.record_batch(
                {"doc_id": piece["doc_id"], "score": pa.array(network.scores(*text_bytes(piece["text"])), pa.float64())}
            )

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
