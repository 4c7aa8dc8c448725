"""Find licence notices in texts with a suffix automaton.

One automaton holds every run of words of all known notices. A text is streamed through it, which gives at each word
the longest run ending there that some notice has, whatever its length. Long runs that follow each other in one notice
are chained, so that a notice is found although words were changed, left out or added; what counts is how much of it
the chain covers.
"""

from __future__ import annotations

from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faena.llm.words import ALPHANUMERIC, find_words, hash_words, pieces

#: Short phrases that name a licence wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The notices that files and pages carry, by SPDX identifier.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
    ],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission.",
    ],
    "bsd-2-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ],
    "gpl-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "lgpl-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
    ],
    "lgpl-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 License."],
    "cc0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0."],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0."],
}

#: A run counts from so many words; a chain goes on over at most `MOST_GAP` other words.
LEAST_RUN = 3
MOST_GAP = 4
LEAST_COVERED = 0.8


@dataclass
class _State:
    length: int
    link: int = -1
    after: dict[int, int] = field(default_factory=dict)
    #: Notice and end of each place where the state's runs end.
    ends: list[tuple[int, int]] = field(default_factory=list)


class SuffixAutomaton:
    """Every run of tokens of several sequences, in one automaton."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0)]
        for number, tokens in enumerate(sequences):
            last = 0
            for end, token in enumerate(tokens, 1):
                last = self._add(last, token)
                self.states[last].ends.append((number, end))
        for state in sorted(self.states[1:], key=lambda state: -state.length):
            if state.link > 0:
                above = self.states[state.link]
                above.ends = sorted({*above.ends, *state.ends})

    def _add(self, last: int, token: int) -> int:
        states = self.states
        if token in states[last].after:
            return self._split(last, token)
        states.append(_State(states[last].length + 1))
        new, at = len(states) - 1, last
        while at >= 0 and token not in states[at].after:
            states[at].after[token] = new
            at = states[at].link
        states[new].link = 0 if at < 0 else self._split(at, token)
        return new

    def _split(self, at: int, token: int) -> int:
        """The state of exactly the longest run of `at` with the token after it."""
        states = self.states
        to = states[at].after[token]
        if states[to].length == states[at].length + 1:
            return to
        states.append(_State(states[at].length + 1, states[to].link, dict(states[to].after)))
        new = len(states) - 1
        states[to].link = new
        while at >= 0 and states[at].after.get(token) == to:
            states[at].after[token] = new
            at = states[at].link
        return new

    def match(self, tokens: list[int]):
        """For each token, the state and length of the longest known run that ends there."""
        states, at, length = self.states, 0, 0
        for token in tokens:
            while at and token not in states[at].after:
                at = states[at].link
                length = states[at].length
            if token in states[at].after:
                at, length = states[at].after[token], length + 1
            yield at, length


class Scanner:
    """The automaton of phrases and notices, with the vocabulary that texts are looked up in."""

    def __init__(self):
        self.phrases = list(PHRASES)
        self.notices = [(licence, text) for licence, texts in NOTICES.items() for text in texts]
        words = find_words(pa.array(self.phrases + [text for _, text in self.notices]), ALPHANUMERIC, lower=True)
        hashes = hash_words(words)
        self.vocabulary, tokens = np.unique(hashes, return_inverse=True)
        sequences = [tokens[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        self.sizes = [len(tokens) for tokens in sequences]
        self.automaton = SuffixAutomaton(sequences)
        # Phrases that end where a state's runs do: its own, and those of its shorter endings.
        states = self.automaton.states
        self.phrases_at: list[set[int]] = [set() for _ in states]
        for at in sorted(range(1, len(states)), key=lambda at: states[at].length):
            # A state may also hold the end of a phrase alone, which is no phrase.
            own = {
                number
                for number, end in states[at].ends
                if number < len(self.phrases) and end == self.sizes[number] <= states[at].length
            }
            self.phrases_at[at] = own | self.phrases_at[states[at].link]
        pairs = {(a, b) for tokens in sequences for a, b in zip(tokens, tokens[1:])}
        self.pairs = np.zeros((len(self.vocabulary) + 1,) * 2, bool)
        self.pairs[tuple(zip(*pairs))] = True

    def runs(self, hashes: np.ndarray, first: np.ndarray):
        """Start and tokens of each stretch in which all neighbours are neighbours in some notice."""
        token = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        token = np.where(self.vocabulary[token] == hashes, token, len(self.vocabulary))
        joined = np.zeros(len(token) + 1, bool)
        joined[1:-1] = self.pairs[token[:-1], token[1:]]
        joined[first] = False
        edge = np.diff(joined.astype(np.int8))
        for start, end in zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
            yield start, token[start : end + 1].tolist()

    def scan(self, start: int, tokens: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Places of phrases, and maximal runs (start, end, notice, end in the notice) of one stretch."""
        phrases, runs = [], []
        found = [*self.automaton.match(tokens), (0, 0)]
        for i, (state, length) in enumerate(found[:-1]):
            for phrase in self.phrases_at[state]:
                if self.sizes[phrase] <= length:
                    phrases.append((start + i + 1 - self.sizes[phrase], phrase))
            if length >= LEAST_RUN and found[i + 1][1] <= length:
                for sequence, end in self.automaton.states[state].ends:
                    if sequence >= len(self.phrases):
                        runs.append((start + i + 1 - length, start + i + 1, sequence, end))
        return phrases, runs

    def chain(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans (licence, start, end, share of the notice that is covered) of runs that follow each other.

        Of overlapping notices the one with most words in the text counts, and of equal ones the better covered.
        """
        by_notice, spans = defaultdict(list), []
        for start, end, notice, notice_end in runs:
            by_notice[notice].append((start, end, notice_end))
        for notice, own in by_notice.items():
            chains: list[list[int]] = []  # start, end, end in the notice, words covered
            open_chains: list[list[int]] = []
            for start, end, notice_end in sorted(own):
                open_chains = [chain for chain in open_chains if start - chain[1] <= MOST_GAP]
                for chain in reversed(open_chains):
                    new = min(end - start, notice_end - chain[2])
                    if new > 0 and end > chain[1] and notice_end - new - chain[2] <= MOST_GAP:
                        chain[1], chain[2], chain[3] = end, notice_end, chain[3] + new
                        break
                else:
                    chains.append([start, end, notice_end, end - start])
                    open_chains.append(chains[-1])
            size, licence = self.sizes[notice], self.notices[notice - len(self.phrases)][0]
            spans += [(n, n / size, licence, a, b) for a, b, _, n in chains if n >= LEAST_COVERED * size]
        kept: list[tuple[int, int, str, float]] = []  # in order, without overlaps
        for _, share, licence, a, b in sorted(spans, key=lambda span: (-span[0], -span[1], span[2:])):
            at = bisect(kept, (a, b))
            if (at == 0 or kept[at - 1][1] <= a) and (at == len(kept) or b <= kept[at][0]):
                kept.insert(at, (a, b, licence, share))
        return [(licence, a, b, share) for a, b, licence, share in kept]


@cache
def scanner() -> Scanner:
    """Built once in each worker."""
    return Scanner()


_SCHEMA = (
    "n_words bigint, phrases array<struct<start: bigint, label: string>>, "
    "notices array<struct<licence: string, start: bigint, end: bigint, covered: double>>"
)


def scan_licences(documents: DataFrame) -> DataFrame:
    """The licence phrases and notices of every document: `doc_id`, `n_words`, `phrases` and `notices`.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters; places count words from 0. A notice
    is listed if at least four fifths of its words are found in order. One row per document row; a null or empty text
    has no words. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    def run(batches):
        known = scanner()
        for piece in pieces(batches, "text"):
            words = find_words(piece["text"], ALPHANUMERIC, lower=True)
            phrases, runs = [[] for _ in range(piece.num_rows)], [[] for _ in range(piece.num_rows)]
            for start, tokens in known.runs(hash_words(words), words.first):
                row = int(np.searchsorted(words.first, start, side="right")) - 1
                places, found = known.scan(start - int(words.first[row]), tokens)
                phrases[row] += [{"start": at, "label": PHRASES[known.phrases[phrase]]} for at, phrase in places]
                runs[row] += found
            notices = [
                [dict(zip(("licence", "start", "end", "covered"), span)) for span in known.chain(found)] if found else []
                for found in runs
            ]
            place = pa.struct([("start", pa.int64()), ("label", pa.string())])
            span = pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"],
                    "n_words": pa.array(words.counts, pa.int64()),
                    "phrases": pa.array(phrases, pa.list_(place)),
                    "notices": pa.array(notices, pa.list_(span)),
                }
            )

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}")
