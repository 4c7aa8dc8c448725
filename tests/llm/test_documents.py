"""Corpus operators against brute force, on texts made up here.

The rows hold nulls, empty and long texts, repeated rows, an id with two texts, and columns whose names the operators
use themselves.
"""

import random
import re
from collections import defaultdict

import pytest

from faena.llm import decontamination, near_duplicates, repeated_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(draw, count):
    return [draw.choice(["Sea", "sky,", "éclair", "stone", "x1", "red\t", "über", "\n"]) + str(draw.randrange(60)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    shared = _words(draw, 90)
    texts = [None, "", "  \n", "one", "one two", "ONE  two", "a" * 30_000, " ".join(["same"] * 400)]
    for _ in range(25):
        own = _words(draw, draw.randrange(20, 200))
        if draw.random() < 0.6:
            at = draw.randrange(len(own))
            own[at:at] = shared[draw.randrange(30) :]
        texts.append(" ".join(own))
    base = _words(draw, 120)
    for _ in range(12):
        texts.append(" ".join(draw.choice(["new", word]) if draw.random() < 0.08 else word for word in base))
    found = [(i * 3 % 101, text, "set", 1) for i, text in enumerate(texts)]
    return found + [found[9], (found[10][0], "another text of the same id", "x", 2), (None, texts[12], None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, digest string, start int").repartition(5)


def _sorted(values):
    return sorted(values, key=lambda row: tuple((value is None, str(value)) for value in row))


def test_repeated_text(documents, rows):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in rows]
    least = {}
    for i, own in words:
        for at in range(len(own) - 49) if i is not None else ():
            key = tuple(own[at : at + 50])
            least[key] = min(i, least.get(key, i))
    expected = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - 49) if i is not None else ():
            if least[tuple(own[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        expected.append((i, len(own), len(gone), " ".join(word for at, word in enumerate(own) if at not in gone)))
    assert sum(row[2] for row in expected) > 0
    assert _sorted(map(tuple, repeated_text.remove_repeated_text(documents).collect())) == _sorted(expected)


def test_repeated_text_in_buckets_too_large_for_a_task(documents, monkeypatch):
    expected = _sorted(map(tuple, repeated_text.remove_repeated_text(documents).collect()))
    run = repeated_text._settle_buckets

    def limited(batches):
        repeated_text.MOST_WINDOWS = 20  # in the task, which imports the module itself
        try:
            yield from run(batches)
        finally:
            repeated_text.MOST_WINDOWS = 1 << 20

    monkeypatch.setattr(repeated_text, "_settle_buckets", limited)
    assert _sorted(map(tuple, repeated_text.remove_repeated_text(documents).collect())) == expected


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(documents, rows, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)  # so that even these few rows are dealt to several blocks
    monkeypatch.setattr(near_duplicates, "FILTER_BITS", 6 if size == 2 else 24)  # a filter that nearly all nodes pass, and one that few do
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[at : at + size]) for at in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if value == old else value for value in group]
    ids = defaultdict(list)
    for (i, *_), name in zip(rows, group):
        ids[name] += [] if i is None else [i]
    expected = [(i, len(own), min(ids[name], default=None) if own else i) for (i, *_), own, name in zip(rows, sets, group)]
    assert _sorted(map(tuple, near_duplicates.group_near_duplicates(documents, size).collect())) == _sorted(expected)


def test_one_of_each_group_stays(documents):
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    groups = near_duplicates.group_near_duplicates(kept).where("n_shingles > 0")
    # One id has two texts, so ids alone don't tell the groups apart.
    assert groups.count() == groups.select("component_id", "n_shingles").distinct().count()


def _find(own, items):
    hit, found = set(), set()
    for item, words in items:
        size = min(10, len(words))
        for start in range(len(words) - size + 1) if words else ():
            for at in range(len(own) - size + 1):
                if own[at : at + size] == words[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return hit, found


def test_benchmark_passages(spark, documents, rows):
    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = [(1, rows[12][1][:150]), (2, "One TWO"), (3, None), (4, ""), (5, "same same same same same"), (6, rows[20][1][40:400])]
    items += [(7, rows[12][1][30:190]), (7, "nowhere at all"), (2, "One TWO")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_passages(documents, benchmark)
    found = found.select("doc_id", "n_words", decontamination.span_words(found["spans"]), "items")
    expected = []
    for i, text, *_ in rows:
        hit, names = _find(cut(text), [(item, cut(words)) for item, words in items])
        expected.append((i, len(cut(text)), len(hit), sorted(names)))
    assert sum(row[2] > 0 for row in expected) > 4
    assert _sorted(map(tuple, found.collect())) == _sorted(expected)
    clean = decontamination.remove_contaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == sum(row[2] == 0 for row in expected)


def test_empty_tables(documents):
    nothing = documents.limit(0)
    assert repeated_text.remove_repeated_text(nothing).count() == 0
    assert near_duplicates.group_near_duplicates(nothing).count() == 0
    assert decontamination.remove_contaminated(documents, nothing.selectExpr("doc_id item_id", "text")).count() == documents.count()
