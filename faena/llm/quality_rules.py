"""Quality rules learned from labelled documents.

`with_statistics` measures whole texts; `learn_rules` grows an ordered list of threshold conjunctions from the
statistics of labelled documents by sequential covering (each rule is grown on two thirds of the rows, pruned on the
rest, and the rows it rejects are taken out before the next one is sought); `Rules.keeps` turns the list into one
conditional Spark expression, so that applying it needs neither Python nor a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faena.llm.sampling import labelled_sample
from faena.llm.words import (
    NOT_SPACE,
    covered,
    find_words,
    hash_runs,
    hash_spans,
    hash_words,
    mix,
    pieces,
    runs,
    within_rows,
)

REPEAT_WINDOW = 5
#: At most so many labelled documents are fitted on, the same ones every time (those whose ids hash lowest).
MOST_LABELLED = 20_000

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"[#*$%&|<>]"[1:-1]))
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_MARKS = np.isin(_BYTES, list(b"!?;:"))
#: A character's bytes but the first.
_FOLLOWING = (_BYTES >= 128) & (_BYTES < 192)

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    words = find_words(column, NOT_SPACE)
    text, offsets, row = words.data[:-8], words.offsets, words.row
    rows, salt = len(column), np.uint64(0x9FB21C651E98DF25)

    def total(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[text], dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def own(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Hashes that can only be equal within a row."""
        return mix(hashes ^ (of.astype(np.uint64) * salt))

    start, end = runs(text != 10, offsets)
    filled = np.concatenate([[0], np.cumsum(NOT_SPACE[text], dtype=np.int64)])
    line = filled[end] > filled[start]
    start, end = start[line], end[line]
    line_row = np.searchsorted(offsets, start, side="right") - 1
    _, first = np.unique(own(hash_spans(words.data, start, end), line_row), return_index=True)
    n_lines = np.bincount(line_row, minlength=rows)

    at = within_rows(words, REPEAT_WINDOW)
    windows = own(hash_runs(hash_words(words), REPEAT_WINDOW)[at], row[at])
    _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
    twice = at[count[which] > 1]
    repeated = covered(len(row), twice, twice + REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "word_chars": total(NOT_SPACE & ~_FOLLOWING),
        "n_symbols": total(_SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_row[first], minlength=rows),
        "n_repeat_words": np.bincount(row[repeated], minlength=rows),
        "n_capitals": total(_CAPITALS),
        "n_marks": total(_MARKS),
    }


def with_statistics(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The documents with the counts in `STATISTICS` of their whole texts, in a struct `statistics`.

    Words are runs of anything but white space. `word_chars` counts the characters of words, `n_symbols` those of
    ``#*$%&|<>``, `n_lines` the lines with a word, `n_dup_lines` those equal to an earlier line, `n_repeat_words` the
    words in runs of five that the text holds twice or more, `n_capitals` A-Z and `n_marks` ``!?;:``.

    `keep` names the columns to return (all by default; a column called `statistics` is replaced). A null or empty
    text has only zeros. Rows are independent: repeated rows and ids and nulls elsewhere change nothing.
    """
    keep = [name for name in keep or documents.columns if name != "statistics"]
    source = documents.select(*keep, F.col("text").cast("string").alias("__text"))
    measured = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])
    schema = T.StructType([source.schema[name] for name in keep] + [T.StructField("statistics", measured)])

    def run(batches):
        for piece in pieces(batches, "__text"):
            found = _measure(piece["__text"])
            struct = pc.make_struct(*[pa.array(found[name], pa.int64()) for name in STATISTICS], field_names=STATISTICS)
            yield pa.record_batch([piece[name] for name in keep] + [struct], names=[*keep, "statistics"])

    return source.mapInArrow(run, schema)


def features(statistics: Column) -> dict[str, Column]:
    """What the rules set thresholds on: the counts as shares, so that a rule means the same for any length."""
    words = F.greatest(statistics["n_words"], F.lit(1))
    lines = F.greatest(statistics["n_lines"], F.lit(1))
    return {
        "words": statistics["n_words"].cast("double"),
        "word_length": statistics["word_chars"] / words,
        "symbols_per_word": statistics["n_symbols"] / words,
        "repeated_words": statistics["n_repeat_words"] / words,
        "repeated_lines": statistics["n_dup_lines"] / lines,
        "capitals_per_word": statistics["n_capitals"] / words,
        "marks_per_word": statistics["n_marks"] / words,
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict) -> np.ndarray | Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rules:
    """An ordered list of conjunctions; the first that holds rejects a document, and one that meets none is kept."""

    rules: tuple[tuple[Condition, ...], ...]

    def keeps(self, statistics: Column) -> Column:
        values, verdict = features(statistics), F
        for rule in self.rules:
            holds = rule[0].holds(values)
            for condition in rule[1:]:
                holds = holds & condition.holds(values)
            verdict = verdict.when(holds, F.lit(False))
        return verdict.otherwise(F.lit(True)) if self.rules else F.lit(True)


def _meets(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    met = np.ones(size, bool)
    for condition in rule:
        met &= condition.holds(values)
    return met


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition with the greatest information gain until only bad rows are left."""
    rule, left = [], np.ones(len(bad), bool)
    while len(rule) < most and (left & ~bad).any() and (left & bad).any():
        p0, n0 = (left & bad).sum(), left.sum()
        best = (0.0, None)
        for name, value in values.items():
            for threshold in np.unique(np.quantile(value[left], np.linspace(0, 1, 41)[:-1])):
                for above in (True, False):
                    met = left & ((value > threshold) if above else (value <= threshold))
                    p, n = (met & bad).sum(), met.sum()
                    if p:
                        best = max(best, (p * (np.log2(p / n) - np.log2(p0 / n0)), Condition(name, above, float(threshold))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        left &= best[1].holds(values)
    return rule


def fit_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most_rules: int = 12, most_conditions: int = 4
) -> Rules:
    """Sequential covering of the bad rows.

    A rule stays only if at least `precision` of the rows it meets among those it was pruned on, and at least five of
    them, are bad; the first that doesn't ends the list. Without rows of both kinds there are no rules.
    """
    rules, size = [], len(bad)
    grown_on = np.random.default_rng(0).random(size) < 2 / 3
    left = np.ones(size, bool)
    while len(rules) < most_rules and (left & bad).any() and (left & ~bad).any():
        grow, prune = left & grown_on, left & ~grown_on
        rule = _grow({name: value[grow] for name, value in values.items()}, bad[grow], most_conditions)
        held, held_bad = {name: value[prune] for name, value in values.items()}, bad[prune]
        worth = []
        for length in range(1, len(rule) + 1):
            met = _meets(rule[:length], held, len(held_bad))
            hits, rows = int((met & held_bad).sum()), int(met.sum())
            worth.append(((hits - (rows - hits)) / max(rows, 1), hits, hits / max(rows, 1), -length))
        if not worth or max(worth)[1] < 5 or max(worth)[2] < precision:
            break
        rule = rule[: -max(worth)[3]]
        rules.append(tuple(rule))
        left &= ~_meets(rule, values, size)
    return Rules(tuple(rules))


def learn_rules(documents: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Rules:
    """Fit rules that reject what `labels.quality` marks 0, on the statistics of at most `most_labelled` documents."""
    sample = labelled_sample(documents, labels, most_labelled)
    rows = with_statistics(sample, ["doc_id", "quality"])
    table = rows.select((F.col("quality") == 0).alias("bad"), *[
        value.alias(name) for name, value in features(F.col("statistics")).items()
    ], "doc_id").orderBy("doc_id").toPandas()
    names = [name for name in table.columns if name not in ("bad", "doc_id")]
    return fit_rules({name: table[name].to_numpy(float) for name in names}, table["bad"].to_numpy(bool))


def base_failed(statistics: Column) -> Column:
    """Too few words, or over a fifth of them in repeated runs."""
    return (statistics["n_words"] < 10) | (100 * statistics["n_repeat_words"] > 20 * statistics["n_words"])


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the fixed limits nor the learned rules reject, with all their columns.

    A null or empty text has too few words, so its document goes. Repeated rows are judged alike. Without labels of
    both kinds only the fixed limits count; an empty table stays empty.
    """
    rules = learn_rules(documents, labels)
    statistics, own = F.col("statistics"), "__own_statistics"  # a document may have a column of that name itself
    return (
        with_statistics(documents.withColumnRenamed("statistics", own))
        .where(~base_failed(statistics) & rules.keeps(statistics))
        .select(*[F.col(own).alias(name) if name.lower() == "statistics" else name for name in documents.columns])
    )
