"""Vector codes against k-means that compares everything, on vectors made up here."""

import math

import numpy as np
import pytest

from faena.llm import queries, vector_codes


def by_comparing_all(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by plain k-means over the parts of whole-numbered vectors."""
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(4096 * np.float32(x).item()) for x in v] for _, v in kept], np.int64).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((whole[:, :, None] - books) ** 2).sum(3)
        code = distance.argmin(2)
        if turn < rounds:
            for part in range(parts):
                for entry in range(books.shape[1]):
                    own = whole[code[:, part] == entry, part]
                    if len(own):
                        books[part, entry] = own.sum(0) // len(own)
    codes = ["".join(f"{x:02x}" for x in own) for own in code.tolist()]
    return [(i, c, int(e)) for (i, _), c, e in zip(kept, codes, distance.min(2).sum(1))], books


@pytest.mark.parametrize("spread", [0.01, 0.5])
def test_codes_equal_those_of_comparing_everything(spark, spread):
    """Tight groups, where balls are owned as a whole, and loose ones; half of the rows are copies."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(12, size=3000)] + spread * draw.normal(size=(3000, 16))).astype(np.float32)
    vectors[1500:] = vectors[draw.integers(50, size=1500)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [None] * 16, [float("nan")] * 16, [0.0] * 15 + [float("inf")]]
    rows += [(-i, v) for i, v in enumerate(odd, 1)]
    table = spark.createDataFrame([(i, v, i % 3 or None, "x") for i, v in rows], "vec_id bigint, embedding array<float>, label int, code string")
    codes, books = vector_codes.compress_vectors(table.repartition(3))
    expected, expected_books = by_comparing_all(rows)
    assert (books == expected_books).all()
    assert sorted((row.vec_id, row.code, row.error) for row in codes.collect()) == expected


def test_few_vectors_equal_ones_other_lengths_and_none(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    rows = [(1, [0.5] * 8, 1), (1, [0.5] * 8, 1), (2, [0.5] * 16, 1), (3, [-0.25] * 8, None)]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema))
    assert sorted((row.vec_id, row.code, row.error) for row in codes.collect()) == [(1, "00" * 8, 0)] * 2 + [(3, "02" * 8, 0)]
    assert books.shape == (8, 3, 1)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0


def test_errors_are_summed_by_label(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    expected, books = by_comparing_all([(row.vec_id, row.embedding) for row in rows])
    label = {row.vec_id: row.label for row in rows}
    total = {}
    for i, _, error in expected:
        total[label[i]] = total.get(label[i], 0) + error
    digest = vector_codes.codebook_digest(books)
    found = sorted(tuple(row) for row in queries.vector_codes_by_label(spark, folder).collect())
    assert found == [(i, code, error, total[label[i]], digest) for i, code, error in expected]
