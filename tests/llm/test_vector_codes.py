"""Vector codes against complete comparisons in every round."""

import math
import random

import numpy as np
import pytest

from cellar.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, error string, numbers int"


def vectors(n=400, length=16):
    """Clustered vectors, many of them equal, and unusable ones."""
    rng = random.Random(2)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(9)]
    rows = [(i * 3 % n, [round(x + rng.gauss(0, 0.2), 1) for x in centres[i % 9]]) for i in range(n)]
    rows += [(-1, None), (-2, [math.nan] * length), (-3, [*[0.5] * (length - 1), None]), (-4, [math.inf] * length), (5_000, [0.1])]
    return [*rows, *rows[:7], (None, rows[3][1])]


def plain(rows, n_parts, n_entries, rounds):
    usable = [(i, v) for i, v in rows if v and len(v) > 1 and all(x is not None and math.isfinite(x) for x in v)]
    numbers = np.array([[math.floor(4096 * float(np.float32(x))) for x in v] for _, v in usable]).reshape(len(usable), n_parts, -1)
    order = sorted((i, numbers[k].ravel().tolist(), k) for k, (i, _) in enumerate(usable) if i is not None)
    books = numbers[[k for _, _, k in order[:n_entries]]].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = ((numbers[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = distance.argmin(axis=2)
        if turn < rounds:
            for p, e in np.ndindex(*books.shape[:2]):
                if (code[:, p] == e).any():
                    books[p, e] = numbers[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    errors = distance.min(axis=2).sum(axis=1)
    return [(i, "".join(f"{c:02x}" for c in own), int(e)) for (i, _), own, e in zip(usable, code, errors, strict=True)], books


@pytest.mark.parametrize(("n_parts", "n_entries", "rounds"), [(8, 16, 6), (2, 40, 3), (4, 256, 1), (1, 5, 0)])
def test_equals_complete_comparisons(spark, n_parts, n_entries, rounds):
    rows = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors()], SCHEMA).repartition(4)
    found, books = compress_vectors(rows, n_parts=n_parts, n_entries=n_entries, rounds=rounds)
    assert found.columns == ["vec_id", "label", "numbers", "code", "error"]
    expected, expected_books = plain(vectors(), n_parts, n_entries, rounds)
    assert books.tolist() == expected_books.tolist()
    assert sorted(((r.vec_id, r.code, r.error) for r in found.collect()), key=repr) == sorted(expected, key=repr)


def test_no_vectors(spark):
    found, books = compress_vectors(spark.createDataFrame([(1, None, None, None, None)], SCHEMA))
    assert found.collect() == [] and books.size == 0


def test_lengths_and_ranges_are_checked(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 9, 1, "x", 2)], SCHEMA))
    with pytest.raises(Exception, match="beyond 8192"):
        compress_vectors(spark.createDataFrame([(1, [9000.0] * 8, 1, "x", 2)], SCHEMA))
