"""Vector codes, against the same rule written with plain loops."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from cellflow.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def _expected(rows):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    parts = [[v[p * width : (p + 1) * width] for p in range(8)] for _, v, _ in kept]
    first = [p for _, p in sorted(zip([(i, v) for i, v, _ in kept], parts))[:16]]
    books = [[row[p] for row in first] for p in range(8)]

    def assign():
        out = []
        for row in parts:
            out.append([min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book)) for part, book in zip(row, books)])
        return out

    for _ in range(6):
        chosen = assign()
        for p in range(8):
            members = defaultdict(list)
            for row, near in zip(parts, chosen):
                members[near[p][1]].append(row[p])
            for k, rows_ in members.items():
                books[p][k] = [sum(column) // len(rows_) for column in zip(*rows_)]
    final = assign()
    errors, labels = [sum(d for d, _ in near) for near in final], defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        labels[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in near), error, labels[label], digest) for (i, _, label), near, error in zip(kept, final, errors))


@pytest.mark.parametrize("count", [400, 9])
def test_codes_match_plain_loops(spark, scratch, count):
    rng = np.random.default_rng(1)
    # Few different values give many equal distances.
    rows = [(int(i), (rng.integers(-3, 4, 16) / 1000).tolist(), int(i) % 3 or None, "x") for i in rng.permutation(count)]
    rows += [(500, None, 1, "x"), (501, [None] * 16, 1, "x"), (502, [math.nan] * 16, 1, "x"), (503, [math.inf] * 16, 1, "x"), (504, [0.0] * 16, None, "x"), rows[0]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(tuple(r) for r in codes.vector_codes(spark, scratch).collect()) == _expected(rows)


def test_search_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(2)
    for size, entries in [(1, 16), (3, 16), (8, 40), (2, 1)]:
        book = codes.Codebook.of(rng.integers(-9, 10, (entries, size)))
        points = rng.integers(-12, 13, (500, size))
        apart = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
        best, distance = codes.nearest(points, book)
        assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_mixed_lengths_and_no_rows(spark, scratch):
    rows = [(1, [0.5] * 16, 1, "x"), (2, [0.25] * 12, 1, "x"), (3, [1e30] * 16, 1, "x"), (4, [], 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/some/embeddings.parquet")
    got = codes.vector_codes(spark, f"{scratch}/some").collect()
    assert {r.vec_id: r.error for r in got} == {1: 0, 2: 0, 3: 0, 4: 0}
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert codes.vector_codes(spark, f"{scratch}/none").collect() == []
