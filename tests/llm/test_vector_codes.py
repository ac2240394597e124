"""Vector codes against comparing every part with every entry, on small rows made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from tidepool.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string"


def expected(rows: list, entries: int = 256, rounds: int = 4) -> set:
    """Plain k-means over all parts."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    books, codes, errors = [], [], []
    for part in range(4):
        width = len(kept[0][1]) // 4
        points = [v[part * width : (part + 1) * width] for _, v, _ in kept]
        book = [list(p) for p in points[:entries]]
        for turn in range(rounds + 1):
            distances = ((np.array(points)[:, None] - np.array(book)[None]) ** 2).sum(2)
            nearest = distances.argmin(1).tolist()
            for k in range(len(book) if turn < rounds else 0):
                if own := [p for p, n in zip(points, nearest, strict=True) if n == k]:
                    book[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
        books.append(book)
        codes.append(nearest)
        errors.append(distances.min(1).tolist())
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    error = [sum(e) for e in zip(*errors, strict=True)]
    by_label = {}
    for (_, _, label), e in zip(kept, error, strict=True):
        by_label[label] = by_label.get(label, 0) + e
    return {(i, "".join(f"{c[k]:02x}" for c in codes), error[k], by_label[label], digest) for k, (i, _, label) in enumerate(kept)}


def vectors(spread: float, n: int = 900) -> list:
    """Points around a few centres, with repeated vectors, ties, nulls and numbers that are not finite."""
    rng = random.Random(5)
    centres = [[rng.uniform(-spread, spread) for _ in range(8)] for _ in range(12)]
    rows = [(k * 3 % 2003, [float(np.float32(x + rng.gauss(0, 0.02))) for x in rng.choice(centres)], rng.choice([None, 1, 2])) for k in range(n)]
    rows += [(3000 + k, rows[0][1], 1) for k in range(200)] + [(4000 + k, [round(8 * x) / 8 for x in rng.choice(centres)], 3) for k in range(100)]
    bad = [None, [], [None] * 8, [0.5] * 7 + [None], [float("nan")] * 8, [0.0] * 7 + [float("-inf")]]
    return rows + [(-k - 1, v, 1) for k, v in enumerate(bad)]


@pytest.mark.parametrize("spread,n", [(0.5, 900), (20_000.0, 900), (0.5, 0)])
def test_job_equals_plain_k_means(spark, tmp_path, spread, n):
    rows = vectors(spread) if n else vectors(spread)[900:1000]
    spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in jobs.embedding_codes(spark, str(tmp_path)).collect()]
    assert set(got) == expected(rows) and len(got) == len(set(got))


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress_vectors(none).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert vector_codes.compress_vectors(none).count() == 0
    assert vector_codes.compress_vectors(spark.createDataFrame([(1, None, None, 1, "x")], SCHEMA)).count() == 0


def test_embeddings_equal_plain_k_means(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    assert {tuple(r) for r in jobs.embedding_codes(spark, sf001).collect()} == expected([tuple(r) for r in rows])


def test_unequal_parts_are_an_error(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 6, 1, 1, "x")], SCHEMA))
