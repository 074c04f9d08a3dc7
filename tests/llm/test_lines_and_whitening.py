"""Line removal and whitening on small rows built here, odd ones included, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from labourlens.llm import lines, queries, whitening

DOCS = "doc_id long, text string, n_lines string, gone string"
#: Made-up lines: long and short ones, some that differ only in capitals and blanks.
LINES = [
    "All rights reserved by nobody.", "\t ALL rights reserved by nobody. \r", "exactly twenty chars", "nineteen characters",
    "É is not lower-cased at all here", "é is not lower-cased at all here", "", "   ", "a line that only few have, or so",
]


def without_shared_lines(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    key = lambda line: line.strip(" \t\n\v\f\r").encode().lower()
    holders: dict[bytes, set[int]] = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line).decode()) >= 20:
                holders.setdefault(key(line), set()).add(doc_id)
    result = {}
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(holders.get(key(x), ())) < 3 or doc_id == max(holders[key(x)])]
        result[doc_id] = (len(every), len(every) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return result


def test_shared_lines_go_except_in_the_last_document(spark, tmp_path):
    rng = random.Random(3)
    made = LINES + [f"made-up line number {i} of the test" for i in range(60)]
    rows = [(i * 3 - 50, "\n".join(rng.choice(made) for _ in range(rng.randrange(12)))) for i in range(80)]
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "\n".join(made * 300)), (1004, "x" * 2_000_000)]
    spark.createDataFrame([(*r, "old", None) for r in rows], DOCS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.documents_without_shared_lines(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in result.collect()} == without_shared_lines(rows)


def test_rows_without_or_with_the_same_id(spark):
    line = "a line that many rows of the test have"
    rows = [(None, line), (None, line), (None, line), (1, line), (2, f"{line}\nb"), (2, line)]
    result = lines.remove_shared_lines(spark.createDataFrame([(*r, "", "") for r in rows], DOCS))
    kept = sorted((r["doc_id"] or 0, r["n_dropped"], r["text"]) for r in result.collect())
    assert kept == [(0, 0, line)] * 3 + [(1, 1, ""), (2, 0, line), (2, 0, f"{line}\nb")]
    assert lines.remove_shared_lines(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_every_key_once(count):
    rng = np.random.default_rng(count)
    low, high = rng.integers(0, 1 << 63, (2, count), dtype=np.uint64)
    low[: count // 2] = 7  # keys that differ only in their other half
    places = lines.PerfectHash.build(low, high)
    assert np.array_equal(np.sort(places.find(low, high)), np.arange(count))
    assert count < 1000 or 64 * len(places.words) < 4 * count


def vectors(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return queries.whitened_embeddings(spark, str(tmp_path))


def test_whitening_equals_exact_sums(spark, tmp_path):
    rng = np.random.default_rng(8)
    data = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    rows = [(i, v, None) for i, v in enumerate(data.tolist())] + [(300, data[0].tolist(), None)]
    odd = [None, [None] * 12, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [], [1.0]]
    result = vectors(spark, tmp_path, rows + [(400 + i, v, None) for i, v in enumerate(odd)])
    steps = np.floor(np.vstack([data, data[:1]]).astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, total = len(steps), steps.sum(axis=0)
    away = n * steps - total
    variance, axes = np.linalg.eigh(away.T.astype(float) @ away / n**3)
    got = sorted(tuple(r) for r in result.collect())
    assert [r[:2] for r in got] == [(i, c) for i in range(n) for c in range(1, 9)]
    for vec_id, component, count, deviation, whitened, explained, error in got:
        assert count == n and deviation == int((away[vec_id] ** 2).sum()) and error < 1e-9
        assert math.isclose(explained, variance[-component] / variance.sum(), rel_tol=1e-9)
        expected = away[vec_id] / n @ axes[:, -component] / math.sqrt(variance[-component])
        assert math.isclose(abs(whitened), abs(expected), rel_tol=1e-6, abs_tol=1e-7)


def test_vectors_without_spread(spark, tmp_path):
    result = vectors(spark, tmp_path, [(i, [float(i), 2.0, 2.0], None) for i in range(4)]).orderBy("component", "vec_id").collect()
    assert [r["whitened"] is None for r in result] == [False] * 4 + [True] * 8
    assert result[0]["explained"] == 1.0 and result[0]["identity_error"] < 1e-9


def test_no_vectors(spark, tmp_path):
    assert vectors(spark, tmp_path, [(1, None, None)]).collect() == []


@pytest.mark.parametrize("largest", [2, 1000, 1 << 40])
def test_bit_planes_give_exact_products(largest):
    steps = np.random.default_rng(largest).integers(-largest, largest, (130, 7))
    exact = steps.astype(object).T @ steps.astype(object)
    assert np.array_equal(whitening.cross_products(steps), exact)
