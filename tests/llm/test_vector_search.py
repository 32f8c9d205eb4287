"""Nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentlake.llm.vector_search import Cells, nearest_vectors


def _rows():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)) * rng.uniform(0.2, 3, size=(900, 1))
    vectors[300:420] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(vectors, 3))]
    odd = [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, []]
    return rows, [(2000 + 20 * i, v) for i, v in enumerate(odd)]


def _recall(spark, slack):
    rows, odd = _rows()
    frame = spark.createDataFrame(rows + odd + [(3000, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=7, slack=slack, shard_rows=400, block_rows=30).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {i for i, _ in rows if i % 20 == 0}
    matrix = np.array([v for _, v in rows])
    hits = 0
    for query, ids in got.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:7]
        hits += len(set(best) & set(ids))
        if slack == 1:
            assert ids == best
    return hits / (7 * len(got))


def test_exact_without_slack(spark):
    assert _recall(spark, 1.0) == 1


def test_slack_misses_few(spark):
    assert _recall(spark, 1.3) >= 0.9


def test_many_ties_go_to_the_smallest_ids(spark):
    matrix = np.array([[float(n >> bit & 1) for bit in range(10)] for n in range(1023, 0, -1)])
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert len(got) == 52
    for query, ids in got.items():
        order = np.lexsort((np.arange(len(rows)), -(matrix @ matrix[query])))
        assert ids == [i for i in order if i != query][:5]


def _best(rows, query, k):
    """Ids of the ``k`` largest inner products, by comparing all."""
    scores = {i: sum(a * b for a, b in zip(v, dict(rows)[query])) for i, v in rows if i != query}
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]


def test_vectors_of_very_different_length(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 6))
    vectors[7] *= 1e8
    vectors[40] *= 1e-9
    vectors[650:] *= 1e-12
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Columns named like those used inside do no harm.
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, part string, size int")
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=5, shard_rows=150).collect()
    for query in range(0, 700, 20):
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == _best(rows, query, 5)


def test_cells_are_ruled_out_by_angle_only_if_they_hold_nothing_better():
    rng = np.random.default_rng(6)
    directions = np.eye(8)
    members = [(d + rng.normal(scale=0.05, size=(50, 8))) * rng.uniform(0.5, 2, size=(50, 1)) for d in directions]
    lengths = [np.linalg.norm(m, axis=1) for m in members]
    spread = [np.arccos((m @ d / n).min()) for m, d, n in zip(members, directions, lengths)]
    cells = Cells(
        np.zeros(8, int), np.arange(8), np.full(8, 50), np.array([n.min() for n in lengths]), np.array([n.max() for n in lengths]), np.array(spread)
    )
    queries = np.concatenate([m[:5] for m in members])
    norms = np.linalg.norm(queries, axis=1)
    scores = np.stack([queries @ m.T for m in members], axis=1)
    least = np.sort(scores.reshape(len(queries), -1), axis=1)[:, -10]
    may = cells.may_hold(queries @ directions.T / norms[:, None], norms, least)
    assert may[(scores.max(axis=2) >= least[:, None])].all()
    assert may.sum() == len(queries)


@pytest.mark.parametrize("rows", [[], [(20, [1.0])]])
def test_no_candidates(spark, rows):
    assert nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
