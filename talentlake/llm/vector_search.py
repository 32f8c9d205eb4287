"""Nearest neighbours by inner product, with a vantage-point tree in each shard.

Vectors are dealt into cells by direction and by order of magnitude of their
length; the directions come from a top-level tree over a bounded sample.  Large
cells are split further, into shards of bounded size.

Each shard gets one more coordinate that gives all its vectors the same length;
the largest inner product then belongs to the smallest Euclidean distance, and
distances obey the triangle inequality, which inner products do not.  A tree node
keeps a vantage point and the range of distances of its members from it.  A query
skips a node if that range, times ``slack``, shows that nothing in it can beat the
neighbours found so far.  With ``slack`` 1 the search is exact; larger values
skip more and may miss some.

A query first searches the shard that promises most.  Angles obey the triangle
inequality too, so what it finds there rules out whole cells, and only the shards
of the others are searched.  Queries are searched in blocks, so each task holds
one shard and one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.llm.sampling import hashed_sample
from talentlake.sources.tables import stored

LEAF = 256
"""Vectors that are compared at once instead of being split further."""

SPARE = 12
"""Neighbours kept beyond those asked for, until scores are computed anew in a fixed order.

If more tie for the last rank, the query is compared with the whole shard."""

MOST_DIRECTIONS = 1024
"""Directions by which vectors are dealt into cells."""

SAMPLE = 32
"""Vectors read for each of these directions."""

ROUNDING = 1e-7
"""Allowance for rounding in distances between vectors of length 1 and in angles."""

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class Node(NamedTuple):
    """A ball of vectors: their places, and for inner nodes the vantage point and two halves."""

    members: np.ndarray
    vantage: np.ndarray | None = None
    ranges: tuple[tuple[float, float], ...] = ()
    halves: tuple["Node", ...] = ()


def vantage_tree(points: np.ndarray, members: np.ndarray, leaf: int = LEAF) -> Node:
    """Split points at their median distance from a vantage point until at most ``leaf`` are left."""
    if len(members) <= leaf:
        return Node(members)
    centre = points[members].mean(axis=0)
    vantage = points[members[np.argmax(((points[members] - centre) ** 2).sum(axis=1))]]
    away = np.sqrt(((points[members] - vantage) ** 2).sum(axis=1))
    order = np.argsort(away, kind="stable")
    half = len(members) // 2
    parts = order[:half], order[half:]
    return Node(
        members, vantage, tuple((float(away[p[0]]), float(away[p[-1]])) for p in parts),
        tuple(vantage_tree(points, members[p], leaf) for p in parts),
    )


class Search:
    """The nearest points of one tree for a block of queries."""

    def __init__(self, points: np.ndarray, queries: np.ndarray, most: int, slack: float) -> None:
        self.points, self.queries, self.slack = points, queries, slack
        self.most = min(most, len(points))
        self.squares = (points**2).sum(axis=1)
        self.query_squares = (queries**2).sum(axis=1)
        self.near = np.full((len(queries), self.most), np.inf)
        self.places = np.full((len(queries), self.most), -1)
        self.seen: dict[int, np.ndarray] = {}
        tree = vantage_tree(points, np.arange(len(points)))
        everyone = np.arange(len(queries))
        self._descend(tree, everyone)
        self._visit(tree, everyone)

    def _gaps(self, node: Node, who: np.ndarray) -> list[np.ndarray]:
        """For each half the least distance any of its members can have from each query."""
        away = np.sqrt(((self.queries[who] - node.vantage) ** 2).sum(axis=1))
        return [np.maximum(0, np.maximum(low - away, away - high)) for low, high in node.ranges]

    def _descend(self, node: Node, who: np.ndarray) -> None:
        """Search each query's most promising leaf first, so that later nodes can be skipped."""
        if not len(who):
            return
        if not node.halves:
            self._compare(node, who)
            self.seen[id(node)] = who
            return
        first, second = self._gaps(node, who)
        self._descend(node.halves[0], who[first <= second])
        self._descend(node.halves[1], who[first > second])

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if not node.halves:
            who = np.setdiff1d(who, self.seen.get(id(node), who[:0]), assume_unique=True)
            if len(who):
                self._compare(node, who)
            return
        for half, gap in zip(node.halves, self._gaps(node, who)):
            left = who[gap * self.slack <= self.near[who].max(axis=1) + ROUNDING]
            if len(left):
                self._visit(half, left)

    def _compare(self, leaf: Node, who: np.ndarray) -> None:
        squares = self.query_squares[who, None] + self.squares[leaf.members] - 2 * self.queries[who] @ self.points[leaf.members].T
        near = np.concatenate([self.near[who], np.sqrt(np.maximum(squares, 0))], axis=1)
        places = np.concatenate([self.places[who], np.broadcast_to(leaf.members, squares.shape)], axis=1)
        best = np.argpartition(near, self.most - 1, axis=1)[:, : self.most]
        self.near[who] = np.take_along_axis(near, best, axis=1)
        self.places[who] = np.take_along_axis(places, best, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def directed(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors at length 1, and their lengths; very large and very small ones neither overflow nor vanish."""
    largest = np.abs(vectors).max(axis=1, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)[:, None]
    lengths = np.sqrt((scaled**2).sum(axis=1))
    with np.errstate(over="ignore"):
        return scaled / np.where(lengths > 0, lengths, 1)[:, None], np.minimum(lengths * largest, np.finfo(float).max)


def typical_directions(vectors: np.ndarray) -> np.ndarray:
    """The mean direction of each leaf of a tree over sampled vectors."""
    directions = directed(vectors)[0]
    leaves, nodes = [], [vantage_tree(directions, np.arange(len(directions)), SAMPLE)]
    while nodes:
        node = nodes.pop()
        nodes += node.halves
        if not node.halves:
            leaves.append(directions[node.members].mean(axis=0))
    return directed(np.array(leaves))[0]


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class Cells(NamedTuple):
    """The cells of all vectors with one number of components, as parallel arrays."""

    magnitude: np.ndarray
    direction: np.ndarray
    vectors: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    spread: np.ndarray
    """The largest angle between a vector of the cell and the cell's direction."""

    def home(self, cosines: np.ndarray, k: int) -> np.ndarray:
        """For each query the cell that promises the largest inner products, among those with enough vectors."""
        return np.where(self.vectors > k, cosines[:, self.direction] * self.longest, -np.inf).argmax(axis=1)

    def may_hold(self, cosines: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Whether a cell (column) can hold an inner product of at least ``least`` with a query (row)."""
        gap = np.maximum(_angles(cosines[:, self.direction]) - self.spread - ROUNDING, 0)
        share = np.cos(np.minimum(gap, np.pi))
        with np.errstate(over="ignore"):
            best = share * np.where(share > 0, self.longest, self.shortest) * lengths[:, None]
            return best + ROUNDING * self.longest * lengths[:, None] >= least[:, None]


def _by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Rows whose vectors have equally many components, with that number."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            yield int(size), batch.filter(pa.array(sizes == size))


def _cosines(vectors: np.ndarray, directions: np.ndarray | None) -> np.ndarray:
    """Cosines with each typical direction; sizes that the sample lacks have one cell, at a right angle to all."""
    return np.zeros((len(vectors), 1)) if directions is None else vectors @ directions.T


def _placed(directions: dict[int, np.ndarray]) -> Callable:
    """Adds each vector's cell, length and angle to the cell's direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            units, lengths = directed(_matrix(batch.column("vector")))
            cosines = _cosines(units, directions.get(size))
            cell = cosines.argmax(axis=1)
            new = {
                # Vectors of length 1 lie well inside a step, so rounding does not part them.
                "magnitude": np.floor((np.log2(lengths) + 2) / 4).astype(np.int32), "direction": cell.astype(np.int32),
                "length": lengths, "angle": _angles(cosines[np.arange(len(cell)), cell]),
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new.values())], names=[*batch.schema.names, *new])

    return run


def _routes(directions: dict[int, np.ndarray], cells: dict[int, Cells], k: int, shard_rows: int, first: bool) -> Callable:
    """The shards that each query has to search: the first one, or all others that ``least`` does not rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch in _by_size(batches):
            units, lengths = directed(_matrix(batch.column("vector")))
            cosines, held, ids = _cosines(units, directions.get(size)), cells[size], batch.column("id").to_numpy()
            home = held.home(cosines, k)
            wanted = None if first else held.may_hold(cosines, lengths, batch.column("least").to_numpy())
            for cell, vectors in enumerate(held.vectors):
                parts = 1 + int(vectors) // shard_rows
                for part in range(parts):
                    at_home = (home == cell) & (ids % parts == part)
                    who = ids[at_home if first else wanted[:, cell] & ~at_home]
                    if len(who):
                        key = [size, held.magnitude[cell], held.direction[cell], part]
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(np.full(len(who), x, np.int32)) for x in key), pa.array(who)], names=[*SHARD, "id"]
                        )

    return run


CELL = ["size", "magnitude", "direction"]
SHARD = [*CELL, "part"]


def nearest_in_shard(
    vec_ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, slack: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of each query's ``k`` nearest in one shard."""
    order = np.argsort(vec_ids, kind="stable")
    vec_ids, vectors = vec_ids[order], vectors[order]
    # Equal vectors are one point; its smallest ids come first, as ties ask for.
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    by_point = np.argsort(which.ravel(), kind="stable")
    firsts = np.searchsorted(which.ravel()[by_point], np.arange(len(distinct) + 1))
    # Distances are taken at the scale of 1, whatever the lengths are.
    directions, lengths = directed(distinct)
    longest = lengths.max()
    shares = lengths / longest
    points = np.column_stack([directions * shares[:, None], np.sqrt(np.maximum(1 - shares**2, 0))])
    asked, reach = directed(queries)
    found = Search(points, np.column_stack([asked, np.zeros(len(queries))]), k + SPARE, slack)

    def ranked(place: int, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """The best ids and scores among some points, and the lowest score of these points."""
        scores = (distinct[near] * queries[place]).sum(axis=1)
        least = scores.min()
        own = np.searchsorted(vec_ids, query_ids[place], "right") - np.searchsorted(vec_ids, query_ids[place])
        ids = [vec_ids[by_point[firsts[p] : min(firsts[p + 1], firsts[p] + k + own)]] for p in near]
        scores, ids = np.repeat(scores, [len(i) for i in ids]), np.concatenate(ids)
        scores, ids = scores[ids != query_ids[place]], ids[ids != query_ids[place]]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best], least

    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for place, query_id in enumerate(query_ids):
        near = found.places[place]
        near = near[near >= 0]
        ids, scores, least = ranked(place, near)
        if len(near) < len(distinct) and scores[-1] <= least + 1e-9 * longest * reach[place]:
            # More points tie for the last rank than were kept, and the smallest ids win.
            ids, scores, _ = ranked(place, np.arange(len(distinct)))
        out.append((np.full(len(ids), query_id), ids, scores))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    slack: float = 1.0,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, from rank 1, ties to the smaller
    id; the score is computed in double precision from the original vectors.
    Fewer than ``k`` candidates give fewer rows.

    Null vectors, zero vectors and those with null or non-finite components are
    neither queries nor candidates, nor are rows with null ids.  Vectors of
    different size are not compared.  A query never finds rows of its own id;
    other repeated vectors are all found.  Of queries that share an id, the one
    with the smallest vector is searched.  An empty table gives an empty result.
    """
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector_column, lambda x: x != 0
    )
    rows = vectors.where(F.col(id_column).isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.size(vector_column).alias("size"), F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    most = SAMPLE * min(MOST_DIRECTIONS, 1 + rows.count() // shard_rows)
    sample = hashed_sample(rows.select("id", "vector", "size"), most).toArrow().combine_chunks().to_batches()
    directions = {size: typical_directions(_matrix(batch.column("vector"))) for size, batch in _by_size(sample)}

    placed = rows.mapInArrow(
        _placed(directions),
        "id long, vector array<double>, size int, asked boolean, magnitude int, direction int, length double, angle double",
    )
    placed = stored(placed, "placed-vectors")
    summary = placed.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("vectors"), F.min("length").alias("shortest"), F.max("length").alias("longest"), F.max("angle").alias("spread")
    )
    summary = stored(summary, "vector-cells")
    cells = {
        size: Cells(*(batch.column(name).to_numpy() for name in Cells._fields))
        for size, batch in _by_size(summary.orderBy(*CELL).toArrow().combine_chunks().to_batches())
    }
    parts = summary.select(*CELL, (1 + F.floor(F.col("vectors") / shard_rows)).alias("parts"))
    held = placed.join(parts, CELL).select(*CELL, F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), "id", "vector")
    queries = placed.where("asked").groupBy("id").agg(F.min(F.struct("vector", "size")).alias("q")).select("id", "q.vector", "q.size")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        found = nearest_in_shard(
            left["id"].to_numpy(), _matrix(left["vector"]), right["id"].to_numpy(), _matrix(right["vector"]), k, slack
        )
        return pa.Table.from_arrays([pa.array(x) for x in found], schema=_FOUND)

    def searched(asking: DataFrame, first: bool) -> DataFrame:
        """What the queries find in the shards that they have to search."""
        routes = asking.mapInArrow(
            _routes(directions, cells, k, shard_rows, first), "size int, magnitude int, direction int, part int, id long"
        )
        routes = stored(routes, "vector-routes")
        blocks = routes.groupBy(*SHARD).agg((1 + F.floor(F.count(F.lit(1)) / block_rows)).alias("blocks"))
        key = [*SHARD, "block"]
        left = held.join(blocks, SHARD).select(*SHARD, F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("block"), "id", "vector")
        right = routes.join(blocks, SHARD).join(queries.select("id", "vector"), "id").select(
            *SHARD, F.pmod(F.xxhash64("id", F.lit(1)), "blocks").cast("int").alias("block"), "id", "vector"
        )
        found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
        return stored(found, "vectors-found")

    near = searched(queries, first=True)
    least = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    asking = queries.join(least, "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = near.union(searched(asking, first=False))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
