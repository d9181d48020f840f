"""Nearest vectors by cosine, searched through a tree of k-means centres.

The tree is fitted to a bounded sample: vectors are split by k-means, and each
part again, until about as many leaves exist as the square root of the table's
rows asks for.  Every vector is then put into the leaf that a descent to the
nearest centres reaches.  A query visits leaves best bin first: a priority
queue holds the branches not yet taken, the nearest centre on top.

How many leaves to visit is measured, not set.  For a bounded sample of the
queries the true neighbours are found by comparing with every vector, and the
visits are widened until the wanted share of these neighbours lies in the
leaves visited.  Data without clusters thus costs more visits, not recall.

Vectors and visiting queries meet in cells, blocks of bounded size of one leaf,
so a crowded leaf is spread over many tasks.  Of equal vectors in a batch, only
as many as can be among the nearest are sent on.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.tables import written

BRANCHES = 16
FIT_SAMPLE = 20_000  # vectors that the tree is fitted to, about
PROBES = 300  # queries that the number of visits is measured with, about
CELL = 2_048  # vectors, and queries, that are compared at once

_NEIGHBOURS = "query_id long, vec_id long, score double"


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaling by powers of two first keeps very large and small ones exact."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


class CentreTree:
    """Centres of nested k-means clusters; a node's number leads to its children's numbers and centres."""

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = BRANCHES, rounds: int = 8):
        self.children: list[np.ndarray] = []
        self.centres: list[np.ndarray] = []
        self._grow(sample, leaves, branches, rounds, np.random.default_rng(0))

    def _grow(self, part, leaves, branches, rounds, random) -> int:
        node = len(self.children)
        self.children.append(np.zeros(0, np.int64))
        self.centres.append(part[:0])
        k = min(branches, leaves, len(part))
        if k < 2:
            return node
        centres = part[random.choice(len(part), k, replace=False)]
        for _ in range(rounds):
            nearest = (part @ centres.T).argmax(axis=1)
            sums = np.stack([part[nearest == i].sum(axis=0) for i in range(k)])
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
        nearest = (part @ centres.T).argmax(axis=1)
        used = np.unique(nearest)
        if len(used) > 1:
            share = [max(1, round(leaves * (nearest == i).mean())) for i in used]
            self.centres[node] = centres[used]
            self.children[node] = np.array([self._grow(part[nearest == i], n, branches, rounds, random) for i, n in zip(used, share)])
        return node

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaf = np.zeros(len(vectors), np.int64)
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            leaf[rows] = node
            if len(self.children[node]) and len(rows):
                nearest = (vectors[rows] @ self.centres[node].T).argmax(axis=1)
                pending += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node].tolist())]
        return leaf

    def visits(self, vector: np.ndarray, most: int | None = None) -> list[int]:
        """The first ``most`` leaves, best bin first."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) != most:
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for near, child in zip((self.centres[node] @ vector).tolist(), self.children[node].tolist()):
                    heapq.heappush(queue, (-near, child))
            else:
                found.append(node)
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _arrow_rows(names: list[str], columns: list, vectors: pa.Array | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns] + ([] if vectors is None else [vectors]), names)


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the places of the ``k`` nearest other vectors: (query place, vector place, score), ties by id.

    Both sides have length 1.  ``ids`` may repeat; an id's nearest vector counts.
    """
    near = queries @ vectors.T
    if len(ids) > k + 1:
        # Rounding in the product may differ between places, so everything about as near as the last is scored again.
        _, group = np.unique(ids, return_inverse=True)
        if group.max() + 1 < len(ids):
            order = np.argsort(group, kind="stable")
            per_id = np.maximum.reduceat(near[:, order], np.searchsorted(group[order], np.arange(group.max() + 1)), axis=1)
        else:
            per_id = near
        last = max(0, per_id.shape[1] - k - 1)
        row, at = np.nonzero(near >= np.partition(per_id, last, axis=1)[:, last:last + 1] - 1e-12)
    else:
        row, at = np.divmod(np.arange(near.size), len(ids))
    other = ids[at] != query_ids[row]
    row, at = row[other], at[other]
    score = np.empty(len(row))
    for i in range(0, len(row), 1 << 16):
        score[i:i + (1 << 16)] = (queries[row[i:i + (1 << 16)]] * vectors[at[i:i + (1 << 16)]]).sum(axis=1)
    order = np.lexsort((ids[at], -score, row))
    row, at, score = row[order], at[order], score[order]
    _, first = np.unique(np.stack([row, ids[at]]), axis=1, return_index=True)  # an id's nearest vector comes first
    first.sort()
    row, at, score = row[first], at[first], score[first]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], at[keep], score[keep]


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and a vector of finite numbers that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _sampled(rows: DataFrame, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and unit vectors of about ``size`` of the ``n`` rows, chosen by hash."""
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // size))) == 0).toArrow().combine_chunks().to_batches()
    if not chosen:
        return np.zeros(0, np.int64), np.zeros((0, 1))
    order = np.argsort(chosen[0].column("id").to_numpy(), kind="stable")  # the same tree however the rows arrive
    return chosen[0].column("id").to_numpy()[order], units(_matrix(chosen[0].column("vector")))[order]


def _visits_needed(points: DataFrame, tree, probe_ids: np.ndarray, probes: np.ndarray, k: int, recall: float) -> int:
    """How many leaves a query must visit so that this share of the probes' true neighbours lies in them."""
    if not len(probe_ids):
        return 1
    given = points.sparkSession.sparkContext.broadcast((probe_ids, probes))

    def compare(batches):
        ids, queries = given.value
        best = pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "leaf": []})
        for batch in batches:
            vectors, own = units(_matrix(batch.column("vector"))), batch.column("id").to_numpy()
            leaf = tree.value.place(vectors)
            for i in range(0, len(own), CELL):
                part = slice(i, i + CELL)
                row, at, score = _nearest(own[part], vectors[part], ids, queries, k)
                found = pd.DataFrame({"query_id": ids[row], "vec_id": own[part][at], "score": score, "leaf": leaf[part][at]})
                best = pd.concat([best, found]) if len(best) else found
                best = best.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
        if len(best):
            yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    found = points.mapInArrow(compare, f"{_NEIGHBOURS}, leaf long")
    true = _first(found, k, "leaf").toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.value.visits(v), 1)} for q, v in zip(probe_ids.tolist(), probes)}
    needed = sorted(place[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"]))
    return needed[math.ceil(recall * len(needed)) - 1] if needed else 1


def _first(found: DataFrame, k: int, *more: str) -> DataFrame:
    """The ``k`` nearest vectors of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score", *more)


def _cells(rows: DataFrame, own: str, spread: str, blocks: DataFrame) -> DataFrame:
    """Put each row into one block of its own side, and into every block of the other side of its leaf."""
    block = F.pmod(F.xxhash64("id"), own).alias(own)
    return rows.join(F.broadcast(blocks), "leaf").select(
        "leaf", block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(spread) - 1)).alias(spread), "id", "vector")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, id_col: str = "vec_id",
                    vector_col: str = "embedding", fit_sample: int = FIT_SAMPLE, probes: int = PROBES) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest cosine: query_id, rank, vec_id, score.

    Both tables have an integer id and an array of numbers.  A query's own id is
    not among its neighbours.  Equal scores are ranked by id, and fewer than
    ``k`` candidates are all returned.  Rows without an id, with a vector that
    is null, zero or holds a null or non-finite number, or of another length
    than most vectors take no part.  Rows that repeat an id are one candidate,
    as near as the nearest of them.  An empty table gives an empty result.

    About ``recall`` of the true neighbours are found; ``fit_sample`` and
    ``probes`` bound the vectors that the tree is fitted to and the queries that
    recall is measured with.
    """
    spark = vectors.sparkSession
    points, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    sizes = points.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points, asked = (df.where(F.size("vector") == sizes["size"]) for df in (points, asked))
    n = sizes["count"]
    _, sample = _sampled(points, n, fit_sample)
    tree = spark.sparkContext.broadcast(CentreTree(sample, math.ceil(math.sqrt(n) / 2)))
    probe_ids, probe_vectors = _sampled(asked, asked.count(), probes)
    visits = _visits_needed(points, tree, probe_ids, probe_vectors, k, recall)

    def place(batches):
        for batch in batches:
            own = batch.column("id").to_numpy()
            unit = units(_matrix(batch.column("vector")))
            # Of equal vectors only the k + 1 smallest ids can be among the nearest, a query's own included.
            raw = np.ascontiguousarray(unit).view(np.dtype((np.void, unit.strides[0]))).reshape(-1)
            _, group = np.unique(raw, return_inverse=True)
            order = np.lexsort((own, group))
            new = np.concatenate([[True], (np.diff(group[order]) != 0) | (np.diff(own[order]) != 0)])
            order = order[new]  # repeated rows are one
            keep = np.sort(order[np.arange(len(order)) - np.searchsorted(group[order], group[order]) <= k])
            yield _arrow_rows(["leaf", "id", "vector"], [tree.value.place(unit[keep]), own[keep]], batch.column("vector").take(pa.array(keep)))

    def visit(batches):
        for batch in batches:
            leaves = [tree.value.visits(vector, visits) for vector in units(_matrix(batch.column("vector")))]
            yield _arrow_rows(["id", "leaves", "vector"], [batch.column("id"), leaves], batch.column("vector"))

    kind = points.schema["vector"].dataType.simpleString()
    asked_kind = asked.schema["vector"].dataType.simpleString()
    placed = written(points.mapInArrow(place, f"leaf long, id long, vector {kind}"), "placed-vectors")
    visiting = written(asked.mapInArrow(visit, f"id long, leaves array<long>, vector {asked_kind}"), "visits").select(
        F.explode("leaves").alias("leaf"), "id", "vector")
    blocks = lambda rows, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / CELL).alias(name))
    cells = blocks(placed, "held").join(blocks(visiting, "asking"), "leaf")  # one row per leaf: bounded by the sample

    def search(key, found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, query_ids = found.column("id").to_numpy(), asked.column("id").to_numpy()
        sides = [units(_matrix(side.column("vector").combine_chunks())) for side in (found, asked)]
        row, at, score = _nearest(ids, sides[0], query_ids, sides[1], k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[at], "score": score})

    key = ["leaf", "held", "asking"]
    near = (_cells(placed, "held", "asking", cells).groupBy(*key)
            .cogroup(_cells(visiting, "asking", "held", cells).groupBy(*key)).applyInArrow(search, _NEIGHBOURS))
    return _first(near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)
