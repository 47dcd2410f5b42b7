"""Nearest neighbours of vectors by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
of its leaves. A search visits leaves best bin first: a priority queue holds
the branches seen so far by the distance of their centres, and the closest is
opened next. How many leaves a search visits is widened until searches with
known answers find enough of them. Distances are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import batches_of, stored
from corpusloom.operators.terms import top_k_per_group
from corpusloom.sources.tables import read_table

#: Vectors that the tree is fitted on at most, and branches of a node.
SAMPLE, BRANCHES = 50_000, 8

#: A node is split if it stands for more vectors than this, and for more of the sample.
LEAF_VECTORS, LEAF_SAMPLE = 1_000, 25

#: Searches with known answers, and the share of these that must be found on average.
CALIBRATED, RECALL = 256, 0.95

#: Vectors and searches that a task compares at most (in expectation), and distances held at once.
PAGE_VECTORS, PAGE_SEARCHES = 20_000, 5_000
_DISTANCES = 1 << 22

FOUND = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64(), "leaf": pa.int32()})


def usable(vector: str = "embedding") -> Column:
    """Whether a vector has finite components only, and not just zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``, but for rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


class Tree:
    """Centres of all nodes; the children of a node are consecutive, a leaf has none."""

    def __init__(self, sample: np.ndarray, leaf: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        centres, self.children = [sample.mean(axis=0)], [(0, 0)]
        open_ = [(0, np.arange(len(sample)))]
        while open_:
            node, rows = open_.pop()
            if len(rows) <= leaf:
                continue
            means, near = self._means(sample[rows], BRANCHES, rng)
            if len(means) == 1:
                continue
            first = len(centres)
            self.children[node] = (first, first + len(means))
            centres += list(means)
            self.children += [(0, 0)] * len(means)
            open_ += [(first + i, rows[near == i]) for i in range(len(means))]
        self.centres = np.array(centres)

    @staticmethod
    def _means(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
        distinct = np.unique(vectors, axis=0)
        means = distinct[rng.choice(len(distinct), min(k, len(distinct)), replace=False)]
        for _ in range(rounds):
            near = _squares(vectors, means).argmin(axis=1)
            kept, near = np.unique(near, return_inverse=True)
            sums = np.zeros((len(kept), vectors.shape[1]))
            np.add.at(sums, near, vectors)
            means = sums / np.bincount(near)[:, None]
        return means, near

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into, down the nearest centres."""
        out = np.zeros(len(vectors), np.int32)
        open_ = [(0, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            first, end = self.children[node]
            if first == end:
                out[rows] = node
            elif len(rows):
                near = _squares(vectors[rows], self.centres[first:end]).argmin(axis=1)
                open_ += [(first + i, rows[near == i]) for i in range(end - first)]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, from the branch that is nearest among those seen."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            first, end = self.children[node]
            if first == end:
                yield node
                continue
            away = ((self.centres[first:end] - query) ** 2).sum(axis=1).tolist()
            for item in zip(away, range(first, end), strict=True):
                heapq.heappush(queue, item)


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, its ``k`` nearest vectors but itself, ties to smaller ids, and their distances.

    Rounding may misplace vectors that are about as far as the last one, so these are measured again one by one.
    """
    doubt = 1e-12 * (vectors * vectors).sum(axis=1)
    step = max(1, _DISTANCES // max(1, len(ids)))
    for start in range(0, len(queries), step):
        part = queries[start : start + step]
        close = _squares(part, vectors)
        close[query_ids[start : start + step, None] == ids] = math.inf
        for i, row in enumerate(close, start):
            spare = doubt + 1e-12 * (queries[i] * queries[i]).sum()
            last = np.partition(row + spare, k - 1)[k - 1] if len(row) > k else math.inf
            rows = np.flatnonzero((row - spare <= last) & (row < math.inf))
            away = np.sqrt(((vectors[rows] - queries[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], away))[:k]
            yield i, rows[best], away[best]


def _scan(known_ids: np.ndarray, known: np.ndarray, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare every vector with a few queries."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
            found = _nearest(known_ids, known, ids, _matrix(batch["embedding"]), k)
            rows = ((known_ids[i], ids[j], d, leaves[j]) for i, near, away in found for j, d in zip(near, away, strict=True))
            yield from batches_of(rows, FOUND)

    return scan


def _visits_needed(tree: Tree, known: np.ndarray, answers: list[list[int]]) -> int:
    """The least number of leaves to visit that finds ``RECALL`` of the answers, given by their leaves, on average."""
    visits, recall = 0, 0.0
    orders = [{leaf: i for i, leaf in enumerate(tree.best_bins(query))} for query in known]
    ranks = [np.array([order[leaf] for leaf in found]) for order, found in zip(orders, answers, strict=True) if found]
    while ranks and recall < RECALL:
        visits += 1
        recall = float(np.mean([(x < visits).mean() for x in ranks]))
    return max(visits, 1)


def _router(tree: Tree, visits: int, sizes: dict[int, int], least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each query to ``visits`` leaves, and on while these hold fewer than ``least`` vectors."""

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch["embedding"])
            for part in range(0, len(queries), 64):
                rows, leaves = [], []
                for i, query in enumerate(queries[part : part + 64], part):
                    bins, seen = tree.best_bins(query), 0
                    for leaf in islice(bins, visits):
                        seen += sizes.get(leaf, 0)
                        rows.append(i)
                        leaves.append(leaf)
                    while seen < least and (leaf := next(bins, None)) is not None:
                        seen += sizes.get(leaf, 0)
                        rows.append(i)
                        leaves.append(leaf)
                yield batch.take(pa.array(rows)).append_column("leaf", pa.array(leaves, pa.int32()))

    return route


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` found for each query, by Euclidean distance.

    Both have rows ``(vec_id, embedding)``. Ties go to the smaller id, and a query
    never finds vectors of its own id. Rows without an id, vectors that are null, zero
    or hold null or non-finite components, and those of another length than most of
    the sample take no part. A query finds all others if they are ``k`` or fewer.
    """
    rows, asked = (df.select(F.col("vec_id").cast("long"), "embedding").filter(F.col("vec_id").isNotNull() & usable()) for df in (vectors, queries))
    drawn = F.xxhash64("vec_id", "embedding")
    sample = rows.orderBy(drawn, "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"]
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    lengths = pc.list_value_length(sample)
    length = max(pc.value_counts(lengths).to_pylist(), key=lambda x: (x["counts"], x["values"]))["values"]
    share = len(sample) / rows.count() if len(sample) == SAMPLE else 1
    tree = Tree(_matrix(sample.filter(pc.equal(lengths, length))), max(LEAF_SAMPLE, int(LEAF_VECTORS * share)))

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.leaves_of(_matrix(batch["embedding"]))))

    rows, asked = (df.filter(F.size("embedding") == length) for df in (rows, asked))
    kind = rows.schema["embedding"].dataType.simpleString()
    filed = stored(rows.mapInArrow(file, f"vec_id long, embedding {kind}, leaf int"))
    sizes = dict(filed.groupBy("leaf").count().collect())

    known = asked.orderBy(drawn, "vec_id").limit(CALIBRATED).toArrow()
    if not len(known):
        return empty
    known_ids, known = known["vec_id"].to_numpy(), _matrix(known["embedding"])
    truth = filed.mapInArrow(_scan(known_ids, known, k), "query_id long, vec_id long, score double, leaf int")
    answers = top_k_per_group(truth, ["query_id"], [], ["score", "vec_id"], k).groupBy("query_id").agg(F.collect_list("leaf")).collect()
    answers = dict(map(tuple, answers))
    visits = _visits_needed(tree, known, [answers.get(x, []) for x in known_ids.tolist()])

    routed = stored(asked.mapInArrow(_router(tree, visits, sizes, k + 1), f"vec_id long, embedding {asked.schema['embedding'].dataType.simpleString()}, leaf int"))
    # A leaf with many vectors or searches is split into pages of both, and each page of one meets each of the other.
    pages = [(leaf, -(-n // PAGE_VECTORS), -(-m // PAGE_SEARCHES)) for leaf, m in routed.groupBy("leaf").count().collect() if (n := sizes.get(leaf))]
    pages = F.broadcast(vectors.sparkSession.createDataFrame(pages, "leaf int, vector_pages long, search_pages long"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        page = F.pmod(F.xxhash64("vec_id"), own).alias(own)
        return df.join(pages, "leaf").select("vec_id", "embedding", "leaf", page, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    def compare(searches: pa.Table, page: pa.Table) -> pa.Table:
        query_ids, ids = searches["vec_id"].to_numpy(), page["vec_id"].to_numpy()
        found = _nearest(query_ids, _matrix(searches["embedding"]), ids, _matrix(page["embedding"]), k) if len(ids) else ()
        out = [(np.full(len(near), query_ids[i]), ids[near], away) for i, near, away in found]
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)] or [np.empty(0, t) for t in (int, int, float)], ["query_id", "vec_id", "score"])

    cell = ["leaf", "vector_pages", "search_pages"]
    pairs = dealt(routed, "search_pages", "vector_pages").groupBy(cell).cogroup(dealt(filed, "vector_pages", "search_pages").groupBy(cell))
    found = pairs.applyInArrow(compare, "query_id long, vec_id long, score double")
    return top_k_per_group(found, ["query_id"], [], ["score", "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
