"""Near-duplicate vectors by hierarchical navigable small-world graphs.

The distinct vectors are dealt into shards and each shard builds its own
graph. Every vector is searched in every shard; many searches walk a graph at
once as array operations. Each task audits its graph with searches whose
answer is known and widens the beam until nearly all of them succeed. A search
whose beam is full of links may have more, so it is compared with the whole
shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored
from corpusloom.llm.components import LocalComponents, connected_components
from corpusloom.sources.tables import read_table

MIN_COSINE = 0.9

#: Vectors of a shard at most (in expectation), and shards at least.
SHARD_VECTORS, MIN_SHARDS = 100_000, 3

#: Neighbours of a node on the lowest level (half as many above), and the width of a beam while building.
NEIGHBOURS, BEAM = 24, 48

#: Searches of an audit, and the share of them that must succeed. Both ends of a link search for each other, so fewer links are lost.
AUDITED, MIN_RECALL = 1024, 0.97

#: Width of the first beam audited, and of the last: comparing a whole shard takes less time than wider ones.
NARROWEST, WIDEST = 16, 256

#: Searches that walk a graph at once, and cosines held at once.
_TOGETHER, _COSINES = 512, 1 << 22

#: Cosines in single precision that are this close to the limit are computed again in double precision.
_DOUBT = 1e-5
_EXPANDED = 3


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class SmallWorldGraph:
    """A graph over unit vectors; each level links the first ``sizes[level]`` of them."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors.astype(np.float32)
        if links is not None:
            self.links = links
            return
        sizes = [len(vectors)]
        while sizes[-1] > NEIGHBOURS * 4:
            sizes.append(sizes[-1] // NEIGHBOURS)
        self.links = []
        for size in reversed(sizes):
            self._add_level(size, NEIGHBOURS if size == len(vectors) else NEIGHBOURS // 2)

    def _add_level(self, size: int, degree: int) -> None:
        links = np.full((size, degree), -1, np.int32)
        self.links.append(links)
        done = min(size, degree + 1)
        first = np.arange(done)
        links[first, : done - 1] = [np.delete(first, i) for i in first]
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + 8192))
            near = np.concatenate([self.search(self.vectors[x], BEAM)[0] for x in np.array_split(new, 1 + len(new) // _TOGETHER)])
            links[new] = self._diverse(new, near, degree)
            source, target = np.repeat(new, degree), links[new].ravel()
            self._link_back(links, target[target >= 0], source[target >= 0], degree)
            done = int(new[-1]) + 1

    def _diverse(self, nodes: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
        """Of the candidates ``near`` of each node, nearest first, those that no chosen one
        is closer to; free places go to the nearest of the rest."""
        out = np.full((len(nodes), degree), -1, np.int32)
        for part in np.array_split(np.arange(len(nodes)), 1 + len(nodes) // _TOGETHER):
            ids = near[part]
            valid = (ids >= 0) & (ids != nodes[part, None])
            vectors = self.vectors[ids]
            to_node = np.einsum("nkd,nd->nk", vectors, self.vectors[nodes[part]])
            between = vectors @ vectors.transpose(0, 2, 1)
            chosen = np.zeros(ids.shape, bool)
            for k in range(ids.shape[1]):
                covered = (chosen & (between[:, k] > to_node[:, k, None])).any(axis=1)
                chosen[:, k] = valid[:, k] & ~covered & (chosen.sum(axis=1) < degree)
            order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :degree]
            picked = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(ids, order, 1), -1)
            out[part, : picked.shape[1]] = picked
        return out

    def _link_back(self, links: np.ndarray, nodes: np.ndarray, new: np.ndarray, degree: int) -> None:
        order = np.argsort(nodes, kind="stable")
        nodes, new = nodes[order], new[order]
        touched, start, count = np.unique(nodes, return_index=True, return_counts=True)
        for part in np.array_split(np.arange(len(touched)), 1 + len(touched) // 4096):
            width = degree + int(min(count[part].max(), 4 * degree))
            candidates = np.full((len(part), width), -1, np.int32)
            candidates[:, :degree] = links[touched[part]]
            for k in range(width - degree):
                has = count[part] > k
                candidates[has, degree + k] = new[start[part[has]] + k]
            close = np.einsum("nkd,nd->nk", self.vectors[candidates], self.vectors[touched[part]])
            by_distance = np.argsort(-np.where(candidates >= 0, close, -np.inf), axis=1)
            links[touched[part]] = self._diverse(touched[part], np.take_along_axis(candidates, by_distance, 1), degree)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that each query reaches, and their cosines; -1 for none."""
        entry = np.zeros((len(queries), 1), np.int32)
        for links in self.links[:-1]:
            entry = self._walk(links, queries, entry, 8)[0][:, :4]
        return self._walk(self.links[-1], queries, entry, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(queries)
        ids, close = np.full((n, beam), -1, np.int32), np.full((n, beam), -np.inf, np.float32)
        ids[:, : entry.shape[1]] = entry[:, :beam]
        close[:, : entry.shape[1]] = np.where(entry >= 0, np.einsum("nkd,nd->nk", self.vectors[entry], queries), -np.inf)
        open_ = ids >= 0
        active = np.arange(n)
        while len(active):
            own, near, fresh = ids[active], close[active], open_[active]
            rank = np.argsort(-np.where(fresh, near, -np.inf), axis=1)[:, :_EXPANDED]
            at = np.arange(len(active))[:, None]
            nodes = np.where(fresh[at, rank], own[at, rank], -1)
            fresh[at, rank] = False
            found = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            found.sort(axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[(found[:, :, None] == own[:, None, :]).any(axis=2)] = -1
            cosines = np.where(found >= 0, np.einsum("nkd,nd->nk", self.vectors[found], queries[active]), -np.inf)
            every = np.concatenate([near, cosines], axis=1)
            best = np.argsort(-every, axis=1)[:, :beam]
            ids[active] = np.take_along_axis(np.concatenate([own, found], axis=1), best, 1)
            close[active] = np.take_along_axis(every, best, 1)
            open_[active] = np.take_along_axis(np.concatenate([fresh, found >= 0], axis=1), best, 1) & (ids[active] >= 0)
            active = active[open_[active].any(axis=1)]
        return ids, close

    def audited_beam(self, min_cosine: float) -> int:
        """The narrowest beam that finds links reliably; 0 if none does.

        Each audit search starts from a random node and turns towards another
        one until its cosine to the first is ``min_cosine``, so it has at least
        that link, however rare links are. It succeeds if it finds the node, or
        as many links as the beam holds.
        """
        random = np.random.default_rng(1)
        aim = random.integers(len(self.vectors), size=AUDITED)
        target = self.vectors[aim].astype(np.float64)
        away = self.vectors[random.permutation(aim)] + random.normal(scale=1e-3, size=target.shape)
        away -= np.einsum("nd,nd->n", away, target)[:, None] * target
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        asked = (min_cosine * target + math.sqrt(1 - min_cosine**2) * away).astype(np.float32)
        beam = NARROWEST
        while beam <= WIDEST:
            ids, close = self.search(asked, beam)
            if np.mean((ids == aim[:, None]).any(axis=1) | (close >= min_cosine - _DOUBT).all(axis=1)) >= MIN_RECALL:
                return beam
            beam *= 2
        return 0

    def links_of(self, queries: np.ndarray, min_cosine: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of ``(query, node, cosine)`` that may reach ``min_cosine``, as far as searches with this beam find them."""
        full = [np.arange(len(queries) if not beam else 0)]
        for start in range(0, len(queries) if beam else 0, _TOGETHER):
            ids, close = self.search(queries[start : start + _TOGETHER], beam)
            near = close >= min_cosine - _DOUBT
            more = near.all(axis=1)
            full.append(start + np.flatnonzero(more))
            row, column = np.nonzero(near & ~more[:, None])
            yield start + row, ids[row, column], close[row, column]
        full = np.concatenate(full)
        for part in np.array_split(full, 1 + len(full) * len(self.vectors) // _COSINES):
            close = queries[part] @ self.vectors.T
            row, node = np.nonzero(close >= min_cosine - _DOUBT)
            yield part[row], node, close[row, node]


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    mixed = np.random.default_rng(0).permutation(table.num_rows)
    table = table.take(pa.array(mixed))
    graph = SmallWorldGraph(_unit(_vectors(table)))
    nodes = [[x[i].tolist() for x in graph.links if i < len(x)] for i in range(table.num_rows)]
    table = table.append_column("node", pa.array(np.arange(table.num_rows)))
    return table.append_column("links", pa.array(nodes, pa.list_(pa.list_(pa.int32()))))


def _search(min_cosine: float):
    def links(queries: pa.Table, shard: pa.Table) -> pa.Table:
        kinds = pa.schema([("id", pa.int64()), ("n_links", pa.int64()), ("root", pa.int64())])
        if not queries.num_rows or not shard.num_rows:
            return kinds.empty_table()
        shard = shard.sort_by("node")
        nodes, asked = _unit(_vectors(shard)), _unit(_vectors(queries))
        stacks = shard["links"].to_pylist()
        depth = len(stacks[0])
        levels = [np.array([x[i + len(x) - depth] for x in stacks if i + len(x) - depth >= 0], np.int32) for i in range(depth)]
        graph = SmallWorldGraph(nodes, levels)

        ids, members = shard["id"].to_numpy(), shard["members"].to_numpy()
        own = queries["id"].to_numpy()
        every = np.unique(np.concatenate([own, ids]))
        at_query, at_node = np.searchsorted(every, own), np.searchsorted(every, ids)
        local, count = LocalComponents(len(every)), np.zeros(len(own), np.int64)
        for query, node, close in graph.links_of(asked.astype(np.float32), min_cosine, graph.audited_beam(min_cosine)):
            real = own[query] != ids[node]
            doubtful = np.flatnonzero(real & (close < min_cosine + _DOUBT))
            for part in np.array_split(doubtful, 1 + len(doubtful) // 100_000):
                real[part] = np.einsum("nd,nd->n", asked[query[part]], nodes[node[part]]) >= min_cosine
            query, node = query[real], node[real]
            count += np.bincount(query, members[node], len(own)).astype(np.int64)
            local.link(at_query[query], at_node[node])
        counted = np.zeros(len(every), np.int64)
        counted[at_query] = count
        linked = (counted > 0) | (local.root != np.arange(len(every)))
        linked[local.root[linked]] = True
        return pa.Table.from_arrays([pa.array(x[linked]) for x in (every, counted, every[local.root])], schema=kinds)

    return links


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors are linked if their cosine is at least ``min_cosine``; ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the vector with that id. Equal
    vectors are searched once. Vectors that are null, empty, zero, or hold null
    or non-finite components link with nothing, nor do vectors of different
    lengths. Rows without an id are returned with no links; rows that share an
    id are counted as separate vectors.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = rows.filter("id is not null and size(vector) > 0").filter(finite & F.exists("vector", lambda x: x != 0))
    distinct = stored(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("members")))
    n = distinct.count()
    shards = max(MIN_SHARDS, math.ceil(n / SHARD_VECTORS))
    key = F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    kinds = "length int, shard int, id long, members long, vector array<double>, node long, links array<array<int>>"
    sharded = distinct.select(*key, "id", "members", "vector").repartition(shards, "length", "shard")
    graphs = stored(sharded.groupBy("length", "shard").applyInArrow(_build, kinds))

    # Each block of queries visits each shard: a task for every pair of blocks.
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int").alias("block")
    keys = ["length", "shard", "block"]
    queries = distinct.select(key[0], every.alias("shard"), block, "id", "vector").repartition(shards * shards, *keys)
    graphs = graphs.withColumn("block", every).repartition(shards * shards, *keys)
    found = queries.groupBy(*keys).cogroup(graphs.groupBy(*keys))
    found = stored(found.applyInArrow(_search(min_cosine), "id long, n_links long, root long"))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = distinct.join(counts, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
    classes = stored(
        classes.select(
            "vector",
            (F.coalesce("n_links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    out = rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
