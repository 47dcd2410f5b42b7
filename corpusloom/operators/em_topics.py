"""Topics by expectation-maximisation, with documents and terms dealt to tasks.

Each task keeps the entries of its documents as arrays. In every iteration it
sends the topic counts of its terms to the tasks that add them up by term, and
gets the sums back. Counts travel once for each task that has the term, not for
each document, and no task or machine holds the topics of all terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.config import checkpointed, shared_dir

# Documents of one task, and terms that one task adds up.
BLOCK_DOCS, BLOCK_TERMS = 200_000, 200_000

# Added to every topic's count of a term. A document's counts get 50 spread over the topics.
TERM_SMOOTHING, DOC_SMOOTHING = 0.1, 50.0

# Iterations after which the state is written out, so that its lineage stays short.
CHECKPOINT_INTERVAL = 10


class EmTopics(NamedTuple):
    """``counts``: ``(term_index, topics)``, how many of a term's tokens each topic has.
    ``log_likelihood``: of all tokens of the documents."""

    counts: DataFrame
    log_likelihood: float


class Block(NamedTuple):
    """Documents of one task: document ``doc[i]`` has the term ``terms[term[i]]`` ``n[i]``
    times. ``doc_topics`` and ``term_topics`` have a row for each topic."""

    terms: np.ndarray
    term: np.ndarray
    doc: np.ndarray
    n: np.ndarray
    doc_topics: np.ndarray
    term_topics: np.ndarray

    def dealt(self, shares: Iterable[np.ndarray], docs: int) -> Block:
        """The block with its tokens counted for the topics by ``shares``, one array a topic."""
        sums = [(np.bincount(self.doc, x, docs), np.bincount(self.term, x, len(self.terms))) for x in shares]
        return self._replace(doc_topics=np.array([x for x, _ in sums]), term_topics=np.array([x for _, x in sums], np.float32))


def _blocks(number: int, rows: Iterable, k: int, seed: int, shards: int) -> Iterator[tuple[int, Block]]:
    """The documents of a partition, their tokens dealt to the topics at random; terms in the order of their shards."""
    found = [(row[0].indices, row[0].values.astype(np.float32)) for row in rows]
    used = np.concatenate([x for x, _ in found] or [np.zeros(0, np.int32)])
    n = np.concatenate([x for _, x in found] or [np.zeros(0, np.float32)])
    doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x, _ in found])
    terms, term = np.unique(used, return_inverse=True)
    order = np.argsort(terms % shards, kind="stable")
    place = np.empty(len(terms), np.int32)
    place[order] = np.arange(len(terms), dtype=np.int32)
    shares = np.random.default_rng([seed, number]).random((k, len(n)), np.float32)
    shares *= n / shares.sum(axis=0)
    empty = np.zeros((k, 0))
    yield number, Block(terms[order], place[term], doc, n, empty, empty).dealt(shares, len(found))


def _sent(item: tuple[int, Block], shards: int) -> Iterator[tuple[int, tuple]]:
    """A block's counts for each shard: ``(shard, (block, first place in it, places in the shard, counts))``."""
    number, block = item
    bounds = np.searchsorted(block.terms % shards, np.arange(shards + 1)).tolist()
    for shard, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if low < high:
            yield shard, (number, low, block.terms[low:high] // shards, block.term_topics[:, low:high])


def _added(items: Iterable[tuple[int, tuple]], k: int, width: int) -> tuple[np.ndarray, list[tuple]]:
    total, asked = np.zeros((k, width)), []
    for _, (number, low, places, counts) in items:
        total[:, places] += counts
        asked.append((number, low, places))
    return total, asked


def _answers(items: Iterable[tuple[int, tuple]], k: int, width: int) -> Iterator[tuple[int, tuple]]:
    """For each block that sent counts, the sums over all blocks."""
    total, asked = _added(items, k, width)
    for number, low, places in asked:
        yield number, (low, total[:, places].astype(np.float32))


def _totals(shard: int, items: Iterable[tuple[int, tuple]], k: int, size: int, shards: int) -> Iterator[tuple[int, list[float]]]:
    """``(term_index, topics)`` of every term of a shard."""
    total, _ = _added(items, k, -(-size // shards))
    for place, term in enumerate(range(shard, size, shards)):
        yield term, total[:, place].tolist()


def _weighted(items: Iterable[tuple[int, tuple]], topics: np.ndarray, size: int) -> Iterator[tuple[int, Block, np.ndarray, np.ndarray]]:
    """A block with the weight of each topic for its terms and for its documents."""
    blocks, answers = [], []
    for number, item in items:
        (blocks if isinstance(item, Block) else answers).append((number, item))
    for number, block in blocks:
        by_term = np.zeros((len(topics), len(block.terms)))
        for _, (low, counts) in answers:
            by_term[:, low : low + counts.shape[1]] = counts
        by_term = (by_term + TERM_SMOOTHING) / (topics + size * TERM_SMOOTHING)[:, None]
        yield number, block, by_term, block.doc_topics + DOC_SMOOTHING / len(topics)


def _step(items: Iterable[tuple[int, tuple]], topics: np.ndarray, size: int) -> Iterator[tuple[int, Block]]:
    """Deal every entry's tokens anew, by how its term and its document favour the topics."""
    for number, block, by_term, by_doc in _weighted(items, topics, size):
        scale = np.zeros(len(block.n))
        for x, y in zip(by_term, by_doc, strict=True):
            scale += x[block.term] * y[block.doc]
        scale = block.n / scale
        shares = (x[block.term] * y[block.doc] * scale for x, y in zip(by_term, by_doc, strict=True))
        yield number, block.dealt(shares, by_doc.shape[1])


def _likelihood(items: Iterable[tuple[int, tuple]], topics: np.ndarray, size: int) -> Iterator[float]:
    for _, block, by_term, by_doc in _weighted(items, topics, size):
        by_doc = by_doc / by_doc.sum(axis=0)
        chance = np.zeros(len(block.n))
        for x, y in zip(by_term, by_doc, strict=True):
            chance += x[block.term] * y[block.doc]
        yield float(block.n @ np.log(chance))


def fit_em(vectors: DataFrame, k: int, max_iter: int, seed: int, features: str) -> EmTopics:
    """Topics of sparse count vectors."""
    spark = vectors.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    docs, first = vectors.select(features), vectors.select(features).first()
    size = first[0].size if first else 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-docs.count() // BLOCK_DOCS))
    docs = docs if docs.rdd.getNumPartitions() >= tasks else docs.repartition(tasks)
    n = docs.rdd.getNumPartitions()
    shards = max(spark.sparkContext.defaultParallelism, -(-size // BLOCK_TERMS))
    width = -(-size // shards)

    def sums(blocks: RDD) -> RDD:
        return blocks.flatMap(partial(_sent, shards=shards)).partitionBy(shards)

    def answered(blocks: RDD) -> RDD:
        answers = sums(blocks).mapPartitions(partial(_answers, k=k, width=width)).partitionBy(n)
        return blocks.union(answers).partitionBy(n)

    def topic_sizes(blocks: RDD) -> np.ndarray:
        return blocks.map(lambda item: item[1].doc_topics.sum(axis=1)).fold(np.zeros(k), np.add)

    blocks = docs.rdd.mapPartitionsWithIndex(partial(_blocks, k=k, seed=seed, shards=shards)).partitionBy(n)
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    topics = topic_sizes(blocks)
    for i in range(1, max_iter + 1):
        before, step = blocks, partial(_step, topics=topics, size=size)
        blocks = answered(before).mapPartitions(step, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        if i % CHECKPOINT_INTERVAL == 0:
            blocks.checkpoint()
        topics = topic_sizes(blocks)
        before.unpersist()
    likelihood = answered(blocks).mapPartitions(partial(_likelihood, topics=topics, size=size)).sum()
    rows = sums(blocks).mapPartitionsWithIndex(partial(_totals, k=k, size=size, shards=shards))
    counts = checkpointed(spark.createDataFrame(rows, "term_index int, topics array<double>", verifySchema=False))
    blocks.unpersist()
    return EmTopics(counts, likelihood)
