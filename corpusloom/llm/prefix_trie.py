"""How conversations share their first turns: the trie of all their prefixes.

Conversations are peeled from the deepest turn upwards. At each depth those
that end there meet the survivors from below, cut to the same length; equal
ones merge into one node, which lives on without its last turn. What is known
of a node's subtree is summed up on the way, so nodes are found and described
in one pass. Deep levels are peeled within tasks, each for the conversations
under one prefix; the levels above, where many meet, across the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from corpusloom.llm.common import batches_of, rows_of, stored

#: Characters of a turn's digest in a path.
WIDTH = 32

#: Turns under one prefix that a task may peel.
TASK_TURNS = 20_000

#: Conversations whose ids are joined to one piece of text before it is hashed.
PIECE_IDS = 10_000

NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = pa.schema(
    {
        "path": pa.string(),
        "chars": pa.list_(pa.int32()),
        "depth": pa.int32(),
        "conv_id": pa.int64(),
        "parent_conv_id": pa.int64(),
        "n_convs": pa.int64(),
        "n_children": pa.int64(),
        "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(),
        "ends_sha256": pa.string(),
    }
)


def sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns array<struct<digest, chars>>)`` from rows ``(conv_id, turn, role, text)``.

    Turns ascend by ``turn``, nulls first, ties by digest. A null role or text
    equals an empty one. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, WIDTH)
    turn = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))
    ordered = F.transform(F.sort_array(F.collect_list("turn")), lambda x: F.struct(x["digest"].alias("digest"), x["chars"].alias("chars")))
    return turns.filter("conv_id is not null").select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(ordered.alias("turns"))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of each key, joined in pieces of bounded length."""

    def pieces() -> Iterator[tuple]:
        for key, rows in groupby(rows_of(batches), itemgetter(0)):
            for part in batched((conv_id for _, conv_id in rows), PIECE_IDS):
                yield key, part[0], len(part), ",".join(map(str, part))

    yield from batches_of(pieces(), pa.schema({"key": pa.string(), "conv_id": pa.int64(), "n_convs": pa.int64(), "ids": pa.string()}), 500)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all ids of each key, from its pieces in order."""

    def keys() -> Iterator[tuple]:
        for key, rows in groupby(rows_of(batches), itemgetter(0)):
            _, first, total, ids = next(rows)
            digest = hashlib.sha256(ids.encode())
            for _, _, n, ids in rows:
                digest.update(f",{ids}".encode())
                total += n
            yield key, first, total, digest.hexdigest()

    yield from batches_of(keys(), pa.schema({"key": pa.string(), "conv_id": pa.int64(), "n_convs": pa.int64(), "ends_sha256": pa.string()}))


def _endings(paths: DataFrame) -> DataFrame:
    """One row for each different conversation: how many are equal to it, the smallest id, and the digest of all ids."""
    ids = paths.select("key", "conv_id").orderBy("key", "conv_id")
    pieces = ids.mapInArrow(_pieces, "key string, conv_id long, n_convs long, ids string")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "conv_id")
    ends = pieces.mapInArrow(_hashed, "key string, conv_id long, n_convs long, ends_sha256 string")
    texts = paths.groupBy("key").agg(F.first("path").alias("path"), F.first("chars").alias("chars"))
    return texts.join(ends, "key").drop("key").withColumn("depth", F.size("chars"))


@dataclass
class Node:
    """Conversations with a common prefix, and the sums over its subtree."""

    chars: list[int]
    conv_id: int
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends_sha256: str = NO_ENDS

    def add(self, child: Node) -> None:
        self.conv_id = min(self.conv_id, child.conv_id)
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens

    def row(self, depth: int, parent: Node | None, path: str | None) -> tuple:
        counts = (self.n_convs, self.n_children, self.n_leaves, self.saved_tokens, self.ends_sha256)
        return (path, self.chars if path is not None else None, depth, self.conv_id, parent and parent.conv_id, *counts)


def peel(ended: dict[int, dict[str, Node]], top: int) -> Iterator[tuple]:
    """The nodes at and below depth ``top`` of the conversations that end at each depth.

    Nodes at ``top`` keep their path, as they live on, and have no parent yet.
    """
    alive: dict[str, Node] = {}
    for depth in range(max(ended), top - 1, -1):
        level = ended.get(depth, {})
        for path, child in alive.items():
            parent = level.setdefault(path[:-WIDTH], Node(child.chars, child.conv_id))
            parent.add(child)
        for node in level.values():
            node.n_leaves = node.n_leaves or 1
            node.saved_tokens += (node.n_convs - 1) * node.chars[depth - 1]
        for path, child in alive.items():
            yield child.row(depth + 1, level[path[:-WIDTH]], None)
        alive = level
    for path, node in alive.items():
        yield node.row(top, None, path)


def _peeler(top: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, rows in groupby(rows_of(batches), itemgetter(0)):
            ended: dict[int, dict[str, Node]] = {}
            for _, path, chars, conv_id, n_convs, ends in rows:
                ended.setdefault(len(chars), {})[path] = Node(chars, conv_id, n_convs, ends_sha256=ends)
            yield from peel(ended, top)

    return lambda batches: batches_of(nodes(batches), NODES)


def _task_depth(ended: DataFrame) -> int:
    """The least power of two of turns that leaves at most ``TASK_TURNS`` turns under any prefix of that length."""
    top = 1
    while True:
        below = ended.filter(F.col("depth") > top).groupBy(F.substring("path", 1, top * WIDTH)).agg(F.sum(F.col("depth") - top).alias("n"))
        if (below.agg(F.max("n")).first()[0] or 0) <= TASK_TURNS:
            return top
        top *= 2


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each different prefix of the ``(conv_id, turns)`` that ``sequences`` makes.

    ``conv_id`` is the smallest conversation with the prefix, ``parent_conv_id``
    that of the prefix without its last turn. ``n_convs`` counts conversations,
    ``n_children`` prefixes with one turn more, ``n_leaves`` those in the subtree
    that nothing continues. ``saved_tokens`` sums, over the subtree, the characters
    of each last turn times the conversations that could reuse it. ``ends_sha256``
    is the digest of the ids that end here, ascending and joined by commas.

    The empty prefix is the root; conversations may have no turns. Repeated ids
    count as often as they occur. No conversations, no nodes. Each level down to
    the depth where ``TASK_TURNS`` suffices takes one round on the cluster.
    """
    path = F.array_join(F.col("turns.digest"), "")
    paths = conversations.select("conv_id", F.sha2(path, 256).alias("key"), path.alias("path"), F.col("turns.chars").alias("chars"))
    ended = stored(_endings(stored(paths)))
    top = _task_depth(ended)
    anchor = F.substring("path", 1, top * WIDTH).alias("anchor")
    deep = ended.filter(F.col("depth") >= top).select(anchor, "path", "chars", "conv_id", "n_convs", "ends_sha256")
    deep = stored(deep.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_peeler(top), from_arrow_schema(NODES)))
    done, alive = deep.filter("path is null"), deep.filter("path is not null")
    for depth in reversed(range(top)):
        up = F.substring("path", 1, depth * WIDTH).alias("path")
        zero = F.lit(0).cast("long")
        ends = ended.filter(F.col("depth") == depth).select(
            "path", "chars", "conv_id", "n_convs", zero.alias("child"), zero.alias("n_leaves"), zero.alias("saved_tokens"), "ends_sha256"
        )
        cut = alive.select(up, "chars", "conv_id", "n_convs", F.lit(1), "n_leaves", "saved_tokens", F.lit(None))
        saved = F.sum("saved_tokens")
        if depth:
            saved += (F.sum("n_convs") - 1) * F.first("chars")[depth - 1]
        level = ends.union(cut).groupBy("path").agg(
            F.first("chars").alias("chars"),
            F.lit(depth).alias("depth"),
            F.min("conv_id").alias("conv_id"),
            F.lit(None).cast("long").alias("parent_conv_id"),
            F.sum("n_convs").alias("n_convs"),
            F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
            saved.alias("saved_tokens"),
            F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
        )
        level = stored(level)
        parents = level.select(F.col("path").alias("up"), F.col("conv_id").alias("parent"))
        found = alive.withColumn("cut", up).join(parents, F.col("cut") == F.col("up"))
        done = done.union(found.withColumn("parent_conv_id", F.col("parent")).select(done.columns))
        alive = level
    return done.union(alive).drop("path", "chars").withColumn("depth", F.col("depth").cast("long"))
