"""A Merkle manifest: one digest that vouches for every record of a dataset.

The records of each group are the leaves of a tree whose nodes hash up to
``RUN`` children; the roots of these trees are the leaves of one more tree.
Nodes are kept in a log in the order in which they are complete, children
before parents. Builders write it side by side, each for an aligned block of
leaves, as a node's position follows from the sizes of the subtrees before it.
The same positions address the siblings that prove a record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from corpusloom.llm.common import numbered, stored

#: Children of a node, and levels that one builder completes above its block.
RUN = 16
LEVELS = 3
BLOCK = RUN**LEVELS

LOG = "leaves long, level int, place long, position long, digest string, is_root boolean"


class Forest(NamedTuple):
    """Trees: their leaves ``(tree, place, total, digest, record)``, and a log for every ``LEVELS`` levels."""

    leaves: DataFrame
    logs: list[DataFrame]

    def log(self) -> DataFrame:
        """All nodes; those of one tree ascending by ``position`` are its log."""
        return reduce(DataFrame.union, self.logs)

    def roots(self) -> DataFrame:
        """``(tree, leaves, digest)`` of every tree's root."""
        return self.log().filter("is_root").select("tree", "leaves", "digest")

    def unfinished(self, logs: int) -> DataFrame:
        """The topmost nodes of the first ``logs`` logs that are no roots, as leaves of the next builders."""
        tops = self.logs[logs - 1].filter(f"level = {logs * LEVELS} and not is_root")
        return tops.select("tree", "place", F.col("leaves").alias("total"), "digest")


def record_digest(*columns: str) -> Column:
    """The digest of a record: SHA-256 of its values, each after its length in bytes; ``-`` stands for null."""
    values = [F.col(c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def width(leaves: int, level: int) -> int:
    """How many nodes a tree has at a level."""
    return -(-leaves // RUN**level)


def position(leaves: int, level: int, place: int) -> int:
    """Where the log of a tree holds the node at a level and place.

    Before a node's last leaf stand all earlier leaves and what these complete;
    after it, the nodes that it completes at lower levels.
    """
    earlier = min((place + 1) * RUN**level, leaves) - 1
    out = level
    while earlier:
        out += earlier
        earlier //= RUN
    return out


def _builder(level: int) -> Callable[[pa.Table], pa.Table]:
    """Appends the nodes of one block at ``level``, in order, and all that they complete."""

    def build(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        leaves = nodes["total"][0].as_py()
        runs: list[list[str]] = [[] for _ in range(LEVELS)]
        log = []
        for place, digest in zip(nodes["place"].to_pylist(), nodes["digest"].to_pylist(), strict=True):
            at = level
            while True:
                size = width(leaves, at)
                if at > level or not level:
                    log.append((leaves, at, place, position(leaves, at, place), digest, size == 1))
                if size == 1 or at == level + LEVELS:
                    break
                runs[at - level].append(digest)
                if (place + 1) % RUN and place + 1 < size:
                    break
                digest = _hash("".join(runs[at - level]))
                runs[at - level].clear()
                place, at = place // RUN, at + 1
        key = [nodes[c].take(pa.array([0] * len(log))) for c in ("tree", "block")]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*log, strict=True), kinds, strict=True)]
        names = ["tree", "block", "leaves", "level", "place", "position", "digest", "is_root"]
        return pa.table([*key, *columns], names)

    return build


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def plant(records: DataFrame, tree: Column, order: Column, digest: Column) -> Forest:
    """A tree for every value of ``tree``, its leaves ascending by ``order``, ties by digest; nulls first.

    Every builder gets one block of at most ``BLOCK`` nodes, so no task holds a
    whole tree. The tops of the blocks are the next builders' leaves.
    """
    rows = records.select(tree.alias("tree"), order.alias("order"), digest.alias("digest"), F.struct("*").alias("record"))
    leaves = stored(numbered(rows, "tree", "order", "digest").drop("order"))
    largest = leaves.agg(F.max("total")).first()[0] or 0
    forest = Forest(leaves, [])
    schema = f"tree {leaves.schema['tree'].dataType.simpleString()}, block long, {LOG}"
    while not forest.logs or largest > RUN ** (len(forest.logs) * LEVELS):
        nodes = forest.unfinished(len(forest.logs)) if forest.logs else leaves.drop("record")
        build = _builder(len(forest.logs) * LEVELS)
        forest.logs.append(stored(_blocks(nodes).groupBy("tree", "block").applyInArrow(build, schema)))
    return forest


def siblings(leaves: int, level: int, places: list[int], log: dict[int, str], above: list[str]) -> Iterator[list[str]]:
    """For nodes of one block: the digests left and right of the path to the root, joined, level by level."""
    runs: dict[tuple[int, int], list[str]] = {}
    for place in places:
        steps = []
        for at in range(level, level + LEVELS):
            size = width(leaves, at)
            if size == 1:
                break
            up, i = divmod(place, RUN)
            if (at, up) not in runs:
                runs[at, up] = [log[position(leaves, at, x)] for x in range(up * RUN, min((up + 1) * RUN, size))]
            steps += ["".join(runs[at, up][:i]), "".join(runs[at, up][i + 1 :])]
            place = up
        yield steps + above


def fold(digest: str, steps: list[str]) -> str:
    """The root that a leaf leads to with the given siblings."""
    for left, right in zip(steps[::2], steps[1::2], strict=True):
        digest = _hash(left + digest + right)
    return digest


def _prover(level: int, claim: str | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds the siblings up to the last root to the nodes of one block, or what follows from them for ``claim``."""

    def prove(nodes: pa.Table, log: pa.Table) -> pa.Table:
        leaves, places = nodes["total"][0].as_py(), nodes["place"].to_pylist()
        at = dict(zip(log["position"].to_pylist(), log["digest"].to_pylist(), strict=True))
        at |= {position(leaves, level, x): digest for x, digest in zip(places, nodes["digest"].to_pylist(), strict=True)}
        above, root = next(x for x in zip(log["steps"].to_pylist(), log["tree_root"].to_pylist(), strict=True) if x[0] is not None)
        nodes = nodes.append_column("tree_root", pa.array([root] * len(places)))
        found = siblings(leaves, level, places, at, above)
        if claim is None:
            return nodes.append_column("steps", pa.array(found, pa.list_(pa.string())))
        claims = [x[claim] for x in nodes["record"].to_pylist()]
        results = [(_hash("".join(steps)), fold(x, steps)) for x, steps in zip(claims, found, strict=True)]
        proofs, folded = zip(*results, strict=True)
        return nodes.append_column("proof_sha256", pa.array(proofs)).append_column("folded_root", pa.array(folded))

    return prove


def prove(forest: Forest, above: DataFrame, claim: str | None = None) -> DataFrame:
    """Add ``tree_root`` and ``steps``, the siblings on the way up as ``siblings`` gives them, to the leaves of ``forest``.

    ``above (tree, leaves, steps, tree_root)`` continues the way from the root of each tree.
    With ``claim``, a digest in the records, the steps are used at once instead of kept: ``proof_sha256``
    is their digest, and ``folded_root`` the root that the claimed leaf leads to.
    """
    out = None
    for i in reversed(range(len(forest.logs))):
        level = i * LEVELS
        nodes = forest.leaves if i == 0 else forest.unfinished(i)
        ends = above.filter((F.col("leaves") <= RUN ** (level + LEVELS)) & ((F.col("leaves") > RUN**level) | F.lit(i == 0)))
        heads = ends.select("tree", F.lit(0).cast("long").alias("block"), "steps", "tree_root")
        if out is not None:
            heads = heads.union(out.select("tree", F.col("place").alias("block"), "steps", "tree_root"))
        log = forest.logs[i].filter(f"level > {level}").select("tree", "block", "position", "digest")
        log = log.unionByName(heads, allowMissingColumns=True)
        blocks = _blocks(nodes)
        schema = StructType([*blocks.schema]).add("tree_root", StringType())
        if claim is None or i:
            schema = schema.add("steps", ArrayType(StringType()))
        else:
            schema = schema.add("proof_sha256", StringType()).add("folded_root", StringType())
        pairs = blocks.groupBy("tree", "block").cogroup(log.groupBy("tree", "block"))
        out = pairs.applyInArrow(_prover(level, None if i else claim), schema)
    return out


def verify(records: DataFrame, group: str, key: str, leaf: str, claim: str) -> DataFrame:
    """Check the claimed digest of every record against the manifest of the digests in ``leaf``.

    Adds ``subroot``, the root of the record's ``group``, ``root``, that of all groups in their
    order, ``proof_sha256``, ``folded_root`` and ``verified``; existing columns of these names are replaced.
    Records are ordered by ``key``, ties by digest, nulls first; a null group is a group. No records, no rows.
    """
    groups = plant(records, F.col(group), F.col(key), F.col(leaf))
    top = plant(groups.roots(), F.lit(0), F.col("tree"), F.col("digest"))
    way = top.roots().select("tree", "leaves", F.array().cast("array<string>").alias("steps"), F.col("digest").alias("tree_root"))
    ways = prove(top, way).select("record.tree", "record.leaves", "steps", F.col("record.digest").alias("tree_root"))
    found = prove(groups, stored(ways), claim)
    root = top.roots().first()
    added = {
        "subroot": F.col("tree_root"),
        "root": F.lit(root and root["digest"]),
        "proof_sha256": F.col("proof_sha256"),
        "folded_root": F.col("folded_root"),
        "verified": F.col("folded_root") == F.lit(root and root["digest"]),
    }
    kept = [F.col("record")[c].alias(c) for c in records.columns if c.lower() not in added]
    return found.select(*kept, *(c.alias(name) for name, c in added.items()))
