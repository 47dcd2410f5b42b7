"""Operators that build trees: manifests, shared prefixes and nearest neighbours."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusloom.llm import merkle, prefix_trie, vector_tree


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of its way up."""
    ways = [[] for _ in leaves]
    nodes = [(x, [i]) for i, x in enumerate(leaves)]
    while len(nodes) > 1:
        level = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    ways[leaf].append(("".join(x for x, _ in run[:i]), "".join(x for x, _ in run[i + 1 :])))
            level.append((_sha("".join(x for x, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = level
    return nodes[0][0], ways


def test_manifest_proves_every_record_and_exposes_altered_ones(spark):
    sizes = {None: 3, "": 1, "a": 17, "b": 5000, "é": 256}
    rows = [(i, group, _sha(f"{group}{i}")) for group, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame([(*r, _sha("x") if r[0] % 7 == 0 else r[2], "old") for r in rows], "id long, of string, leaf string, claim string, root string")
    found = {(r.of, r.id): r for r in merkle.verify(df, "of", "id", "leaf", "claim").collect()}
    assert len(found) == len(rows)
    trees = {group: _tree([_sha(f"{group}{i}") for i in range(n)]) for group, n in sizes.items()}
    root, ways = _tree([subroot for subroot, _ in trees.values()])
    for (group, (subroot, below)), above in zip(trees.items(), ways, strict=True):
        for i, way in enumerate(below):
            row = found[group, i]
            assert (row.subroot, row.root) == (subroot, root)
            assert row.proof_sha256 == _sha("".join(a + b for a, b in way + above))
            assert row.verified == (i % 7 != 0) == (row.folded_root == root)
    assert merkle.verify(df.limit(0), "of", "id", "leaf", "claim").count() == 0


def test_log_holds_nodes_where_their_positions_say(spark):
    rows = [(i, _sha(str(i))) for i in range(4370)]
    forest = merkle.plant(spark.createDataFrame(rows, "id long, leaf string"), F.lit("t"), F.col("id"), F.col("leaf"))
    log = sorted(forest.log().collect(), key=lambda r: r.position)
    assert [r.position for r in log] == list(range(len(log)))
    assert log[-1].is_root and log[-1].digest == _tree([leaf for _, leaf in rows])[0]


def test_record_digest_tells_null_empty_and_moved_text_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "é")], "a string, b string")
    found = [r[0] for r in df.select(merkle.record_digest("a", "b")).collect()]
    assert found == [_sha(x) for x in ("2:ab1:c", "1:a2:bc", "-3:abc", "0:3:abc", "1:-2:é")]


def _prefixes(conversations: dict[int, tuple]) -> set[tuple]:
    members, ends = {(): []}, {}
    for i, turns in sorted(conversations.items()):
        ends.setdefault(turns, []).append(i)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(i)
    out = set()
    for prefix, ids in members.items():
        below = [x for x in members if x[: len(prefix)] == prefix]
        children = [x for x in below if len(x) == len(prefix) + 1]
        leaves = [x for x in below if not any(len(y) > len(x) and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x)
        parent = members[prefix[:-1]][0] if prefix else None
        digest = _sha(",".join(map(str, ends.get(prefix, []))))
        out.add((ids[0], len(prefix), parent, len(ids), len(children), len(leaves), saved, digest))
    return out


@pytest.mark.parametrize("task_turns", [3, 20_000])
def test_prefix_nodes_equal_a_direct_count(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 4)
    rng = random.Random(5)
    # Made-up chat turns: few different ones, so that many conversations start alike.
    made = {i: tuple((rng.choice("ua"), rng.choice(["", "é", "long"])) for _ in range(rng.randrange(1, 7))) for i in range(1, 60)}
    made |= {i: made[1] for i in range(60, 75)} | {75: (("u", "x"),) * 40}
    rows = [(i, t, role, text or None, 0) for i, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x", 0)], "conv_id long, turn long, role string, text string, depth int")
    empty = spark.createDataFrame([(-4, [])], "conv_id long, turns array<struct<digest: string, chars: int>>")
    nodes = prefix_trie.prefix_nodes(prefix_trie.sequences(turns).union(empty))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(r) for r in nodes.select(columns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _prefixes(made | {-4: ()})


def test_no_conversations_have_no_prefixes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_nodes(prefix_trie.sequences(turns)).count() == 0


def test_tree_search_finds_most_neighbours_with_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF_VECTORS", 100)
    monkeypatch.setattr(vector_tree, "PAGE_VECTORS", 300)
    monkeypatch.setattr(vector_tree, "PAGE_SEARCHES", 20)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(40, 8))[rng.integers(40, size=4000)] + 0.3 * rng.normal(size=(4000, 8))).tolist()
    vectors[100:1400] = [vectors[100]] * 1300  # a third are copies of one vector
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [math.nan] * 8), (5300, [None] * 8), (5400, [1.0]), (None, [1.0] * 8), (5500, [])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>").withColumn("leaf", F.lit("x"))
    found: dict[int, list] = {}
    for r in vector_tree.nearest_neighbours(df, df.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    points, hits = np.array(vectors), 0
    assert sorted(found) == list(range(0, 4000, 20))
    for query, rows in found.items():
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        truth = [(away[i], i) for i in np.lexsort((np.arange(4000), away)).tolist() if i != query][:10]
        assert rows == sorted(rows) and all(score == pytest.approx(away[i], abs=1e-12) for score, i in rows)
        hits += len({i for _, i in truth} & {i for _, i in rows})
    assert hits >= 0.9 * 10 * len(found)


def test_tree_search_of_few_vectors_returns_all_others(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in (3, 1, 2)], "vec_id long, embedding array<float>")
    found = sorted(vector_tree.nearest_neighbours(df, df).select("query_id", "rank", "vec_id", "score").collect())
    assert found == [(1, 1, 2, 1.0), (1, 2, 3, 2.0), (2, 1, 1, 1.0), (2, 2, 3, 1.0), (3, 1, 2, 1.0), (3, 2, 1, 2.0)]
    assert vector_tree.nearest_neighbours(df.limit(0), df).count() == 0
    assert vector_tree.nearest_neighbours(df, df.limit(0)).count() == 0
