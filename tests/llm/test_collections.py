"""Operators that compare texts, vectors, lines and URLs with each other."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusloom.llm import components, decontamination, line_dedup, preferences, simhash, url_filter, vector_neighbours
from corpusloom.llm.components import LocalComponents


def _components(nodes, pairs) -> dict:
    nodes = sorted(nodes)
    at = {x: i for i, x in enumerate(nodes)}
    local = LocalComponents(len(nodes))
    if pairs:
        a, b = zip(*pairs, strict=True)
        local.link(np.array([at[x] for x in a]), np.array([at[x] for x in b]))
    return {x: nodes[local.root[at[x]]] for x in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(999, i) for i in range(200, 230)]
    loose = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    pairs = [*chain, *star, *loose, (5, 5)]
    rng.shuffle(pairs)
    found = components.connected_components(spark.createDataFrame([*pairs, (None, 1)], "a long, b long"))
    truth = _components({x for p in pairs if p[0] != p[1] for x in p}, [p for p in pairs if p[0] != p[1]])
    assert dict(found.collect()) == truth
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_lines_stay_in_the_smallest_document_only(spark):
    rows = [
        (3, "Shared line here\nown text of three\nshort\n"),
        (1, " shared LINE here\t\nshared line here\nshort"),
        (7, "shared line here"),
        (7, "shared line here"),
        (None, "shared line here"),
        (8, None),
        (9, ""),
        (10, "ÄÄÄÄÄ ÄÄÄ"),
        (11, "ÄÄÄÄÄ ÄÄÄ"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("holder", F.lit(1)).withColumn("n_lines", F.lit("x"))
    out = sorted(line_dedup.drop_repeated_lines(df).select("doc_id", "text", "n_lines", "n_dropped").collect(), key=str)
    assert sorted(out, key=lambda r: (r.doc_id is None, r.doc_id or 0)) == [
        (1, " shared LINE here\t\nshared line here\nshort", 3, 0),
        (3, "own text of three\nshort\n", 4, 1),
        (7, "", 1, 1),
        (7, "", 1, 1),
        (8, "", 1, 0),
        (9, "", 1, 0),
        (10, "ÄÄÄÄÄ ÄÄÄ", 1, 0),
        (11, "ÄÄÄÄÄ ÄÄÄ", 1, 0),
        (None, "shared line here", 1, 0),
    ]
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_runs_are_compacted_and_keep_first_holders(spark):
    index = line_dedup.LineIndex(runs_per_level=2)
    for batch in range(5):
        keys = [(bytes([k]), batch * 10 + k) for k in range(batch + 2)]
        index.add(spark.createDataFrame(keys, "line_key binary, holder long"))
    assert [len(x) for x in index.levels] == [1, 0, 1]
    assert {bytes(k)[0]: v for k, v in index.entries().collect()} == {0: 0, 1: 1, 2: 12, 3: 23, 4: 34, 5: 45}


@pytest.mark.parametrize("max_bits", [1, 4])
def test_trie_join_finds_the_groups_of_all_close_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for code in list(codes):  # neighbours at up to two bits more than the limit
        for _ in range(3):
            codes.add(code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 2))))
    codes = sorted(codes)
    near = [(i, j) for i, x in enumerate(codes) for j in range(i) if (x ^ codes[j]).bit_count() <= max_bits]
    links = []
    parts = simhash._parts(max_bits)
    for t, (shift, _) in enumerate(parts):
        turned = {(x << shift | x >> 64 - shift) % (1 << 64): i for i, x in enumerate(codes)}
        order = np.array(sorted(turned), np.uint64)
        for i, j in simhash.close_pairs(order, [w for _, w in parts[t:] + parts[:t]]):
            links += [(turned[int(order[a])], turned[int(order[b])]) for a, b in zip(i, j, strict=True)]
    assert {tuple(sorted(p)) for p in links} == {tuple(sorted(p)) for p in near}


def test_near_duplicates_equal_a_comparison_of_all_documents(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [rng.choices(words, k=rng.randint(1, 400)) for _ in range(40)]
    for t in texts[:25]:
        copy = list(t)
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(100, texts[0] and " ".join(texts[0])), (101, None), (102, " \n"), (None, "w1 w2")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("code", F.lit("x"))
    found = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert len(found) == len(rows)
    ids = sorted(x for x in found if x is not None)
    code = {i: found[i].fingerprint for i in ids}
    pairs = [(i, j) for i in ids for j in ids if i < j and ((code[i] ^ code[j]) % (1 << 64)).bit_count() <= 4]
    assert {i: found[i].component_id for i in ids} == _components(ids, pairs)
    assert code[101] == code[102] == 0
    kept = {r.doc_id for r in simhash.drop_near_duplicates(df).collect()}
    assert kept == {i for i in ids if found[i].component_id == i} | {None}


def test_benchmark_items_are_found_with_words_replaced(spark):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(2000)]
    items = {i: rng.choices(words, k=n) for i, n in enumerate([5, 12, 30, 60])} | {9: ["of", "the"]}
    docs = {i: [rng.choice(words) for _ in range(200)] for i in range(8)}
    for i in range(4):
        docs[i][50:50] = [*items[i]]
    for at in (53, 60, 71):
        docs[2][at] = "replaced"
    docs[4][:0] = items[3][:8]  # too little of the item
    rows = [(i, " ".join(t).upper() if i == 1 else ", ".join(t)) for i, t in docs.items()] + [(20, None), (21, ""), (None, " ".join(items[2]))]
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in items.items()), (3, " ".join(words[:30])), (None, "x"), (30, None)], "item_id long, text string")
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("seed", F.lit(1))
    found = decontamination.find_leaks(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert decontamination.drop_contaminated(df, benchmark).count() == len(rows) - 4
    assert decontamination.find_leaks(df, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(df.limit(0), benchmark).count() == 0


def test_items_are_found_whichever_allowed_words_differ(spark):
    for length in range(5, 21):
        masks = decontamination.masks_for(length)
        for changed in combinations(range(length), length // 5):
            places = ((mask, i) for mask in masks for i in range(length - len(mask) + 1))
            assert any(all(x == "0" or i + j not in changed for j, x in enumerate(mask)) for mask, i in places), (length, changed)
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(3, 12)]
    docs = []
    for n, text in items:
        for changed in combinations(range(n), n // 5):
            words = ["other" if i in changed else word for i, word in enumerate(text.split())]
            docs.append((len(docs), n, " ".join(["before", *words, "after"])))
    df = spark.createDataFrame(docs, "doc_id long, held long, text string")
    found = decontamination.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, n, _ in docs if n >= 5}


def test_benchmark_items_in_scripts_without_spaces_are_found(spark):
    items = [(1, "水在什么温度下会沸腾？请选择答案。"), (2, "น้ำเดือดที่อุณหภูมิเท่าใด"), (3, "Où l’eau bout-elle — à cent degrés ?")]
    docs = [(1, "前面的文字," + items[0][1].replace("？", " ") + "后面"), (2, "ก่อน" + items[1][1] + "หลัง"), (3, "«Où l'eau bout-elle: à cent degrés»"), (4, "今天天气很好，我们去公园散步。")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (3, 3)}


def test_vector_links_against_all_cosines(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(400, 16))
    near = base[:40].repeat(12, axis=0) + rng.normal(size=(480, 16)) * 0.12
    vectors = np.concatenate([base, near, base[:5], base[:3] * 7])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [None] * 16), (2005, [1.0, 2.0]), (None, rows[0][1])]
    out = vector_neighbours.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    assert len(out) == len(rows) + len(odd)
    found = {r.vec_id: r for r in out}
    unit = vector_neighbours._unit(vectors)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= close.sum(axis=1)).all() and got.sum() >= 0.97 * close.sum()
    truth = _components(range(len(rows)), list(zip(*np.nonzero(close), strict=True)))
    assert np.mean([found[i].component_id == truth[i] for i in truth]) > 0.97
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(2000, 2006), None])


def test_graph_searches_find_rare_links():
    rng = np.random.default_rng(10)
    base = rng.normal(size=(4000, 24))
    nodes = vector_neighbours._unit(base)
    asked = vector_neighbours._unit(np.concatenate([base[:100] + rng.normal(size=(100, 24)) * 0.2, rng.normal(size=(900, 24))]))
    graph = vector_neighbours.SmallWorldGraph(nodes)
    beam = graph.audited_beam(0.9)
    assert vector_neighbours.NARROWEST <= beam <= vector_neighbours.WIDEST
    ids, close = graph.search(asked.astype(np.float32), beam)
    found = {(i, node) for i, row in enumerate(ids) for node in row[close[i] >= 0.9]}
    true = set(zip(*np.nonzero(asked @ nodes.T >= 0.9), strict=True))
    assert len(true) >= 90 and found <= true and len(found) >= 0.97 * len(true)


def test_pairs_that_the_graph_cannot_reach_are_still_linked():
    rng = np.random.default_rng(9)
    large = rng.normal(size=16) + rng.normal(size=(200, 16)) * 0.05
    pairs = rng.normal(size=(1000, 16))
    nodes = vector_neighbours._unit(np.concatenate([large, pairs]))
    asked = vector_neighbours._unit(np.concatenate([large, pairs]) + rng.normal(size=(1200, 16)) * 0.01)
    levels = [x.copy() for x in vector_neighbours.SmallWorldGraph(nodes).links]
    levels[-1][levels[-1] >= 200] = -1  # nothing leads to most of the pairs
    shard = pa.table({"id": np.arange(1200), "members": np.ones(1200, np.int64), "vector": list(nodes), "node": np.arange(1200)})
    links = [[x[i].tolist() for x in levels if i < len(x)] for i in range(1200)]
    queries = pa.table({"id": np.arange(1200) + 5000, "vector": list(asked)})
    found = vector_neighbours._search(0.9)(queries, shard.append_column("links", pa.array(links))).to_pydict()
    n_links = dict(zip(found["id"], found["n_links"], strict=True))
    true = (asked @ nodes.T >= 0.9).sum(axis=1)
    assert [n_links.get(5000 + i, 0) for i in range(200, 1200)] == true[200:].tolist()


def test_longest_rule_wins_and_templates_decide_the_rest(spark):
    rows = [f"http://a{i % 7}.example.com/en/{i}" for i in range(60)] + [f"http://b.net/de/{i}" for i in range(5)]
    rows += [f"http://c{i % 5}.com/shop/{i}" for i in range(60)]
    odd = ["https://WWW.Example.com/en/x?q=/fr/", "http://x.net/fr/1#a", "http://netto/fr/", "http://d.org/en/77", "http://d.org/shop/5", None, "no url", "ftp://com"]
    df = spark.createDataFrame([(x, "own") for x in rows + odd], "url string, share string").withColumn("verdict", F.lit(1))
    found = {r.url: r for r in url_filter.judge_urls(df).collect()}
    assert len(found) == len(set(rows + odd))
    assert tuple(found[odd[0]])[0] == odd[0] and (found[odd[0]].host, found[odd[0]].path) == ("www.example.com", "/en/x")
    assert (found[odd[0]].rule, found[odd[0]].verdict) == ("www.example.com/en/", "allow")
    assert (found[odd[1]].rule, found[odd[1]].verdict) == ("net/fr/", "block")
    assert found[odd[2]].rule is None and found[odd[7]].rule is None
    assert (found[odd[3]].verdict, found[odd[4]].verdict) == ("block", "allow")
    assert all((found[x].host, found[x].path, found[x].rule) == ("", "", None) and found[x].verdict for x in odd[5:7])
    assert url_filter.judge_urls(df.limit(0)).count() == 0


def test_sections_stay_apart_on_hosts_with_many(spark):
    names = [a + b for a in "qwxyz" for b in "abcdefghijkl"]
    rows = [f"http://a.example.com/en/{i}" for i in range(40)] + [f"http://c.com/de/{i}" for i in range(40)]
    rows += [f"http://sections.org/{x}/{page}" for x in [*names, "en", "de"] for page in range(4)]
    rows += [f"http://titles.org/{x}/0" for x in [*names, "en", "de"]]
    found = {r.url: r for r in url_filter.judge_urls(spark.createDataFrame([(x,) for x in rows], "url string")).collect()}
    for host in ("sections", "titles"):
        assert [found[f"http://{host}.org/{x}/0"].verdict for x in ("en", "de")] == ["block", "allow"]
    assert found["http://titles.org/qa/0"].template.startswith("/*/")
    assert found["http://sections.org/qa/0"].template.startswith("/qa/")


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    turns = [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Good day"), (1, "chosen", 2, "user", "Bye"),
        (1, "rejected", 0, "user", "Hi"), (1, "rejected", 1, "assistant", "What?"),
        (2, "chosen", 0, "user", "Same"), (2, "rejected", 0, "user", "Same"),
        (3, "chosen", 0, None, None), (None, "chosen", 0, "user", "lost"),
    ]
    df = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    found = {r.pair_id: r for r in preferences.format_preferences(df.withColumn("prompt", F.lit(1))).collect()}
    assert set(found) == {1, 2, 3}
    assert found[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(x) for x in found[1].chosen] == [("<|assistant|>\nGood day<|end|>\n", True), ("<|user|>\nBye<|end|>\n", False)]
    assert [tuple(x) for x in found[1].rejected] == [("<|assistant|>\nWhat?<|end|>\n", True)]
    assert found[2].n_shared == 1 and found[2].chosen == found[2].rejected == []
    assert found[3].prompt == "" and len(found[3].chosen) == 1 and found[3].rejected == []
