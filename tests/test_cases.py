"""Small hand-written cases for the semantic decisions of the operators.

All inputs here are made up for the tests.
"""

import math
import os
import random
import tempfile
import xml.etree.ElementTree as ET
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpusloom.functions import text as T
from corpusloom.functions.hashing import hashed_counts
from corpusloom.functions.lexicon import Lexicon
from corpusloom.operators import lexical as L
from corpusloom.operators import ontology as O
from corpusloom.operators import recommend as R
from corpusloom.operators import terms as TM
from corpusloom.operators import text as TX
from corpusloom.operators.cluster import cluster_cost, cluster_sizes, kmeans_clusters
from corpusloom.operators.text import lemmatize

LEXICON_SCHEMA = "entry_id long, list string, term string, value string, score double"


def lexicon_df(spark, rows):
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)], LEXICON_SCHEMA)


def one_col(spark, values, name="text"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"id long, {name} string")


def test_java_split_semantics(spark):
    df = one_col(spark, [" a  b  ", "", "  "])
    got = [r[0] for r in df.orderBy("id").select(T.split_on_space("text", keep_empty=True)).collect()]
    assert got == [["", "a", "", "b"], [""], []]
    ws = [r[0] for r in df.orderBy("id").select(T.split_each_ws("text")).collect()]
    assert ws == got
    dropped = [r[0] for r in df.orderBy("id").select(T.split_on_space("text")).collect()]
    assert dropped == [["a", "b"], [], []]


def test_cleaning_alphabets(spark):
    df = one_col(spark, ["x:y 5mg é"])
    ascii_tokens = df.select(T.split_ws_runs(T.clean_text("text"))).first()[0]
    uni_tokens = df.select(T.split_ws_runs(T.clean_text("text", "unicode"))).first()[0]
    assert ascii_tokens == ["xy", "mg"]
    assert uni_tokens == ["xy", "mg", "é"]
    # length changes only by the removed colons
    assert df.select(F.length(T.clean_text("text"))).first()[0] == len("x:y 5mg é") - 1


def _docs(spark):
    rows = [(1, ["a", "a", "a", "b"]), (2, ["a", "c"]), (3, ["c"])]
    return spark.createDataFrame(rows, "doc_id long, tokens array<string>")


def test_keyword_score_modes(spark):
    docs = _docs(spark)
    best = {r["term"]: r["score"] for r in TM.top_terms(docs, "doc_id", "tokens", 10, "max").collect()}
    last = {r["term"]: r["score"] for r in TM.top_terms(docs, "doc_id", "tokens", 10, "last").collect()}
    assert best["a"] == pytest.approx(3 * math.log(4 / 3))
    assert last["a"] == pytest.approx(math.log(4 / 3))
    assert best["b"] == pytest.approx(math.log(2))


def test_corpus_summary(spark):
    row = TM.corpus_summary(_docs(spark), "doc_id").first()
    assert (row.n_docs, row.n_terms, row.n_tokens, row.n_doc_terms) == (3, 3, 7, 5)


def test_dense_index_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5003).alias("v"))
    got = TM.dense_index(df, [F.col("v").desc()], "i")
    want = df.withColumn("i", (F.row_number().over(Window.orderBy(F.col("v").desc())) - 1).cast("int"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_run_lengths_count_every_token(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "b"]), (2, [])], "doc_id long, tokens array<string>")
    got = sorted(tuple(r) for r in TM.term_frequencies(docs, "doc_id").collect())
    assert got == [(1, "a", 1), (1, "b", 3)]


def test_genre_match_is_whole_string(spark):
    genres = spark.createDataFrame([(1, ["Cold Sore"]), (2, ["Cold", "Flu"])], "user_id long, genres array<string>")
    classes = spark.createDataFrame([("Cold",), ("Asthma",)], "category string")
    got = {r["user_id"]: (r["matched"], r["percent"]) for r in R.genre_match_share(genres, classes).collect()}
    assert got == {1: (0, 0.0), 2: (1, 50.0)}


def test_lexicon_join_path_equals_map_path(spark, small):
    terms = spark.read.parquet(os.path.join(small, "lexicon_terms.parquet"))
    notes = spark.read.parquet(os.path.join(small, "case_notes.parquet")).select("note_id", "body")
    by_map = TX.prepare_corpus(notes, Lexicon(terms), "body", "note_id")
    by_join = TX.prepare_corpus(notes, Lexicon(terms, map_limit=0), "body", "note_id")
    assert sorted(by_map.collect()) == sorted(by_join.collect())


def test_long_lexicon_lists_are_looked_up_without_regrouping(spark, small):
    terms = spark.read.parquet(os.path.join(small, "lexicon_terms.parquet"))
    notes = spark.read.parquet(os.path.join(small, "case_notes.parquet")).select("note_id", "body")
    notes = notes.union(spark.createDataFrame([(-1, ""), (-2, None)], "note_id long, body string"))
    in_row, by_task, by_join = (
        TX.prepare_corpus(notes, lexicon, "body", "note_id")
        for lexicon in (Lexicon(terms), Lexicon(terms, map_limit=0), Lexicon(terms, map_limit=0, task_limit=0))
    )
    plan = by_task._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    expected = {r["note_id"]: r["tokens"] for r in in_row.collect()}
    assert {r["note_id"]: r["tokens"] for r in by_task.collect()} == expected
    assert {r["note_id"]: r["tokens"] or None for r in by_join.collect()} == {k: v or None for k, v in expected.items()}


def test_hash_buckets_match_hashing_tf(spark):
    docs = spark.createDataFrame(
        [(1, ["drug", "blood", "é", "a", "abcd", "abcde", "drug"]), (2, [])], "doc_id long, tokens array<string>"
    )
    mine = {(r[0], r[1]): r[2] for r in hashed_counts(docs, "doc_id", "tokens", 1 << 18).collect()}
    ref = {}
    for r in HashingTF(inputCol="tokens", outputCol="v", numFeatures=1 << 18).transform(docs).collect():
        for i, v in zip(r.v.indices, r.v.values):
            ref[(r.doc_id, int(i))] = int(v)
    assert mine == ref


def test_hash_buckets_follow_the_published_hash(spark):
    def murmur3(data: bytes, seed: int = 42) -> int:
        """The 32-bit variant for x86, signed."""
        word, h = 0xFFFFFFFF, seed
        for i in range(0, len(data), 4):
            k = int.from_bytes(data[i : i + 4], "little") * 0xCC9E2D51 & word
            h ^= (k << 15 | k >> 17) * 0x1B873593 & word
            if i + 4 <= len(data):
                h = ((h << 13 | h >> 19) & word) * 5 + 0xE6546B64 & word
        h ^= len(data)
        h = (h ^ h >> 16) * 0x85EBCA6B & word
        h = (h ^ h >> 13) * 0xC2B2AE35 & word
        h ^= h >> 16
        return h - (h >> 31 << 32)

    terms = ["", "a", "é", "abc", "abcd", "abcde", "drug", "数字", "drug"]
    found = hashed_counts(spark.createDataFrame([(1, terms), (2, [])], "id long, tokens array<string>"), "id", "tokens", 97)
    assert {r.bucket: r.tf for r in found.collect()} == Counter(murmur3(t.encode()) % 97 for t in terms)


def _graph(spark):
    # a diamond (1 -> 2, 3 -> 4), a cycle (5 <-> 6) and a missing parent (7 -> 99)
    links = spark.createDataFrame(
        [(1, 2), (1, 3), (2, 4), (3, 4), (5, 6), (6, 5), (7, 99), (1, 2)], "child_id long, parent_id long"
    ).withColumn("kind", F.lit("hypernym"))
    synsets = spark.createDataFrame([(i, "n", None) for i in (1, 2, 3, 4, 5, 6, 7)], "synset_id long, pos string, gloss string")
    senses = spark.createDataFrame(
        [(1, "alpha", "n", 1, 1), (2, "beta", "n", 5, 1), (3, "gamma", "n", 3, 1)],
        "sense_id long, word string, pos string, synset_id long, sense_no int",
    )
    return links, synsets, senses


def test_hypernyms_least_depth_and_cycles(spark):
    links, synsets, senses = _graph(spark)
    words = spark.createDataFrame([("alpha",), ("beta",), ("unknown",)], "word string")
    got = sorted(tuple(r) for r in L.word_hypernyms(words, senses, links, synsets).collect())
    assert got == [("alpha", 2, 1), ("alpha", 3, 1), ("alpha", 4, 2), ("beta", 6, 1)]


def test_word_distance(spark):
    links, synsets, senses = _graph(spark)
    words = spark.createDataFrame([("alpha",), ("gamma",), ("beta",)], "word string")
    got = {(r["a"], r["b"]): r["distance"] for r in L.word_distance(words, senses, links, synsets).collect()}
    # alpha and gamma meet at 3 (1 + 0 hops); 3 is one link below the root 4, so r = 2
    assert got[("alpha", "gamma")] == pytest.approx(1 / 3)
    assert got[("alpha", "beta")] == 1.0 and got[("beta", "gamma")] == 1.0


def test_property_axioms_keep_links(spark):
    facts = spark.createDataFrame([("a", "p", "x"), ("b", "p", "y"), ("a", "p", "x")], "s string, p string, o string")
    kinds = [r["kind"] for r in O.property_axioms(facts).collect()]
    assert sorted(kinds) == sorted(["ObjectPropertyDomain"] * 2 + ["ObjectPropertyRange"] * 2 + ["ObjectPropertyAssertion"] * 2)


def test_owl_export_parses_and_round_trips(spark):
    rows = [
        ("Declaration", "Drug A&B", None, "Class", None, None),
        ("SubClassOf", "Unit <5mg>", None, "Drug A&B", None, None),
        ("SubClassOf", "Heart Failure", "partOf", "code:77", None, None),
        ("DisjointClasses", None, None, None, ["x y", "z&w"], None),
        ("ObjectPropertyAssertion", "a b", "hasGenre", "c:d", None, None),
        ("AnnotationAssertion", "Asthma", "rdfs:label", "A <care> & more", None, "en"),
        ("DataPropertyRange", None, "hasDose", "xsd:decimal", None, None),
    ]
    axioms = spark.createDataFrame(rows, O.AXIOM_SCHEMA)
    out = tempfile.mkdtemp(prefix="owl-test-")
    summary = O.write_owl_xml(axioms, "http://example.org/test", out, axioms_per_shard=3)
    assert sum(r["axioms"] for r in summary.collect()) == len(rows)
    docs = O.read_owl_shards(spark, out).collect()
    assert len(docs) == 3
    seen = []
    for d in docs:
        root = ET.fromstring(d["document"].encode("utf-8"))
        assert root.tag.endswith("Ontology")
        seen.extend(child.tag.split("}")[1] for child in root if not child.tag.endswith("Prefix"))
    assert sorted(seen) == sorted(r[0] for r in rows)
    text = " ".join(d["document"] for d in docs)
    assert "#Drug%20A%26B" in text and "A &lt;care&gt; &amp; more" in text


def test_topics_of_one_class_count_separately(spark):
    genres = spark.createDataFrame([(1, ["A", "C"])], "user_id long, genres array<string>")
    topics = spark.createDataFrame([("A",), ("A",), ("B",)], "category string")
    row = R.genre_match_share(genres, topics).first()
    assert (row["matched"], round(row["percent"], 1)) == (2, 66.7)


def test_only_whole_json_objects_are_responses(spark):
    from corpusloom.operators.concepts import parse_responses

    edge = '{"rel": "r", "start": "s", "end": "e"}'
    bodies = [f'{{"edges": [{edge}, 5, null]}}', f'{{"edges": [{edge}]}} more', f'{{"edges": [{edge}]', "[]", None]
    df = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "n int, status int, body string")
    found = [r["edges"] for r in parse_responses(df).orderBy("n").collect()]
    assert [x["start"] for x in found[0]] == ["s"]
    assert found[1:] == [None] * 4


def test_streams_read_tables_stored_as_folders_in_any_order(spark, odd, tmp_path):
    from corpusloom.streaming import jobs

    ratings = spark.read.parquet(f"{odd}/drug_ratings.parquet")
    ratings.repartitionByRange(3, F.desc("received_at")).write.parquet(str(tmp_path / "drug_ratings.parquet"))

    def rows(folder: str) -> set:
        return {(r.drug_id, str(r.day), r.n, round(r.avg_rating, 9)) for r in jobs.daily_drug_rating_stats(spark, folder).collect()}

    assert rows(str(tmp_path)) == rows(odd) != set()
    pairs = [tuple(r) for r in jobs.rating_stream_upsert(spark, str(tmp_path)).select("user_id", "drug_id").collect()]
    assert len(pairs) == len(set(pairs)) > 0


def test_thousands_of_suffix_rules_resolve_to_the_longest(spark):
    rng = random.Random(6)
    letters = "abcdé"
    rules = {"".join(rng.choices(letters, k=rng.randint(1, 9))): rng.choice(["", "x", "yz"]) for _ in range(12000)}
    assert len(rules) > 5000
    rows = [(i, "suffix", suffix, value, None) for i, (suffix, value) in enumerate(rules.items())]
    rows += [(-1, "lemma", "abcabc", "known", None)]
    terms = spark.createDataFrame(rows, "entry_id long, list string, term string, value string, score double")
    tokens = ["".join(rng.choices(letters, k=rng.randint(0, 12))) for _ in range(400)] + ["abcabc"]

    def base(token: str) -> str:
        fits = (size for size in range(len(token) - 3, 0, -1) if token[-size:] in rules)
        size = next(fits, None)
        return token if size is None else token[:-size] + rules[token[-size:]]

    docs = spark.createDataFrame([(1, tokens)], "doc_id long, tokens array<string>")
    found = lemmatize(docs, Lexicon(terms), key_cols=("doc_id",)).first()["lemmas"]
    assert found == [*map(base, tokens[:-1]), "known"]


def test_cluster_cost_and_sizes_by_hand(spark):
    counts = [Vectors.sparse(4, {0: 1.0}), Vectors.sparse(4, {0: 3.0}), Vectors.sparse(4, {1: 10.0, 3: 1.0}), Vectors.sparse(4, {})]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(counts)], ["id", "counts"])

    class Fitted:
        """Stands in for a k-means model with known centres."""

        def clusterCenters(self):
            return [np.array([1.0, 0.0, 0.0, 0.0]), np.array([0.0, 9.0, 1.0, 0.0])]

    assigned = df.withColumn("cluster", (df["id"] == 2).cast("int"))
    assert cluster_cost(Fitted(), assigned).first()[0] == 0 + 4 + 3 + 1
    assert sorted(cluster_sizes(assigned).collect()) == [(0, 3), (1, 1)]
    model, found = kmeans_clusters(df, k=2)
    centres = model.clusterCenters()
    direct = sum(r.counts.squared_distance(centres[r.cluster]) for r in found.collect())
    assert cluster_cost(model, found).first()[0] == pytest.approx(direct)


def test_topics_are_linked_to_their_words_with_domain_and_range(spark):
    topics = spark.createDataFrame([(0, "a b", "Asthma"), (2, "b", "Anemia"), (3, "", "Anemia")], "topic int, text string, category string")
    found = {tuple(r)[:4] for r in O.topic_graph(topics).collect()}
    links = {("a", "Topic1"), ("b", "Topic1"), ("b", "Topic3")}
    assert found == {
        *(("ClassAssertion", t, None, "Topic") for t in ("Topic1", "Topic3", "Topic4")),
        *(("ClassAssertion", w, None, c) for w, c in (("a", "Asthma"), ("b", "Asthma"), ("b", "Anemia"))),
        *(("ObjectPropertyAssertion", w, "hasTopic", t) for w, t in links),
        *(("ObjectPropertyDomain", None, "hasTopic", w) for w in "ab"),
        *(("ObjectPropertyRange", None, "hasTopic", t) for t in ("Topic1", "Topic3")),
    }


def test_words_meet_at_their_nearest_parents_in_any_paging(spark, monkeypatch):
    rng = random.Random(3)
    links = {(i, rng.randrange(max(0, i - 9), i)) for i in range(1, 60) for _ in range(2)} | {(3, 7)}
    senses = [(i, f"w{rng.randrange(25)}", "n", rng.randrange(60), 1) for i in range(60)]
    up = {i: {i: 0} for i in range(60)}
    for synset, hops in up.items():
        level = [synset]
        for depth in range(1, 60):
            level = [p for c in level for x, p in links if x == c and p not in hops and hops.setdefault(p, depth) == depth]
    words: dict[str, dict[int, int]] = {}
    for _, word, _, synset, _ in senses:
        for parent, depth in up[synset].items():
            mine = words.setdefault(word, {})
            mine[parent] = min(depth, mine.get(parent, depth))
    want = set()
    for a in words:
        for b in words:
            shared = {p: words[a][p] + words[b][p] for p in words[a].keys() & words[b].keys()} if a < b else {}
            want |= {(a, b, p, words[a][p], words[b][p]) for p, n in shared.items() if n == min(shared.values())}
    tables = (
        spark.createDataFrame([(w,) for w in words], "word string"),
        spark.createDataFrame(senses, "sense_id long, word string, pos string, synset_id long, sense_no int"),
        spark.createDataFrame([(*x, "hypernym") for x in links], "child_id long, parent_id long, kind string"),
        spark.createDataFrame([(i, "n", None) for i in range(60)], "synset_id long, pos string, gloss string"),
    )
    for size in (4, 1000):
        monkeypatch.setattr(L, "PAIRED_WORDS", size)
        found = L.common_parents(*tables).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
        assert L.word_pairs(tables[0]).count() == len(words) * (len(words) - 1) // 2
