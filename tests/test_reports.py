"""Reports over several tables, compared with plain Python over the results of the jobs they build on."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from corpusloom.config import CATEGORIES
from corpusloom.functions.lexicon import Lexicon
from corpusloom.operators import ontology, reasoning, recommend
from corpusloom.operators import text as TX
from corpusloom.plans import lexical, ratings, reports, text
from corpusloom.plans import ontology as ontologies
from corpusloom.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request) -> str:
    return os.path.join(data_root, request.param)


def _axioms(spark, rows: list[tuple]):
    return spark.createDataFrame([(*r, None)[:6] if len(r) == 5 else (*r, None, None) for r in rows], ontology.AXIOM_SCHEMA)


def test_individuals_of_disjoint_classes_are_found(spark):
    axioms = _axioms(spark, [
        ("SubClassOf", "Cat", None, "Pet"), ("SubClassOf", "Pet", None, "Animal"), ("SubClassOf", "Animal", None, "Pet"),
        ("SubClassOf", "Cat", "eats", "Plant"), ("DisjointClasses", None, None, None, ["Plant", "Animal", None, "Pet"]),
        ("ClassAssertion", "Tom", None, "Cat"), ("ClassAssertion", "Ivy", None, "Plant"), ("ClassAssertion", "Ivy", None, "Cat"),
        ("ClassAssertion", "ivy", None, "Plant"), ("ClassAssertion", None, None, "Cat"), ("ClassAssertion", "Tom", None, None),
    ])
    assert sorted(reasoning.contradictions(axioms).collect()) == [
        ("Ivy", "Animal", "Pet"), ("Ivy", "Animal", "Plant"), ("Ivy", "Pet", "Plant"), ("Tom", "Animal", "Pet")
    ]
    assert reasoning.contradictions(axioms.limit(0)).count() == 0


def test_only_unstated_consequences_are_inferred(spark):
    link = "ObjectPropertyAssertion"
    axioms = _axioms(spark, [
        ("SubClassOf", "Cat", None, "Pet"), ("ClassAssertion", "Tom", None, "Cat"), ("ClassAssertion", "Ann", None, "Pet"),
        ("SubObjectPropertyOf", None, "near", "tied"), ("InverseObjectProperties", None, "tied", "holds"),
        ("TransitiveObjectProperty", None, "tied", None), ("ObjectPropertyDomain", None, "near", "Pet"),
        (link, "a", "near", "b"), (link, "b", "tied", "c"), (link, "d", "holds", "c"), (link, "b", "tied", None), (link, "a", "tied", "b"),
    ])
    found = {tuple(r) for r in reasoning.inferences(axioms).collect()}
    tied = {("a", "b"), ("b", "c"), ("c", "d"), ("a", "c"), ("b", "d"), ("a", "d")}
    want = {(link, x, "tied", y) for x, y in tied} | {(link, y, "holds", x) for x, y in tied} | {("ClassAssertion", "Tom", None, "Pet")}
    assert found == want - {(link, "a", "tied", "b"), (link, "b", "tied", "c"), (link, "d", "holds", "c")}
    assert reasoning.inferences(axioms.limit(0)).count() == 0


def test_similar_drugs_equal_a_direct_comparison(spark, monkeypatch):
    rng = random.Random(9)
    rows = [(u, d, rng.randrange(2, 11) / 2) for u in range(30) for d in range(12) if rng.random() < 0.5] + [(99, 50, 4.0), (98, 0, 3.0), (98, 51, 3.0)]
    off, users = defaultdict(dict), defaultdict(list)
    for u, _, r in rows:
        users[u].append(r)
    for u, d, r in rows:
        off[d][u] = r - sum(users[u]) / len(users[u])
    norm = {d: math.sqrt(sum(x * x for x in v.values())) for d, v in off.items()}
    want = []
    for a in off:
        found = []
        for b in off:
            both = off[a].keys() & off[b].keys()
            if a != b and norm[a] > 1e-9 and norm[b] > 1e-9 and both:
                similarity = sum(off[a][u] * off[b][u] for u in both) / norm[a] / norm[b]
                if round(similarity, 9) > 0:
                    found.append((-round(similarity, 9), b, len(both)))
        want += [(a, i, b, -s, n) for i, (s, b, n) in enumerate(sorted(found)[:5], 1)]
    df = spark.createDataFrame(rows, "user_id long, drug_id long, rating double")
    got = [(r.drug_id, r.rank, r.similar_id, round(r.similarity, 9), r.n_common) for r in recommend.similar_drugs(df).collect()]
    assert sorted(got) == sorted(want)
    # Some drugs, or all, have too many raters for one task.
    for pairs in (sorted(sum(len(users[u]) for u in v) for v in off.values())[len(off) // 2], 1):
        monkeypatch.setattr(recommend, "BLOCK_PAIRS", pairs)
        got = [(r.drug_id, r.rank, r.similar_id, round(r.similarity, 9), r.n_common) for r in recommend.similar_drugs(df).collect()]
        assert sorted(got) == sorted(want)


def test_recommendation_graph_states_each_axiom_once_without_comparing_those_of_all_users(spark):
    recs = spark.createDataFrame([(1, 10), (1, 11), (1, 12), (1, 99), (2, 10)], "user_id long, drug_id long")
    catalog = spark.createDataFrame([(10, "A b"), (11, "A: b"), (12, "C"), (13, "D")], "drug_id long, name string")
    genres = spark.createDataFrame([(10, "x"), (10, "y"), (11, "x"), (13, "z")], "drug_id long, genre string")
    graph = ontology.recommendation_graph(recs, catalog, genres)
    drugs, want = {10: "A_b", 11: "A_b", 12: "C"}, set()
    for user, drug in [(1, 10), (1, 11), (1, 12), (2, 10)]:
        u, e, i = f"User_{user}", drugs[drug], str(drug)
        want |= {(u, None, "User"), (e, None, "Drug"), (i, None, "DrugID"), (u, "hasRecommendedDrug", e), (e, "hasID", i)}
        for g in {10: "xy", 11: "x"}.get(drug, ""):
            want |= {(g, None, "Genre"), (e, "hasGenre", g), (u, "hasRecommendedGenre", g)}
    got = [(r.subject, r.property, r.object) for r in graph.collect()]
    assert len(got) == len(want) and set(got) == want
    users = graph.filter("property = 'hasRecommendedDrug'")._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [user_id" in users and "Aggregate [kind" not in users.split("Aggregate [user_id")[0]


def test_bulletins_get_the_most_likely_category_and_its_drugs(spark, folder):
    notes = text.labelled_tokens(spark, folder).select("label", "tokens").collect()
    lines = Tables(spark, folder).note_lines.select("line_id", "source").collect()
    tokens = {r.doc_id: r.tokens for r in text.prepared(spark, folder, "note_lines").collect()}
    terms, files = defaultdict(Counter), defaultdict(Counter)
    for r in notes:
        terms[r.label].update(r.tokens)
    for r in lines:
        files[r.source].update(tokens[r.line_id])
    vocabulary, sizes = set().union(*terms.values()), Counter(r.label for r in notes)
    found = {r.source: r for r in reports.bulletin_category_prediction(spark, folder).collect()}
    assert found.keys() == files.keys()
    for source, counts in files.items():
        known = {t: n for t, n in counts.items() if t in vocabulary}
        scores = {
            c: math.log((n + 1) / (len(notes) + len(sizes))) + sum(k * math.log((terms[c][t] + 1) / (terms[c].total() + len(vocabulary))) for t, k in known.items())
            for c, n in sizes.items()
        }
        best = max(scores, key=lambda c: (round(scores[c], 9), -c))
        row = found[source]
        assert (row.category, row.n_terms) == (CATEGORIES[best], sum(known.values()))
        assert row.probability == pytest.approx(1 / sum(math.exp(s - scores[best]) for s in scores.values()))

    profile = {r.drug_id: r for r in ratings.drug_rating_profile(spark, folder).collect()}
    suiting = defaultdict(list)
    for r in ratings.drug_genres(spark, folder).collect():
        if r.drug_id in profile:
            suiting[r.genre].append(profile[r.drug_id])
    want = set()
    for source, row in found.items():
        drugs = sorted(suiting[row.category], key=lambda r: (-round(r.avg_rating, 9), -r.n_users, r.drug_id))[:5]
        want |= {(source, row.category, i, r.drug_id, r.name, r.n_users) for i, r in enumerate(drugs, 1)}
    got = reports.bulletin_drug_suggestions(spark, folder).select("source", "category", "rank", "drug_id", "name", "n_users").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_keywords_are_enriched_with_what_each_lookup_gives(spark, folder):
    tables = Tables(spark, folder)
    def by_word(rows: list) -> dict:
        out = defaultdict(list)
        for r in rows:
            out[r.word].append(r)
        return out

    jobs = (lexical.best_pos, lexical.word_glosses, lexical.word_synonyms, lexical.word_hypernyms)
    pos, glosses, synonyms, above = (by_word(job(spark, folder).collect()) for job in jobs)
    names = defaultdict(set)
    for r in tables.word_senses.collect():
        names[r.synset_id].add(r.word.lower())
    from corpusloom.operators.concepts import concept_edges

    related = defaultdict(set)
    for r in concept_edges(tables.concept_responses).collect():
        if r.start is not None:
            related[r.end].add(r.start)
    keywords = {(r.category, r.rank): r.term for r in text.top_terms_by_class(spark, folder).collect()}
    found = reports.keyword_enrichment_report(spark, folder).collect()
    assert {(r.category, r.rank): r.term for r in found} == keywords and len(found) == len(keywords)
    for r in found:
        main = pos[r.term][0].pos if r.term in pos else None
        ordered = sorted(glosses.get(r.term, ()), key=lambda g: (g.sense_no, g.synset_id))
        own = sorted((s.rank, s.synonym) for s in synonyms.get(r.term, ()) if s.pos == main)
        broader = set().union(*(names[h.synset_id] for h in above.get(r.term, ()) if h.depth == 1)) - {r.term}
        assert (r.pos, r.glosses, r.synonyms) == (main, [g.gloss for g in ordered if g.gloss is not None], [s for _, s in own])
        assert (r.broader, r.related) == (sorted(broader), sorted(related[f"/c/en/{r.term}"]))


def test_notes_are_found_by_terms_and_their_synonyms(spark, folder):
    tables = Tables(spark, folder)
    lexicon = Lexicon(tables.lexicon_terms)
    senses, gazetteer = tables.word_senses.collect(), [r.key for r in lexicon.table("gazetteer").collect()]
    texts = sorted({*gazetteer, *(r.word for r in senses)})
    prepared = TX.prepare_corpus(spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string"), lexicon).collect()
    tokens = {r.doc_id: set(r.tokens) for r in prepared}
    synsets, members = defaultdict(set), defaultdict(set)
    for r in senses:
        synsets[r.word.lower()].add(r.synset_id)
        members[r.synset_id].add(r.word)
    notes = {r.doc_id: Counter(r.tokens) for r in text.prepared(spark, folder, "case_notes").collect()}
    df = Counter(t for words in notes.values() for t in words)
    want = {}
    for term in gazetteer:
        words = set(tokens[term])
        for synset in set().union(*(synsets[w] for w in tokens[term])):
            words |= set().union(*(tokens[m] for m in members[synset]))
        scores = []
        for note, counts in notes.items():
            held = [w for w in words if counts[w]]
            score = sum(counts[w] * math.log((len(notes) + 1) / (df[w] + 1)) for w in held)
            if round(score, 9) > 0:
                scores.append((-round(score, 9), note, len(held)))
        want |= {(term, i): (note, n) for i, (_, note, n) in enumerate(sorted(scores)[:10], 1)}
    found = reports.domain_term_search(spark, folder).collect()
    assert {(r.term, r.rank): (r.note_id, r.n_words) for r in found} == want and len(found) == len(want)


def test_topic_links_name_each_category_by_its_place(spark, folder):
    from corpusloom.plans.models import topic_documents

    want = set()
    for r in topic_documents(spark, folder).collect():
        name = f"Topic{CATEGORIES.index(r.category) + 1}"
        for word in r.text.split(" "):
            want |= {("ObjectPropertyAssertion", word, "hasTopic", name), ("ObjectPropertyDomain", None, "hasTopic", word), ("ObjectPropertyRange", None, "hasTopic", name)}
    found = ontologies.topic_link_axioms(spark, folder).collect()
    assert {tuple(r)[:4] for r in found} == want and len(found) == len(want)


def test_keyword_enrichment_prepares_the_notes_once(spark, small, monkeypatch):
    weigh, plans = reports.TM.class_tfidf, []

    def weighed(notes, *columns):
        plans.append(notes._jdf.queryExecution().optimizedPlan().toString())
        return weigh(notes, *columns)

    monkeypatch.setattr(reports.TM, "class_tfidf", weighed)
    reports.keyword_enrichment_report(spark, small)
    assert len(plans) == 1 and "regexp" not in plans[0]
