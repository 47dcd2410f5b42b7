"""Properties of the model-based and streaming jobs, whose values depend on a fit."""

import math
import os
import random
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES
from corpusloom.plans import models as M
from corpusloom.plans import ratings as RJ
from corpusloom.plans import text as TJ
from corpusloom.sources.tables import Tables
from corpusloom.streaming import jobs as S
from tests.conftest import rows_of, sql_rows


def test_online_topics_are_distributions(spark, small):
    terms = M.lda_online_topics(spark, small, k=3).persist()
    vocab = TJ.build_vocabulary(spark, small).count()
    per_topic = terms.groupBy("topic").agg(F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert len(per_topic) == 3
    for r in per_topic:
        assert r["s"] == pytest.approx(1.0, abs=1e-6)
        assert r["n"] == vocab
    assert terms.filter(F.col("weight") < 0).count() == 0


def test_cluster_every_note_once(spark, small):
    assigned = M.document_cluster_report(spark, small, k=5)
    notes = Tables(spark, small).case_notes.count()
    assert assigned.count() == notes == assigned.select("note_id").distinct().count()
    assert assigned.filter((F.col("cluster") < 0) | (F.col("cluster") >= 5)).count() == 0


def test_tree_confusion_sums_to_test_split(spark, small):
    cells = M.decision_tree_evaluation(spark, small).collect()
    split = M.train_test_split(spark, small).filter("split = 'test'").groupBy("category").count().collect()
    per_actual = {}
    for r in cells:
        per_actual[r["actual"]] = per_actual.get(r["actual"], 0) + r["n"]
    assert per_actual == {r["category"]: r["count"] for r in split}
    assert {r["predicted"] for r in cells} <= set(CATEGORIES)


def test_factors_beat_the_mean_on_held_out_ratings(spark, data_root):
    row = RJ.recommender_holdout_evaluation(spark, os.path.join(data_root, "sf0.01")).first()
    assert row.n_train > row.n_test > 0 and row.rmse < row.baseline_rmse


def test_word_vectors_are_reused(spark, small):
    path = tempfile.mkdtemp(prefix="w2v-test-") + "/model"
    first = sorted(rows_of(M.word_vectors_load_or_fit(spark, small, model_path=path)))
    again = sorted(rows_of(M.word_vectors_load_or_fit(spark, small, model_path=path)))
    assert first == again and len(first[0][1]) == 100
    with pytest.raises(ValueError):
        M.word_vectors_load_or_fit(spark, small, vector_size=50, model_path=path).collect()


def test_recommendations_are_ranked(spark, small):
    recs = RJ.drug_recommendation_report(spark, small, exclude_rated=True).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    rated = {(r["user_id"], r["drug_id"]) for r in RJ.training_ratings(Tables(spark, small))[0].collect()}
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
        assert not any((r["user_id"], r["drug_id"]) in rated for r in rows)


def test_stream_resumes_without_double_counting(spark, small):
    """The rating stream sees the table in three files, stops after the first
    two, then resumes from its checkpoint when the third arrives."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    events = spark.read.parquet(os.path.join(small, "drug_ratings.parquet"))
    parts = events.withColumn("part", F.pmod(F.col("rating_id"), F.lit(3))).persist()
    staged = os.path.join(work, "staged")
    parts.write.partitionBy("part").parquet(staged)

    def arrive(i):
        for f in os.listdir(os.path.join(staged, f"part={i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged, f"part={i}", f), os.path.join(src, f"p{i}-{f}"))

    arrive(0)
    arrive(1)
    table, quarantine, ckpt = (os.path.join(work, n) for n in ("current", "quarantine", "ckpt"))
    S.upsert_ratings(spark, src, table, quarantine, ckpt, name=None, max_files=1)
    arrive(2)
    S.upsert_ratings(spark, src, table, quarantine, ckpt, name=None, max_files=1)
    # a replay of an already committed batch id rewrites that batch's folder only
    got = rows_of(S.current_ratings(spark, table))
    assert got == sql_rows(small, S.CURRENT_RATINGS_SQL)


def _planted_docs(spark):
    """Documents drawn from three disjoint made-up vocabularies."""
    groups = [["alpha", "beta", "gamma", "delta"], ["red", "green", "blue", "cyan"], ["oak", "elm", "ash", "fir"]]
    rows = []
    for i in range(60):
        words = groups[i % 3]
        rows.append((i, [words[(i + j) % 4] for j in range(12)]))
    return spark.createDataFrame(rows, "doc_id long, tokens array<string>"), groups


def test_lda_recovers_planted_topics(spark):
    from corpusloom.operators import topics as TP

    docs, groups = _planted_docs(spark)
    cv, vec = TP.count_vectorize(docs)
    model = TP.fit_lda(vec, k=3, algorithm="em", max_iter=30)
    terms = TP.topic_terms(model, TP.vocabulary_table(spark, cv)).filter("rank <= 4").collect()
    tops = {}
    for r in terms:
        tops.setdefault(r["topic"], set()).add(r["term"])
    assert sorted(sorted(t) for t in tops.values()) == sorted(sorted(g) for g in groups)
    with pytest.raises(ValueError):
        TP.fit_lda(vec, k=3, algorithm="gibbs")


def test_em_topics_are_a_table_of_all_tokens(spark):
    from corpusloom.operators import topics as TP

    docs, _ = _planted_docs(spark)
    docs = docs.union(spark.createDataFrame([(60, [])], docs.schema)).coalesce(2)
    cv, vec = TP.count_vectorize(docs)
    vocabulary = TP.vocabulary_table(spark, cv)
    model = TP.fit_lda(vec, k=3, algorithm="em", max_iter=5)
    counted = {r["term_index"]: sum(r["topics"]) for r in model.counts.collect()}
    assert counted == pytest.approx({i: 60.0 for i in range(12)}, abs=1e-3)
    terms = TP.topic_terms(model, vocabulary).collect()
    for topic in range(3):
        own = sorted((r for r in terms if r["topic"] == topic), key=lambda r: (-r["weight"], r["term"]))
        assert [r["rank"] for r in own] == list(range(1, 13))
        assert sum(r["weight"] for r in own) == pytest.approx(1.0, abs=1e-6)
    # With one topic, every token has the chance 1/12.
    one = TP.fit_lda(vec, k=1, algorithm="em", max_iter=1)
    assert one.log_likelihood == pytest.approx(-720 * math.log(12), rel=1e-6)


def test_kmeans_separates_planted_groups(spark):
    from corpusloom.operators import cluster as KM
    from corpusloom.operators import topics as TP

    docs, _ = _planted_docs(spark)
    _, vec = TP.count_vectorize(docs)
    _, assigned = KM.kmeans_clusters(vec, k=3, max_iter=20)
    by_group = {}
    for r in assigned.select("doc_id", "cluster").collect():
        by_group.setdefault(r["doc_id"] % 3, set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_group.values())
    assert len(set().union(*by_group.values())) == 3


def test_keyword_classifier_reports_consistently(spark, small):
    cells = M.keyword_embedding_classifier_evaluation(spark, small).collect()
    assert cells, "no test keywords"
    assert {r["actual"] for r in cells} | {r["predicted"] for r in cells} <= set(CATEGORIES)
    correct = sum(r["n"] for r in cells if r["actual"] == r["predicted"])
    total = sum(r["n"] for r in cells)
    assert all(r["accuracy"] == pytest.approx(correct / total) for r in cells)


def test_topic_classes_and_keyphrases(spark, small):
    topics = M.topic_category_classification(spark, small, k=3).collect()
    assert sorted(r["topic"] for r in topics) == [0, 1, 2]
    assert all(r["category"] in CATEGORIES and 0 < len(r["text"].split(" ")) <= 20 for r in topics)
    near = M.keyphrase_neighbour_expansion(spark, small).collect()
    assert all(r["rank"] in (1, 2, 3) and -1.0 <= r["cosine"] <= 1.0 + 1e-9 for r in near)
    assert all(len(r["phrase"].split(" ")) == 2 and r["neighbor"] != r["phrase"] for r in near)


def test_ontology_export_documents_parse(spark, small):
    import xml.etree.ElementTree as ET

    from corpusloom.operators import ontology as O
    from corpusloom.plans import ontology as OJ

    out = tempfile.mkdtemp(prefix="owl-export-") + "/owl"
    summary = OJ.corpus_ontology_export(spark, small, out_dir=out).collect()
    docs = O.read_owl_shards(spark, out).collect()
    assert len(docs) == len(summary)
    counted = 0
    for d in docs:
        root = ET.fromstring(d["document"].encode("utf-8"))
        counted += sum(1 for child in root if not child.tag.endswith("Prefix"))
    assert counted == sum(r["axioms"] for r in summary)


def test_stream_side_outputs(spark, odd):
    """Too-late events per day and quarantined invalid events match exact counts."""
    from tests.conftest import duck

    work = tempfile.mkdtemp(prefix="stream-side-")
    S.daily_rating_stats(spark, odd, f"{work}/stats", f"{work}/late", f"{work}/ckpt1")
    late = {str(r["day"]): r["n"] for r in S.late_events(spark, f"{work}/late").collect()}
    want = dict(
        duck(odd).execute(
            "SELECT ((rated_at AT TIME ZONE 'UTC')::DATE)::VARCHAR, count(*) FROM "
            "(SELECT DISTINCT ON (rating_id) * FROM drug_ratings) "
            "WHERE epoch(received_at) - epoch(rated_at) > 7 * 86400 GROUP BY 1"
        ).fetchall()
    )
    assert late == want
    S.upsert_ratings(spark, odd, f"{work}/current", f"{work}/quarantine", f"{work}/ckpt2")
    quarantined = spark.read.parquet(f"{work}/quarantine").select("rating_id").distinct().count()
    invalid = duck(odd).execute(
        "SELECT count(DISTINCT rating_id) FROM drug_ratings WHERE rating IS NULL OR rating < 0 OR rating > 5"
    ).fetchone()[0]
    assert quarantined == invalid


def test_vocabulary_size_and_min_df(spark, small):
    full = {r["term"]: r for r in TJ.build_vocabulary(spark, small).collect()}
    capped = TJ.build_vocabulary(spark, small, size=25, min_df=2).collect()
    assert len(capped) == 25 and sorted(r["term_id"] for r in capped) == list(range(25))
    eligible = sorted((r for r in full.values() if r["df"] >= 2), key=lambda r: (-r["tf"], r["term"]))[:25]
    assert [r["term"] for r in sorted(capped, key=lambda r: r["term_id"])] == [r["term"] for r in eligible]


def test_class_scoped_idf_and_forest_bins(spark, small):
    split = M.train_test_split(spark, small).filter("split = 'test'").count()
    cells = M.tfidf_tree_classifier_evaluation(spark, small, idf_scope="class").collect()
    assert sum(r["n"] for r in cells) == split
    forest = M.random_forest_evaluation(spark, small, max_bins=5).collect()
    assert sum(r["n"] for r in forest) == split


def test_recommender_reloads_saved_model(spark, small):
    path = tempfile.mkdtemp(prefix="als-test-") + "/model"
    first = sorted(rows_of(RJ.drug_recommendation_report(spark, small, model_path=path)))
    again = sorted(rows_of(RJ.drug_recommendation_report(spark, small, model_path=path)))
    assert first == again
    factors = RJ.drug_rating_factors(spark, small, model_path=path)
    assert factors.filter(F.size("factors") != 12).count() == 0


def _stage(spark, table, key, work):
    """Write a table as three made-up arrival batches; returns a function that
    copies batch i into the stream's input folder."""
    src = os.path.join(work, "in")
    os.makedirs(src)
    staged = os.path.join(work, "staged")
    table.withColumn("part", F.pmod(F.col(key), F.lit(3))).write.partitionBy("part").parquet(staged)

    def arrive(i):
        for f in os.listdir(os.path.join(staged, f"part={i}")):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staged, f"part={i}", f), os.path.join(src, f"p{i}-{f}"))

    return src, arrive


def test_cluster_report_agrees_with_its_assignments(spark, small, tmp_path):
    assigned = {r.note_id: r.cluster for r in M.document_cluster_report(spark, small, out_dir=str(tmp_path)).collect()}
    notes = {r.note_id: r for r in Tables(spark, small).case_notes.collect()}
    report = spark.read.json(f"{tmp_path}/report").select("path", "text", "cluster").collect()
    assert sorted((r.path, r.text, r.cluster) for r in report) == sorted((notes[i].path, notes[i].body, c) for i, c in assigned.items())
    sizes = {r.cluster: r.n for r in spark.read.parquet(f"{tmp_path}/sizes").collect()}
    assert sizes == Counter(assigned.values())
    assert spark.read.parquet(f"{tmp_path}/cost").first().cost > 0


def test_topic_report_holds_terms_and_likelihood(spark, small, tmp_path):
    terms = M.topic_model_report(spark, small, k=2, out_dir=str(tmp_path)).collect()
    lines = {r.value for r in spark.read.text(f"{tmp_path}/topics").collect()}
    assert {x.rpartition(";")[0] for x in lines} == {f"TOPIC_{r.topic};{r.term}" for r in terms}
    # Every token has a probability below one, so its logarithm is negative.
    assert spark.read.parquet(f"{tmp_path}/log_likelihood").first()[0] < 0
