"""Model-based jobs: classifiers, clusters, topics and word vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, SPLIT_SEED, TRAIN_SHARE, checkpointed, fresh_dir
from corpusloom.functions.lexicon import Lexicon
from corpusloom.functions.text import inline_runs, with_run_lengths
from corpusloom.operators import classify as K
from corpusloom.operators import cluster as KM
from corpusloom.operators import embed as E
from corpusloom.operators import terms as TM
from corpusloom.operators import text as TX
from corpusloom.operators import topics as TP
from corpusloom.plans.text import _LABELLED_PREP_SQL, labelled_tokens, prepared
from corpusloom.sources.corpus import labelled_notes, train_test_split as split_rows, unlisted_notes
from corpusloom.sources.models import load_or_fit_word2vec, model_dir
from corpusloom.sources.sinks import write_cluster_report, write_topic_report
from corpusloom.sources.tables import Tables

# -- labelled corpus ------------------------------------------------------------


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled note with its seeded hash bucket and side."""
    notes = labelled_notes(Tables(spark, folder).case_notes)
    return split_rows(notes.select("note_id", "category", "label")).select(
        "note_id", "category", "label", "bucket", "split"
    )


TRAIN_TEST_SPLIT_SQL = (
    r"""
WITH lab AS (
  SELECT note_id, split_part(path, '/', len(string_split(path, '/')) - 1) AS category FROM case_notes)
SELECT note_id, category,
       (list_position(["""
    + ", ".join("'" + c + "'" for c in CATEGORIES)
    + r"""], category) - 1)::INTEGER AS label,
       (('0x' || substr(md5('11:' || note_id::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       CASE WHEN ('0x' || substr(md5('11:' || note_id::VARCHAR), 1, 8))::BIGINT % 100 < 60
            THEN 'train' ELSE 'test' END AS split
FROM lab WHERE category IN ("""
    + ", ".join("'" + c + "'" for c in CATEGORIES)
    + ")"
)


def split_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``(note_id, category, label, tokens, bucket, split)``, materialised once
    (estimators read their input several times)."""
    return split_rows(labelled_tokens(spark, folder), "note_id", SPLIT_SEED, TRAIN_SHARE)


def unlisted_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Notes whose folder is not a listed category."""
    return unlisted_notes(Tables(spark, folder).case_notes)


def _nb_predictions(corpus: DataFrame) -> DataFrame:
    keys = ["note_id", "label", "split"]
    runs = inline_runs(with_run_lengths(corpus.select(*keys, "tokens"), "tokens", "runs"), keys, "runs")
    terms = runs.select(*keys, "term", F.col("tf").cast("double").alias("w"))
    docs = corpus.select(*keys)
    train, test = (F.col("split") == "train"), (F.col("split") == "test")
    return K.naive_bayes(docs.filter(train), terms.filter(train), docs.filter(test), terms.filter(test))


def naive_bayes_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out confusion matrix of multinomial naive Bayes on note term counts."""
    corpus = split_corpus(spark, folder).persist()
    return K.confusion_matrix(_nb_predictions(corpus), CATEGORIES)


def naive_bayes_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    corpus = split_corpus(spark, folder).persist()
    return K.accuracy(_nb_predictions(corpus))


def _count_features(corpus: DataFrame) -> DataFrame:
    """Term counts of every note over the training notes' vocabulary, kept for several readers."""
    _, vec = K.count_features(corpus.filter(F.col("split") == "train"), corpus)
    return vec.select("note_id", "label", "split", "features").persist()


def _tree_predictions(spark: SparkSession, folder: str, forest: bool, max_bins: int = 32, vec: DataFrame | None = None) -> DataFrame:
    vec = vec or _count_features(split_corpus(spark, folder).persist())
    train = vec.filter(F.col("split") == "train")
    model = K.fit_forest(train, max_bins=max_bins) if forest else K.fit_tree(train, max_bins=max_bins)
    return K.predict(model, vec.filter(F.col("split") == "test"), "note_id")


def decision_tree_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return K.confusion_matrix(_tree_predictions(spark, folder, False), CATEGORIES)


def random_forest_evaluation(spark: SparkSession, folder: str, max_bins: int = 32) -> DataFrame:
    return K.confusion_matrix(_tree_predictions(spark, folder, True, max_bins), CATEGORIES)


def _tfidf_tree_predictions(spark: SparkSession, folder: str, idf_scope: str = "corpus", corpus: DataFrame | None = None) -> DataFrame:
    corpus = corpus or split_corpus(spark, folder).persist()
    vec = K.tfidf_features(corpus, "tokens", idf_scope).persist()
    model = K.fit_tree(vec.filter(F.col("split") == "train"))
    return K.predict(model, vec.filter(F.col("split") == "test"), "note_id")


def tfidf_tree_classifier_evaluation(spark: SparkSession, folder: str, idf_scope: str = "corpus") -> DataFrame:
    return K.confusion_matrix(_tfidf_tree_predictions(spark, folder, idf_scope), CATEGORIES)


def classifier_accuracy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """``(classifier, n_test, n_correct, accuracy)``: the four note classifiers on the same test notes,
    which are prepared once for all of them."""
    corpus = split_corpus(spark, folder).persist()
    vec = _count_features(corpus)
    predictions = {
        "naive_bayes": _nb_predictions(corpus),
        "decision_tree": _tree_predictions(spark, folder, False, vec=vec),
        "random_forest": _tree_predictions(spark, folder, True, vec=vec),
        "tfidf_tree": _tfidf_tree_predictions(spark, folder, corpus=corpus),
    }
    rows = [K.accuracy(x).select(F.lit(name).alias("classifier"), F.col("n").alias("n_test"), "n_correct", "accuracy") for name, x in predictions.items()]
    return reduce(DataFrame.unionByName, rows)


# -- stand-in word vectors ---------------------------------------------------------


def category_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, vector)``: per term, its counts in each listed category."""
    docs = labelled_tokens(spark, folder)
    terms = inline_runs(with_run_lengths(docs, "tokens", "runs"), ["note_id", "category"], "runs")
    return E.category_count_vectors(terms, CATEGORIES)


def nearest_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three nearest words by cosine for each gazetteer term."""
    gaz = Lexicon(Tables(spark, folder).lexicon_terms).table("gazetteer").select(F.col("key").alias("word"))
    return E.nearest_neighbours(category_vectors(spark, folder).persist(), gaz, k)


def label_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    docs = labelled_tokens(spark, folder)
    class_terms = TM.top_terms_by_class(TM.class_tfidf(docs, "note_id", "tokens", "category"), 10)
    return E.label_word_vectors(category_vectors(spark, folder), class_terms)


def topic_documents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """One pseudo-document per category: its k heaviest terms by token share."""
    docs = labelled_tokens(spark, folder)
    terms = inline_runs(with_run_lengths(docs, "tokens", "runs"), ["note_id", "category"], "runs")
    per = terms.groupBy("category", "term").agg(F.sum("tf").cast("double").alias("n"))
    total = per.groupBy("category").agg(F.sum("n").alias("total"))
    weights = per.join(F.broadcast(total), "category").select(
        "category", "term", (F.col("n") / F.col("total")).alias("weight")
    )
    return TP.topic_documents(weights, k, "category")


_CATEGORY_TERMS_SQL = (
    _LABELLED_PREP_SQL
    + r"""
ct AS (SELECT category, t AS term, count(*)::DOUBLE AS n
       FROM (SELECT category, unnest(tokens) AS t FROM labelled) GROUP BY category, t)"""
)

TOPIC_DOCUMENTS_SQL = (
    _CATEGORY_TERMS_SQL
    + r""",
w AS (SELECT category, term, n / sum(n) OVER (PARTITION BY category) AS weight FROM ct),
r AS (SELECT category, term,
             row_number() OVER (PARTITION BY category ORDER BY round(weight, 12) DESC, term) AS rank FROM w)
SELECT category, string_agg(term, ' ' ORDER BY rank) AS text FROM r WHERE rank <= 20 GROUP BY category
"""
)

_VECTORS_SQL = (
    _CATEGORY_TERMS_SQL
    + r""",
vec AS (
  SELECT term AS word, ["""
    + ", ".join(f"sum(CASE WHEN category = '{c}' THEN n ELSE 0 END)" for c in CATEGORIES)
    + r"""]::DOUBLE[] AS vector
  FROM ct GROUP BY term)"""
)

NEAREST_WORDS_SQL = (
    _VECTORS_SQL
    + r""",
nv AS (SELECT word, vector, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm
       FROM vec WHERE sqrt(list_sum(list_transform(vector, lambda x: x * x))) > 0),
q AS (SELECT nv.* FROM nv WHERE word IN (
        SELECT DISTINCT lower(trim(term)) FROM lexicon_terms WHERE list = 'gazetteer')),
s AS (SELECT q.word, c.word AS neighbor,
             list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])) / (q.norm * c.norm)
               AS cosine
      FROM q JOIN nv c ON c.word <> q.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbor) AS rank FROM s)
SELECT word, rank::INTEGER AS rank, neighbor, cosine FROM r WHERE rank <= 3
"""
)


# -- clusters and topics -----------------------------------------------------------


def document_cluster_report(
    spark: SparkSession, folder: str, k: int = 20, max_iter: int = 20, out_dir: str | None = None
) -> DataFrame:
    """``(note_id, cluster)``: k-means on raw term counts of every note.

    Writes to ``out_dir`` (default: a new folder under the shared checkpoint
    folder) ``report/`` (path, text, vector, cluster per note), ``sizes/``
    (notes per cluster) and ``cost/`` (sum of squared distances to the
    nearest centre).
    """
    out_dir = out_dir or fresh_dir(spark, "reports", "clusters")
    tables = Tables(spark, folder)
    notes = tables.case_notes.select("note_id", "path", "body")
    docs = TX.prepare_corpus(notes.select("note_id", "body"), Lexicon(tables.lexicon_terms), "body", "note_id").persist()
    _, vec = TP.count_vectorize(docs)
    vec = vec.persist()
    model, assigned = KM.kmeans_clusters(vec, k, max_iter)
    sparse = with_run_lengths(docs, "tokens", "runs").select(
        "note_id", F.to_json(F.map_from_entries("runs")).alias("vector")
    )
    full = assigned.select("note_id", "cluster").join(notes, "note_id").join(sparse, "note_id")
    full = full.select("path", F.col("body").alias("text"), "vector", "cluster")
    write_cluster_report(full, f"{out_dir}/report")
    KM.cluster_sizes(assigned).write.mode("overwrite").parquet(f"{out_dir}/sizes")
    KM.cluster_cost(model, assigned).write.mode("overwrite").parquet(f"{out_dir}/cost")
    return assigned.select("note_id", "cluster")


def _line_topics(
    spark: SparkSession, folder: str, k: int, algorithm: str, max_iter: int = 20, top: int | None = None
):
    docs = prepared(spark, folder, "note_lines").persist()
    cv, vec = TP.count_vectorize(docs)
    vec = vec.persist()
    model = TP.fit_lda(vec, k, algorithm, max_iter)
    terms = TP.topic_terms(model, TP.vocabulary_table(spark, cv), top)
    return model, terms, vec


def topic_model_report(
    spark: SparkSession, folder: str, k: int = 20, algorithm: str = "em", out_dir: str | None = None
) -> DataFrame:
    """``(topic, rank, term, weight)`` of an LDA model of the line corpus.

    Writes to ``out_dir`` (default: a new folder under the shared checkpoint
    folder) ``topics/`` as ``TOPIC_i;term;weight`` lines and
    ``log_likelihood/`` (average training log likelihood per document, EM).
    """
    model, terms, vec = _line_topics(spark, folder, k, algorithm)
    out_dir = out_dir or fresh_dir(spark, "reports", "topics")
    terms = terms.persist()
    write_topic_report(terms, f"{out_dir}/topics")
    ll = TP.average_log_likelihood(model, vec.count())
    spark.createDataFrame([(ll,)], "avg_log_likelihood double").write.mode("overwrite").parquet(
        f"{out_dir}/log_likelihood"
    )
    return terms


def lda_online_topics(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    _, terms, _ = _line_topics(spark, folder, k, "online")
    return terms


# -- trained word vectors -------------------------------------------------------------


def word_vectors_load_or_fit(
    spark: SparkSession,
    folder: str,
    vector_size: int = 100,
    min_count: int = 5,
    model_path: str | None = None,
) -> DataFrame:
    """``(word, vector)`` from a Word2Vec model of the note bodies (lower-cased,
    split on white space), loaded from ``model_path`` when saved there."""
    notes = TX.regex_tokenize(Tables(spark, folder).case_notes.select("body"), "body", "tokens")
    path = model_path or model_dir(spark, "word2vec", folder, ("case_notes",), "regex", vector_size, min_count)
    model = load_or_fit_word2vec(
        spark, path, lambda: E.fit_word2vec(notes, "tokens", vector_size, min_count), vector_size
    )
    return E.vectors_of(model)


def _prepared_note_vectors(spark: SparkSession, folder: str, vector_size: int = 100, min_count: int = 1):
    docs = prepared(spark, folder, "case_notes").persist()
    path = model_dir(spark, "word2vec", folder, ("case_notes", "lexicon_terms"), "prepared", vector_size, min_count)
    model = load_or_fit_word2vec(
        spark, path, lambda: E.fit_word2vec(docs, "tokens", vector_size, min_count), vector_size
    )
    return docs, E.vectors_of(model)


def keyword_neighbour_expansion(spark: SparkSession, folder: str, k_terms: int = 10, k: int = 3) -> DataFrame:
    """``(term, rank, neighbor, cosine)``: three nearest words, in Word2Vec
    space, of each of the notes' top TF-IDF terms."""
    docs, vectors = _prepared_note_vectors(spark, folder)
    top = TM.top_terms(docs, "doc_id", "tokens", k_terms).select(F.col("term").alias("word"))
    near = E.nearest_neighbours(vectors, top, k)
    return near.select(F.col("word").alias("term"), "rank", "neighbor", "cosine")


def keyphrase_neighbour_expansion(
    spark: SparkSession, folder: str, k_phrases: int = 10, k: int = 3, vector_size: int = 100, min_count: int = 1
) -> DataFrame:
    """``(phrase, rank, neighbor, cosine)``: nearest bigrams, in vectors trained
    over each note's bigram sequence, of the notes' top TF-IDF bigrams."""
    tables = Tables(spark, folder)
    notes = TX.regex_tokenize(tables.case_notes.select("note_id", "body"), "body", "tokens")
    notes = TX.remove_stop_words(notes.select("note_id", "tokens"), Lexicon(tables.lexicon_terms), key_cols=("note_id",))
    grams = TX.bigrams(notes, "tokens", "ngrams")
    top = TM.top_terms(grams, "note_id", "ngrams", k_phrases).select(F.col("term").alias("word"))
    path = model_dir(spark, "word2vec", folder, ("case_notes", "lexicon_terms"), "bigrams", vector_size, min_count)
    model = load_or_fit_word2vec(
        spark, path, lambda: E.fit_word2vec(grams, "ngrams", vector_size, min_count), vector_size
    )
    near = E.nearest_neighbours(E.vectors_of(model), top, k)
    return near.select(F.col("word").alias("phrase"), "rank", "neighbor", "cosine")


def keyword_embedding_classifier_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """``(actual, predicted, n, accuracy)``: a decision tree predicting a class
    keyword's category from its trained word vector, on a hash split of the
    keywords."""
    from pyspark.ml.functions import array_to_vector

    docs, vectors = _prepared_note_vectors(spark, folder)
    labelled = labelled_tokens(spark, folder)
    class_terms = TM.top_terms_by_class(TM.class_tfidf(labelled, "note_id", "tokens", "category"), 10)
    examples = E.label_word_vectors(vectors, class_terms)
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    examples = examples.select(
        "word",
        (F.array_position(cats, F.col("category")) - 1).cast("int").alias("label"),
        array_to_vector("vector").alias("features"),
    )
    examples = split_rows(examples, "word").persist()
    model = K.fit_tree(examples.filter(F.col("split") == "train"))
    preds = K.predict(model, examples.filter(F.col("split") == "test"), "word")
    acc = K.accuracy(preds).select("accuracy").scalar()
    return K.confusion_matrix(preds, CATEGORIES).withColumn("accuracy", acc)


def topic_classes(
    spark: SparkSession, folder: str, k: int = 3, algorithm: str = "em", refit_idf: bool = False
) -> DataFrame:
    """``(topic, text, label, category)``: LDA topics of the line corpus,
    each turned into its 20-term pseudo-document and classified by naive
    Bayes trained on the TF-IDF of all labelled notes.

    The topic documents are weighted with the notes' IDF; ``refit_idf``
    instead fits IDF on the topic documents themselves.
    """
    _, terms, _ = _line_topics(spark, folder, k, algorithm, top=20)
    topic_docs = TP.topic_documents(terms, 20)
    labelled = labelled_tokens(spark, folder).persist()
    weighted = TM.tfidf(labelled, "note_id", "tokens").join(labelled.select("note_id", "label"), "note_id")
    train_terms = weighted.select("note_id", "term", F.col("tfidf").alias("w"))
    topic_tokens = topic_docs.select("topic", F.split("text", " ").alias("tokens"))
    counts = K.weighted_terms(topic_tokens, "topic")
    idf_source = topic_tokens if refit_idf else labelled
    idf = TM.inverse_document_frequency(idf_source, "tokens")
    test_terms = counts.join(idf, "term").select(
        F.col("topic").alias("note_id"), "term", (F.col("w") * F.col("idf")).alias("w")
    )
    test_docs = topic_tokens.select(F.col("topic").alias("note_id"), F.lit(-1).alias("label"))
    preds = K.naive_bayes(labelled.select("note_id", "label"), train_terms, test_docs, test_terms, "note_id")
    names = F.element_at(cats_array(), F.col("prediction") + 1)
    classes = preds.select(F.col("note_id").cast("int").alias("topic"), F.col("prediction").alias("label"), names.alias("category"))
    # A row for each topic; what reads it several times must not classify them anew.
    return checkpointed(classes.join(topic_docs, "topic").select("topic", "text", "label", "category"))


def cats_array():
    return F.array(*[F.lit(c) for c in CATEGORIES])


def topic_category_classification(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return topic_classes(spark, folder, k)



LABEL_WORD_VECTORS_SQL = (
    _VECTORS_SQL
    + ",\ntop AS (SELECT * FROM ("
    + "SELECT category, term, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term) AS rank"
    + " FROM (SELECT category, term, max(tfidf) AS score FROM ("
    + r"""
  SELECT p.category, p.term, p.tf * ln((c.n + 1)::DOUBLE / (d.df + 1)::DOUBLE) AS tfidf
  FROM (SELECT category, note_id, t AS term, count(*)::BIGINT AS tf
        FROM (SELECT category, note_id, unnest(tokens) AS t FROM labelled) GROUP BY category, note_id, t) p
  JOIN (SELECT category, term, count(*) AS df FROM (
          SELECT DISTINCT category, note_id, unnest(tokens) AS term FROM labelled) GROUP BY category, term) d
    USING (category, term)
  JOIN (SELECT category, count(*) AS n FROM labelled GROUP BY category) c USING (category))
  GROUP BY category, term)) WHERE rank <= 10)
SELECT t.term AS word, t.category, v.vector FROM top t JOIN vec v ON v.word = t.term
"""
)

NAIVE_BAYES_SQL = (
    _LABELLED_PREP_SQL
    + r"""
docs AS (
  SELECT note_id, category,
         list_position(["""
    + ", ".join("'" + c + "'" for c in CATEGORIES)
    + r"""], category) - 1 AS label,
         CASE WHEN ('0x' || substr(md5('11:' || note_id::VARCHAR), 1, 8))::BIGINT % 100 < 60
              THEN 'train' ELSE 'test' END AS split, tokens
  FROM labelled),
pairs AS (
  SELECT note_id, label, split, t AS term, count(*)::DOUBLE AS tf
  FROM (SELECT note_id, label, split, unnest(tokens) AS t FROM docs) GROUP BY note_id, label, split, t),
n_c AS (SELECT label, count(*) AS n FROM docs WHERE split = 'train' GROUP BY label),
tot AS (SELECT (SELECT count(*) FROM docs WHERE split = 'train') AS n_docs,
               (SELECT count(*) FROM n_c) AS c,
               (SELECT count(DISTINCT term) FROM pairs WHERE split = 'train') AS v),
t_ct AS (SELECT label, term, sum(tf) AS t FROM pairs WHERE split = 'train' GROUP BY label, term),
t_c AS (SELECT label, sum(t) AS tc FROM t_ct GROUP BY label),
test_terms AS (
  SELECT note_id, term, tf FROM pairs
  WHERE split = 'test' AND term IN (SELECT term FROM pairs WHERE split = 'train')),
grid AS (SELECT d.note_id, d.label AS actual, l.label FROM docs d, n_c l WHERE d.split = 'test'),
scored AS (
  SELECT g.note_id, g.actual, g.label,
         ln(n_c.n + 1) - ln(tot.n_docs + tot.c)
         + coalesce(sum(tt.tf * (ln(coalesce(t_ct.t, 0) + 1) - ln(t_c.tc + tot.v))), 0) AS score
  FROM grid g JOIN n_c USING (label) JOIN t_c USING (label) CROSS JOIN tot
  LEFT JOIN test_terms tt ON tt.note_id = g.note_id
  LEFT JOIN t_ct ON t_ct.label = g.label AND t_ct.term = tt.term
  GROUP BY g.note_id, g.actual, g.label, n_c.n, tot.n_docs, tot.c),
pred AS (SELECT note_id, actual, arg_max(label, round(score, 9) * 1000 - label) AS predicted FROM scored
         GROUP BY note_id, actual),
names AS (SELECT ["""
    + ", ".join("'" + c + "'" for c in CATEGORIES)
    + r"""] AS n)
SELECT names.n[actual + 1] AS actual, names.n[predicted + 1] AS predicted, count(*)::BIGINT AS n
FROM pred, names GROUP BY ALL
"""
)
