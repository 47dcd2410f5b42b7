"""Topic models over term-count vectors, and their term tables."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.operators.em_topics import EmTopics, fit_em
from corpusloom.operators.terms import dense_index, top_k_per_group

ALGORITHMS = ("em", "online")


def count_vectorize(docs: DataFrame, tokens: str = "tokens", out: str = "counts", train: DataFrame | None = None):
    """``(model, docs + out)``: sparse count vectors over every term of ``train``
    (default: the documents themselves). The vocabulary is part of the model."""
    cv = CountVectorizer(inputCol=tokens, outputCol=out, minDF=1.0, vocabSize=1 << 30)
    model = cv.fit(train if train is not None else docs)
    return model, model.transform(docs)


def vocabulary_table(spark: SparkSession, cv_model) -> DataFrame:
    """``(term_index, term)`` of a fitted count vectorizer's vocabulary."""
    rows = list(enumerate(cv_model.vocabulary))
    return spark.createDataFrame(rows, "term_index int, term string")


def fit_lda(
    vectors: DataFrame,
    k: int = 20,
    algorithm: str = "em",
    max_iter: int = 20,
    seed: int = 42,
    features: str = "counts",
):
    """Fit LDA by expectation-maximisation (``em``) or online variational Bayes
    (``online``, mini-batch fraction ``min(1, 0.05 + 1/N)``). Any other
    algorithm name is an error."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown LDA algorithm {algorithm!r}; use 'em' or 'online'")
    if algorithm == "em":
        return fit_em(vectors, k, max_iter, seed, features)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer=algorithm, featuresCol=features, checkpointInterval=10)
    n_docs = vectors.count()
    lda = lda.setSubsamplingRate(min(1.0, 0.05 + 1.0 / max(1, n_docs))).setOptimizeDocConcentration(False)
    return lda.fit(vectors.select(features))


def topic_terms(model, vocab: DataFrame, top: int | None = None) -> DataFrame:
    """``(topic, rank, term, weight)``: every vocabulary term of every topic
    (or its ``top`` heaviest), weights normalised to sum to 1 over the
    listed terms, rank 1 = heaviest (ties by term)."""
    if isinstance(model, EmTopics):
        places = model.counts.select("term_index", F.posexplode("topics").alias("topic", "w"))
    else:
        described = model.describeTopics(maxTermsPerTopic=max(1, top if top is not None else vocab.count()))
        places = described.select(F.col("topic").cast("int"), F.inline(F.arrays_zip("termIndices", "termWeights")))
        places = places.toDF("topic", "term_index", "w")
    named = places.join(vocab, "term_index").select("topic", "term", "w")
    if top is not None:
        ranked = top_k_per_group(named, ["topic"], ["w"], ["term"], top)
    else:
        # Every topic lists the same terms, so the place in the whole order tells the place in the topic.
        ranked = dense_index(named, [F.col("topic"), F.col("w").desc(), F.col("term")], "place")
        ranked = ranked.withColumn("rank", (F.col("place") % vocab.count() + 1).cast("int"))
    total = F.broadcast(ranked.groupBy("topic").agg(F.sum("w").alias("total")))
    return ranked.join(total, "topic").select("topic", "rank", "term", (F.col("w") / F.col("total")).alias("weight"))


def average_log_likelihood(model, n_docs: int) -> float | None:
    """Training log likelihood per document (EM models only)."""
    if isinstance(model, EmTopics):
        return model.log_likelihood / max(1, n_docs)
    return None


def topic_documents(topic_terms: DataFrame, k: int = 20, topic: str = "topic") -> DataFrame:
    """``(topic, text)``: each topic's ``k`` heaviest terms joined by spaces."""
    top = top_k_per_group(topic_terms.withColumn("__w", F.round("weight", 12)), [topic], ["__w"], ["term"], k)
    grouped = top.groupBy(topic).agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t"))
    return grouped.select(topic, F.array_join(F.transform("t", lambda e: e["term"]), " ").alias("text"))
