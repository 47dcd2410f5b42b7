"""Term statistics: counts, document frequency, TF-IDF, vocabularies, rankings.

Per-document term frequencies are computed inside each row (sort and
run-length count of the token array), so the only shuffles are the ones the
statistic needs: one by term for document frequency, with map-side partial
aggregation, and a join by term to attach it. Hot terms are handled by
partial aggregation and by the adaptive planner's skew-join splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.config import checkpointed
from corpusloom.functions.text import inline_runs, split_on_space, with_run_lengths


def word_count(lines: DataFrame, text: str = "text", keep_empty: bool = False) -> DataFrame:
    """``(word, n)``: occurrences of each word split at single spaces."""
    words = lines.select(F.explode_outer(split_on_space(text, keep_empty)).alias("word"))
    words = words.filter(F.col("word").isNotNull())
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_frequencies(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """``(key, term, tf)``: one row per document and distinct term, no shuffle."""
    return inline_runs(with_run_lengths(docs.select(key, tokens), tokens, "__runs"), [key], "__runs")


def document_count(docs: DataFrame) -> Column:
    """Number of documents as a scalar subquery (empty documents included)."""
    return docs.select(F.count(F.lit(1)).cast("long")).scalar()


def document_frequency(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(term, df)``: documents containing each term."""
    terms = docs.select(F.explode_outer(F.array_distinct(tokens)).alias("term"))
    terms = terms.filter(F.col("term").isNotNull())
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def idf_expr(n_docs: Column, df: Column) -> Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    return F.ln((n_docs + 1).cast("double") / (df + 1).cast("double"))


def inverse_document_frequency(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(term, df, idf)`` over all documents of ``docs``."""
    n_docs = document_count(docs)
    return document_frequency(docs, tokens).select(
        "term", "df", idf_expr(n_docs, F.col("df")).alias("idf")
    )


def tfidf(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """``(key, term, tf, tfidf)``: raw count times IDF, not normalised."""
    pairs = term_frequencies(docs, key, tokens)
    idf = inverse_document_frequency(docs, tokens)
    return pairs.join(idf, "term").select(
        key, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def top_terms(
    docs: DataFrame,
    key: str,
    tokens: str = "tokens",
    k: int = 20,
    score_mode: str = "max",
    term_name: str = "term",
) -> DataFrame:
    """``(rank, term, score)``: the corpus's ``k`` most distinctive terms.

    ``score_mode='max'`` scores a term by its largest tf*idf over documents;
    ``'last'`` by tf*idf in the containing document with the highest key.
    Because idf is constant per term, both reduce to one aggregate per term.
    """
    if score_mode not in ("max", "last"):
        raise ValueError("score_mode must be 'max' or 'last'")
    pairs = term_frequencies(docs, key, tokens)
    tf_pick = F.max("tf") if score_mode == "max" else F.max_by("tf", key)
    per_term = pairs.groupBy("term").agg(F.count(F.lit(1)).alias("df"), tf_pick.alias("tf"))
    scored = per_term.select(
        "term", (F.col("tf") * idf_expr(document_count(docs), F.col("df"))).alias("score")
    ).withColumn("score_key", score_key("score"))
    return rank_top(scored, ["score_key"], ["term"], k).select(
        "rank", F.col("term").alias(term_name), "score"
    )


def score_key(score: str) -> Column:
    """Scores rounded to 9 decimals for ranking: products of logarithms that
    are equal in exact arithmetic (``2 ln 3`` and ``ln 9``) then tie, and the
    tie is broken by the stated secondary key rather than by rounding noise."""
    return F.round(F.col(score), 9)


def rank_top(df: DataFrame, desc_cols: Sequence[str], asc_cols: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by the given order, numbered from 1.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k
    rows); the numbering then runs over those k rows only.
    """
    order = [F.col(c).desc() for c in desc_cols] + [F.col(c).asc() for c in asc_cols]
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], desc_cols: Sequence[str], asc_cols: Sequence[str], k: int
) -> DataFrame:
    """The first ``k`` rows per group, numbered from 1 in column ``rank``.

    A ranking filter over a window is planned with a partial per-task limit
    before the shuffle, so a hot group sends at most k rows per task.
    """
    order = [F.col(c).desc() for c in desc_cols] + [F.col(c).asc() for c in asc_cols]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def dense_index(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows 0, 1, 2, ... in the given total order, distributed.

    The rows are range-partitioned and sorted, each row takes its position in
    its partition, and a small table of per-partition offsets (one row per
    partition) is broadcast back. No step gathers the rows into one task.
    The sorted table is checkpointed so that both uses see the same layout.
    """
    ranked = df.orderBy(*order)
    ranked = ranked.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__local",
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33),
    )
    ranked = checkpointed(ranked)
    sizes = ranked.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (
        ranked.join(F.broadcast(offsets), "__pid")
        .withColumn(name, F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off")
    )


def build_vocabulary(
    docs: DataFrame, tokens: str = "tokens", size: int | None = None, min_df: int = 1
) -> DataFrame:
    """``(term, term_id, tf, df)``: terms with ``df >= min_df`` ranked by total
    frequency (descending), then term; ``term_id`` is the 0-based rank."""
    stats = (
        inline_runs(with_run_lengths(docs.select(tokens), tokens, "__runs"), [], "__runs")
        .groupBy("term")
        .agg(F.sum("tf").alias("tf"), F.count(F.lit(1)).alias("df"))
        .filter(F.col("df") >= min_df)
    )
    if size is not None:
        stats = stats.orderBy(F.col("tf").desc(), F.col("term").asc()).limit(size)
    return dense_index(stats, [F.col("tf").desc(), F.col("term").asc()], "term_id").select(
        "term", F.col("term_id").cast("int"), "tf", "df"
    )


def count_vectors(docs: DataFrame, key: str, vocab: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(key, term_id, tf)``: the document-term count matrix in long form."""
    pairs = term_frequencies(docs, key, tokens)
    return pairs.join(vocab.select("term", "term_id"), "term").select(key, "term_id", "tf")


def corpus_summary(docs: DataFrame, key: str, tokens: str = "tokens") -> DataFrame:
    """One row: documents, distinct terms, tokens and distinct document-term pairs."""
    per_doc = docs.select(
        F.size(tokens).cast("long").alias("n_tok"),
        F.size(F.array_distinct(tokens)).cast("long").alias("n_pairs"),
    )
    sizes = per_doc.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("long").alias("n_doc_terms"),
    )
    n_terms = docs.select(F.explode(tokens).alias("t")).agg(
        F.count_distinct("t").alias("n_terms")
    ).scalar()
    return sizes.select("n_docs", n_terms.cast("long").alias("n_terms"), "n_tokens", "n_doc_terms")


def class_tfidf(labelled: DataFrame, key: str, tokens: str = "tokens", group: str = "category") -> DataFrame:
    """``(group, key, term, tf, tfidf)`` with N and df taken within each group.

    Per-group document counts are bounded by the number of groups, so they
    are broadcast; df is aggregated by ``(group, term)``.
    """
    pairs = inline_runs(
        with_run_lengths(labelled.select(group, key, tokens), tokens, "__runs"), [group, key], "__runs"
    )
    n_per_group = labelled.groupBy(group).agg(F.count(F.lit(1)).alias("n_docs"))
    df = pairs.groupBy(group, "term").agg(F.count(F.lit(1)).alias("df"))
    weighted = pairs.join(df, [group, "term"]).join(F.broadcast(n_per_group), group)
    return weighted.select(
        group,
        key,
        "term",
        "tf",
        (F.col("tf") * idf_expr(F.col("n_docs"), F.col("df"))).alias("tfidf"),
    )


def top_terms_by_class(weighted: DataFrame, k: int = 10, group: str = "category") -> DataFrame:
    """``(group, rank, term, score)``: per group, the ``k`` terms with the
    highest tf-idf (largest over the group's documents), ties by term."""
    scores = weighted.groupBy(group, "term").agg(F.max("tfidf").alias("score"))
    scores = scores.withColumn("score_key", score_key("score"))
    return top_k_per_group(scores, [group], ["score_key"], ["term"], k).select(
        group, "rank", "term", "score"
    )
