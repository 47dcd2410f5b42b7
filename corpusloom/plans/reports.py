"""Reports that bring several of the library's jobs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, checkpointed
from corpusloom.functions.lexicon import Lexicon
from corpusloom.operators import classify as K
from corpusloom.operators import concepts as C
from corpusloom.operators import lexical as L
from corpusloom.operators import recommend as R
from corpusloom.operators import terms as TM
from corpusloom.operators import text as TX
from corpusloom.plans.text import labelled_tokens, prepared
from corpusloom.sources.tables import Tables


def keyword_enrichment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's ten keywords with what the lexical database and the concept
    graph know of them: ``(category, rank, term, pos, glosses, synonyms, broader, related)``."""
    t = Tables(spark, folder)
    notes = checkpointed(labelled_tokens(spark, folder).select("note_id", "category", "tokens"))
    keywords = TM.top_terms_by_class(TM.class_tfidf(notes, "note_id", "tokens", "category"), 10)
    keywords = checkpointed(keywords.select("category", "rank", "term"))
    words = keywords.select(F.col("term").alias("word")).distinct()
    pos = L.best_pos(words, t.word_senses).select("word", "pos")

    def listed(df: DataFrame, value: str, *order: str) -> DataFrame:
        """One array of ``value`` for each word, in the given order or else its own."""
        entries = F.sort_array(F.collect_list(F.struct(*order, value)))
        return df.filter(F.col(value).isNotNull()).groupBy("word").agg(F.transform(entries, lambda x: x[value]).alias(value))

    edges = C.concept_edges(t.concept_responses).select(F.col("end").alias("concept"), F.col("start").alias("related")).distinct()
    asked = words.withColumn("concept", F.concat(F.lit("/c/en/"), "word"))
    parts = {
        "glosses": listed(L.word_glosses(words, t.word_senses, t.synsets).withColumnRenamed("gloss", "glosses"), "glosses", "sense_no", "synset_id"),
        "synonyms": listed(L.word_synonyms(words, t.word_senses).join(pos, ["word", "pos"]).withColumnRenamed("synonym", "synonyms"), "synonyms", "rank"),
        "broader": listed(L.broader_words(words, t.word_senses, t.synset_links, t.synsets), "broader"),
        "related": listed(asked.join(edges, "concept"), "related"),
    }
    out = keywords.withColumn("word", F.col("term")).join(pos, "word", "left")
    for name, part in parts.items():
        out = out.join(part, "word", "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))
    return out.select("category", "rank", "term", "pos", *parts)


def bulletin_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """``(source, category, n_terms, probability)``: the note category each bulletin file
    reads most like, by naive Bayes over all labelled notes, ties to the first listed."""
    t = Tables(spark, folder)
    notes = checkpointed(labelled_tokens(spark, folder).select("note_id", "label", "tokens"))
    lines = TX.prepare_corpus(t.note_lines.select("line_id", "source", "text"), Lexicon(t.lexicon_terms), "text", "line_id")
    counts = TM.term_frequencies(lines, "source", "tokens").groupBy("source", "term").agg(F.sum("tf").cast("double").alias("w"))
    scores = K.naive_bayes_scores(
        notes, K.weighted_terms(notes, "note_id"), t.note_lines.select("source").distinct(), checkpointed(counts), "source", train_key="note_id"
    )
    entry = F.struct(F.round("score", 9).alias("key"), (-F.col("label")).alias("low"), "score")
    files = scores.groupBy("source").agg(F.max(entry).alias("best"), F.collect_list("score").alias("scores"), F.first("mass").alias("mass"))
    # Relative to the best score, so that long files do not all vanish.
    total = F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s - F.col("best.score")))
    category = F.element_at(F.array(*map(F.lit, CATEGORIES)), (1 - F.col("best.low")).cast("int"))
    return files.select("source", category.alias("category"), F.col("mass").cast("long").alias("n_terms"), F.least(1 / total, F.lit(1.0)).alias("probability"))


def bulletin_drug_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-rated drugs for the category of each bulletin file:
    ``(source, category, rank, drug_id, name, avg_rating, n_users)``."""
    t = Tables(spark, folder)
    suiting = R.drug_genres(t.drug_catalog).select("drug_id", F.col("genre").alias("category")).filter(F.col("category").isin(*CATEGORIES))
    rated = suiting.join(R.drug_rating_profile(t.drug_ratings, t.drug_catalog), "drug_id").withColumn("key", F.round("avg_rating", 9))
    best = TM.top_k_per_group(rated, ["category"], ["key", "n_users"], ["drug_id"], k)
    return bulletin_category_prediction(spark, folder).select("source", "category").join(F.broadcast(best), "category").select(
        "source", "category", "rank", "drug_id", "name", "avg_rating", "n_users"
    )


def domain_term_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """``(term, rank, note_id, score, n_words)``: the ``k`` notes that say most, by TF-IDF,
    about each gazetteer term, in its own words or those that share a meaning with them."""
    t = Tables(spark, folder)
    lexicon = Lexicon(t.lexicon_terms)
    terms = lexicon.table("gazetteer").select(F.col("key").alias("term"))

    def words_of(texts: DataFrame, text: str) -> DataFrame:
        """``(text, word)``: the distinct tokens of each text."""
        tokens = TX.prepare_corpus(texts.select(text, F.col(text).alias("body")).distinct(), lexicon, "body", text)
        return tokens.select(text, F.explode("tokens").alias("word")).distinct()

    own = checkpointed(words_of(terms, "term"))
    mates = checkpointed(L.synset_mates(own.select("word").distinct(), t.word_senses))
    meant = mates.join(words_of(mates, "mate").withColumnRenamed("word", "other"), "mate").select("word", "other")
    searched = checkpointed(own.union(own.join(meant, "word").select("term", "other")).distinct())

    notes = checkpointed(TM.term_frequencies(prepared(spark, folder, "case_notes"), "doc_id", "tokens"))
    total = t.case_notes.agg(F.count(F.lit(1))).scalar()
    weights = notes.groupBy("term").agg(F.ln((total + 1) / (F.count(F.lit(1)) + 1)).alias("weight"))
    hits = notes.join(weights, "term").select(F.col("term").alias("word"), "doc_id", (F.col("tf") * F.col("weight")).alias("part"))
    found = searched.join(hits, "word").groupBy("term", "doc_id").agg(F.sum("part").alias("score"), F.count(F.lit(1)).cast("int").alias("n_words"))
    found = found.withColumn("key", F.round("score", 9)).filter("key > 0")
    ranked = TM.top_k_per_group(found, ["term"], ["key"], ["doc_id"], k)
    return ranked.select("term", "rank", F.col("doc_id").alias("note_id"), "score", "n_words")
