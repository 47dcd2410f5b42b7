"""Knowledge-graph jobs: axiom sets from the corpus, ratings and definitions,
and their export as OWL/XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, SPLIT_SEED, TRAIN_SHARE, checkpointed, fresh_dir
from corpusloom.functions.lexicon import Lexicon
from corpusloom.functions.text import clean_text, split_ws_runs
from corpusloom.operators import ontology as O
from corpusloom.operators import recommend as R
from corpusloom.operators.factors import recommend_top_k
from corpusloom.operators.reasoning import contradictions, inferences
from corpusloom.operators import text as TX
from corpusloom.plans import models, ratings
from corpusloom.sources.corpus import labelled_notes, train_test_split
from corpusloom.sources.tables import Tables

ONTOLOGY_IRI = "http://example.org/corpusloom/ontology"


def schema_axioms(spark: SparkSession, folder: str) -> DataFrame:
    return O.schema_axioms(Tables(spark, folder).ontology_specs)


def _categories(tables) -> DataFrame:
    return labelled_notes(tables.case_notes, CATEGORIES).select("category").distinct()


def category_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    return O.category_taxonomy(_categories(Tables(spark, folder)))


def term_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """Each lemma of a training note as an individual of its category."""
    tables = Tables(spark, folder)
    notes = train_test_split(labelled_notes(tables.case_notes, CATEGORIES), "note_id", SPLIT_SEED, TRAIN_SHARE)
    train = notes.filter(F.col("split") == "train").select(
        "note_id", "category", split_ws_runs(clean_text("body")).alias("tokens")
    )
    lemmas = TX.lemmatize(train, Lexicon(tables.lexicon_terms), "tokens", "lemmas", key_cols=("note_id",))
    return O.term_individuals(lemmas.select("category", "lemmas"))


def genre_facts(tables) -> DataFrame:
    """``(s, p, o)``: drug entity ``hasGenre`` genre."""
    genres = R.drug_genres(tables.drug_catalog)
    names = R.drug_entity_names(tables.drug_catalog)
    return genres.join(names, "drug_id").select(
        F.col("entity").alias("s"), F.lit("hasGenre").alias("p"), F.col("genre").alias("o")
    )


def property_axioms(spark: SparkSession, folder: str) -> DataFrame:
    return O.property_axioms(genre_facts(Tables(spark, folder)))


def recommendation_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The graph of each user's five best-rated drugs (stand-in recommendations)."""
    tables = Tables(spark, folder)
    recs = R.best_rated(tables.drug_ratings, 5)
    return O.recommendation_graph(recs, tables.drug_catalog, R.drug_genres(tables.drug_catalog))


def topic_graph(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Topic individuals of the line corpus, linked to their top words, each
    word asserted in its topic's predicted category."""
    return O.topic_graph(models.topic_classes(spark, folder, k))


def topic_link_axioms(spark: SparkSession, folder: str) -> DataFrame:
    """The ``hasTopic`` links of top words, with the property's domain and range
    axioms; each note category stands in for a topic."""
    topics = models.topic_documents(spark, folder)
    place = F.array_position(F.array(*map(F.lit, CATEGORIES)), F.col("category")) - 1
    return O.topic_links(O.topic_words(topics.withColumn("topic", place)))


def merged_axioms(spark: SparkSession, folder: str) -> DataFrame:
    return O.merge_axioms(
        schema_axioms(spark, folder),
        category_taxonomy(spark, folder),
        term_individuals(spark, folder),
        property_axioms(spark, folder),
        recommendation_graph(spark, folder),
    )


def ontology_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Individuals of the merged ontology that belong to two disjoint classes; none if it is consistent."""
    return contradictions(checkpointed(merged_axioms(spark, folder)))


def ontology_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships and links that the merged ontology implies without stating them."""
    return inferences(checkpointed(merged_axioms(spark, folder)))


def declared_entities(spark: SparkSession, folder: str) -> DataFrame:
    return O.declared_entities(merged_axioms(spark, folder))


def _export(axioms: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    spark = axioms.sparkSession
    path = out_dir or fresh_dir(spark, "exports", name)
    full = O.merge_axioms(axioms, O.declared_entities(axioms)).persist()
    summary = O.write_owl_xml(full, ONTOLOGY_IRI, path)
    return summary.withColumn("path", F.concat(F.lit(path + "/shard="), F.col("shard").cast("string")))


def owl_xml_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merged axioms plus declarations as OWL/XML shards; ``(shard, axioms, path)``."""
    return _export(merged_axioms(spark, folder), out_dir, "owl")


def corpus_ontology(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return O.merge_axioms(
        schema_axioms(spark, folder),
        category_taxonomy(spark, folder),
        term_individuals(spark, folder),
        topic_graph(spark, folder, k),
    )


def corpus_ontology_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Categories, training-note terms, classified topics and schema axioms as OWL/XML."""
    return _export(corpus_ontology(spark, folder), out_dir, "corpus-owl")


def recommendation_ontology_export(
    spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 3
) -> DataFrame:
    """The full application: the corpus ontology, genre facts and each personal
    user's recommendation graph, exported as OWL/XML. Returns, per personal
    user, how many of the corpus's topic classes are among the genres of the
    user's five recommended drugs: ``(user_id, matched, percent)``."""
    tables = Tables(spark, folder)
    factors, _, personal = ratings.fitted_factors(spark, folder)
    recs = recommend_top_k(factors, personal, 5).persist()
    genres = R.drug_genres(tables.drug_catalog)
    topics = models.topic_classes(spark, folder, k).persist()
    axioms = O.merge_axioms(
        corpus_ontology_from(spark, folder, topics),
        O.property_axioms(genre_facts(tables)),
        O.recommendation_graph(recs, tables.drug_catalog, genres),
    )
    _export(axioms, out_dir, "recommendation-owl").collect()
    user_genres = R.recommended_genres(recs.select("user_id", "rank", "drug_id"), genres)
    return R.genre_match_share(user_genres, topics.select("category"))


def corpus_ontology_from(spark: SparkSession, folder: str, topics: DataFrame) -> DataFrame:
    return O.merge_axioms(
        schema_axioms(spark, folder),
        category_taxonomy(spark, folder),
        term_individuals(spark, folder),
        O.topic_graph(topics),
    )


# -- DuckDB statements of the exactly defined axiom sets ---------------------------------

_CATS = ", ".join("'" + c + "'" for c in CATEGORIES)
_NULLS = "NULL::VARCHAR[] AS members, NULL::VARCHAR AS lang"


def _axiom_sql(kind: str, subject: str, prop: str, obj: str, source: str) -> str:
    return (
        f"SELECT '{kind}' AS kind, {subject}::VARCHAR AS subject, {prop}::VARCHAR AS property, "
        f"{obj}::VARCHAR AS object, {_NULLS} FROM {source}"
    )


SCHEMA_AXIOMS_SQL = r"""
SELECT DISTINCT CASE WHEN kind = 'ObjectSomeValuesFrom' THEN 'SubClassOf' ELSE kind END AS kind,
       subject, property, object,
       CASE WHEN kind = 'DisjointClasses' THEN list_sort(list_distinct(members)) ELSE members END AS members,
       lang
FROM ontology_specs
"""

_CATEGORIES_CTE = (
    "cats AS (SELECT DISTINCT category FROM (SELECT split_part(path, '/', len(string_split(path, '/')) - 1)"
    f" AS category FROM case_notes) WHERE category IN ({_CATS}))"
)

CATEGORY_TAXONOMY_SQL = (
    "WITH "
    + _CATEGORIES_CTE
    + "\n"
    + "\nUNION\n".join(
        [
            _axiom_sql("SubClassOf", "category || '_Description'", "NULL", "'Description'", "cats"),
            _axiom_sql("ObjectPropertyAssertion", "category", "'hasDescription'", "category || '_Description'", "cats"),
            _axiom_sql("ObjectPropertyDomain", "NULL", "'hasDescription'", "category", "cats"),
            _axiom_sql("ObjectPropertyRange", "NULL", "'hasDescription'", "category || '_Description'", "cats"),
        ]
    )
)


def _term_individuals_sql() -> str:
    from corpusloom.plans.text import _resolve_sql

    return (
        rf"""
WITH notes AS (
  SELECT note_id AS doc_id, split_part(path, '/', len(string_split(path, '/')) - 1) AS category,
         regexp_extract_all(replace(regexp_replace(body, '[^A-Za-z \t\n\r\f\v:]', ' ', 'g'), ':', ''),
                            '[^ \t\n\r\f\v]+') AS toks
  FROM case_notes
  WHERE ('0x' || substr(md5('11:' || note_id::VARCHAR), 1, 8))::BIGINT % 100 < 60),
train AS (SELECT * FROM notes WHERE category IN ({_CATS})),
tok AS (SELECT doc_id, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos FROM train),"""
        + _resolve_sql("tok")
        + ",\npairs AS (SELECT DISTINCT r.lemma, t.category FROM resolved r JOIN train t USING (doc_id))\n"
        + _axiom_sql("ClassAssertion", "lemma", "NULL", "category", "pairs")
    )


TERM_INDIVIDUALS_SQL = _term_individuals_sql()


def _property_axioms_sql() -> str:
    from corpusloom.plans.ratings import DRUG_GENRES_SQL

    return (
        "WITH g AS ("
        + DRUG_GENRES_SQL
        + """),
facts AS (SELECT DISTINCT replace(replace(c.name, ':', ''), ' ', '_') AS s, 'hasGenre' AS p, g.genre AS o
          FROM g JOIN drug_catalog c USING (drug_id))
"""
        + "\nUNION\n".join(
            [
                _axiom_sql("ObjectPropertyDomain", "NULL", "p", "s", "facts"),
                _axiom_sql("ObjectPropertyRange", "NULL", "p", "o", "facts"),
                _axiom_sql("ObjectPropertyAssertion", "s", "p", "o", "facts"),
            ]
        )
    )


PROPERTY_AXIOMS_SQL = _property_axioms_sql()


def _recommendation_graph_sql() -> str:
    from corpusloom.plans.ratings import DRUG_GENRES_SQL

    return (
        r"""
WITH best AS (
  SELECT user_id, drug_id, max(rating) AS best FROM drug_ratings
  WHERE rating > 0 AND rating <= 5 GROUP BY user_id, drug_id),
recs AS (
  SELECT * FROM (
    SELECT user_id, drug_id, row_number() OVER (PARTITION BY user_id ORDER BY best DESC, drug_id) AS rank
    FROM best) WHERE rank <= 5),
base AS (
  SELECT DISTINCT 'User_' || r.user_id::VARCHAR AS u, replace(replace(c.name, ':', ''), ' ', '_') AS e,
         r.drug_id::VARCHAR AS i, r.drug_id
  FROM recs r JOIN drug_catalog c USING (drug_id)),
g AS ("""
        + DRUG_GENRES_SQL
        + """),
bg AS (SELECT base.*, g.genre FROM base JOIN g USING (drug_id))
"""
        + "\nUNION\n".join(
            [
                _axiom_sql("ClassAssertion", "u", "NULL", "'User'", "base"),
                _axiom_sql("ClassAssertion", "e", "NULL", "'Drug'", "base"),
                _axiom_sql("ClassAssertion", "i", "NULL", "'DrugID'", "base"),
                _axiom_sql("ObjectPropertyAssertion", "u", "'hasRecommendedDrug'", "e", "base"),
                _axiom_sql("ObjectPropertyAssertion", "e", "'hasID'", "i", "base"),
                _axiom_sql("ClassAssertion", "genre", "NULL", "'Genre'", "bg"),
                _axiom_sql("ObjectPropertyAssertion", "e", "'hasGenre'", "genre", "bg"),
                _axiom_sql("ObjectPropertyAssertion", "u", "'hasRecommendedGenre'", "genre", "bg"),
            ]
        )
    )


RECOMMENDATION_GRAPH_SQL = _recommendation_graph_sql()

MERGED_AXIOMS_SQL = "\nUNION\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        SCHEMA_AXIOMS_SQL,
        CATEGORY_TAXONOMY_SQL,
        TERM_INDIVIDUALS_SQL,
        PROPERTY_AXIOMS_SQL,
        RECOMMENDATION_GRAPH_SQL,
    )
)

DECLARED_ENTITIES_SQL = (
    "WITH m AS ("
    + MERGED_AXIOMS_SQL
    + r"""),
uses AS (
  SELECT subject AS name, 'Class' AS type FROM m WHERE kind = 'SubClassOf'
  UNION SELECT object, 'Class' FROM m WHERE kind = 'SubClassOf'
  UNION SELECT object, 'Class' FROM m
        WHERE kind IN ('ClassAssertion', 'ObjectPropertyDomain', 'ObjectPropertyRange', 'DataPropertyDomain')
  UNION SELECT unnest(members), 'Class' FROM m WHERE kind = 'DisjointClasses'
  UNION SELECT property, 'ObjectProperty' FROM m
        WHERE kind IN ('ObjectPropertyDomain', 'ObjectPropertyRange', 'InverseObjectProperties',
                       'SubObjectPropertyOf', 'FunctionalObjectProperty', 'TransitiveObjectProperty',
                       'ObjectPropertyAssertion')
           OR (kind = 'SubClassOf' AND property IS NOT NULL)
  UNION SELECT object, 'ObjectProperty' FROM m WHERE kind IN ('InverseObjectProperties', 'SubObjectPropertyOf')
  UNION SELECT property, 'DataProperty' FROM m WHERE kind IN ('DataPropertyDomain', 'DataPropertyRange')
  UNION SELECT subject, 'NamedIndividual' FROM m WHERE kind IN ('ClassAssertion', 'ObjectPropertyAssertion')
  UNION SELECT object, 'NamedIndividual' FROM m WHERE kind = 'ObjectPropertyAssertion'
  UNION SELECT subject, object FROM m WHERE kind = 'Declaration')
SELECT DISTINCT 'Declaration' AS kind, name AS subject, NULL::VARCHAR AS property, type AS object,
       NULL::VARCHAR[] AS members, NULL::VARCHAR AS lang
FROM uses WHERE name IS NOT NULL
"""
)
