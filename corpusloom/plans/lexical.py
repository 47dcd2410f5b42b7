"""Lexical-database and concept-graph enrichment jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.functions.lexicon import Lexicon
from corpusloom.operators import concepts as C
from corpusloom.operators import lexical as L
from corpusloom.plans.text import prepared
from corpusloom.sources.tables import Tables


def corpus_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(word)``: distinct prepared terms of the case notes."""
    toks = prepared(spark, folder, "case_notes").select(F.explode_outer("tokens").alias("word"))
    return toks.filter(F.col("word").isNotNull()).distinct()


def gazetteer_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(word)``: distinct gazetteer terms, trimmed and lower-cased."""
    lex = Lexicon(Tables(spark, folder).lexicon_terms)
    return lex.table("gazetteer").select(F.col("key").alias("word"))


def word_pos(spark: SparkSession, folder: str) -> DataFrame:
    return L.word_pos(corpus_words(spark, folder), Tables(spark, folder).word_senses)


def best_pos(spark: SparkSession, folder: str) -> DataFrame:
    return L.best_pos(corpus_words(spark, folder), Tables(spark, folder).word_senses)


def word_glosses(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.word_glosses(corpus_words(spark, folder), t.word_senses, t.synsets)


def word_synonyms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return L.word_synonyms(corpus_words(spark, folder), Tables(spark, folder).word_senses, k)


def word_hypernyms(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return L.word_hypernyms(corpus_words(spark, folder), t.word_senses, t.synset_links, t.synsets, max_depth)


def word_hyponyms(spark: SparkSession, folder: str, max_depth: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return L.word_hyponyms(corpus_words(spark, folder), t.word_senses, t.synset_links, t.synsets, max_depth)


def common_parents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.common_parents(gazetteer_words(spark, folder), t.word_senses, t.synset_links, t.synsets)


def word_distance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return L.word_distance(gazetteer_words(spark, folder), t.word_senses, t.synset_links, t.synsets)


def concept_edge_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    responses = Tables(spark, folder).concept_responses
    return C.search_edges(C.concept_edges(responses), responses, k)


def concept_response_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of skipped responses by reason."""
    return C.skipped_responses(Tables(spark, folder).concept_responses)


_SENSES_SQL = "SELECT lower(word) AS word, pos, synset_id, sense_no FROM word_senses"

WORD_POS_TEMPLATE = "SELECT DISTINCT q.word, s.pos FROM qw q JOIN ({senses}) s USING (word)"

BEST_POS_TEMPLATE = r"""
SELECT word, pos, n_senses FROM (
  SELECT word, pos, n_senses, row_number() OVER (PARTITION BY word ORDER BY n_senses DESC, pos) AS r
  FROM (SELECT q.word, s.pos, count(*)::BIGINT AS n_senses
        FROM qw q JOIN ({senses}) s USING (word) GROUP BY q.word, s.pos)) WHERE r = 1
"""

CONCEPT_EDGE_SEARCH_SQL = r"""
WITH ok AS (
  SELECT TRY(json_extract(body, '$.edges')) AS edges FROM concept_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(json_extract(body, '$.edges')) = 'ARRAY'),
e AS (SELECT unnest(from_json(edges, '["JSON"]')) AS e FROM ok),
edges AS (
  SELECT DISTINCT json_extract_string(e, '$.rel') AS rel, json_extract_string(e, '$.start') AS start,
         json_extract_string(e, '$.end') AS "end", json_extract_string(e, '$.surfaceText') AS surface_text
  FROM e),
req AS (SELECT DISTINCT rel, end_concept AS "end" FROM concept_responses),
r AS (
  SELECT edges.*, row_number() OVER (PARTITION BY rel, "end" ORDER BY start NULLS FIRST,
                                     surface_text NULLS FIRST) AS rank
  FROM edges JOIN req USING (rel, "end"))
SELECT rel, "end", rank::INTEGER AS rank, start, surface_text FROM r WHERE rank <= 10
"""


def _query_words_sql() -> str:
    from corpusloom.plans.text import PREPARE_NOTES_SQL

    return (
        "WITH prep AS ("
        + PREPARE_NOTES_SQL
        + """),
qw AS (SELECT DISTINCT unnest(tokens) AS word FROM prep),
s AS ("""
        + _SENSES_SQL
        + """),
mine AS (SELECT qw.word, s.pos, s.synset_id, s.sense_no FROM qw JOIN s USING (word))"""
    )


_LINKS_SQL = r"""
links AS (SELECT DISTINCT child_id, parent_id FROM synset_links
          WHERE parent_id IN (SELECT synset_id FROM synsets))"""

WORD_POS_SQL = _query_words_sql() + "\nSELECT DISTINCT word, pos FROM mine\n"

BEST_POS_SQL = (
    _query_words_sql()
    + r""",
c AS (SELECT word, pos, count(*)::BIGINT AS n_senses FROM mine GROUP BY word, pos),
r AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n_senses DESC, pos) AS k FROM c)
SELECT word, pos, n_senses FROM r WHERE k = 1
"""
)

WORD_GLOSSES_SQL = (
    _query_words_sql()
    + r""",
c AS (SELECT word, pos, count(*) AS n FROM mine GROUP BY word, pos),
main AS (SELECT word, pos FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, pos) AS k FROM c) WHERE k = 1),
g AS (SELECT m.word, m.pos, m.synset_id, min(m.sense_no)::INTEGER AS sense_no
      FROM mine m JOIN main USING (word, pos) GROUP BY m.word, m.pos, m.synset_id)
SELECT g.word, g.pos, g.synset_id, g.sense_no, y.gloss FROM g LEFT JOIN synsets y USING (synset_id)
"""
)

WORD_SYNONYMS_SQL = (
    _query_words_sql()
    + r""",
cand AS (
  SELECT m.word, m.pos, o.word AS synonym, min(m.sense_no) AS key
  FROM mine m JOIN s o ON o.synset_id = m.synset_id WHERE o.word <> m.word
  GROUP BY m.word, m.pos, o.word),
r AS (SELECT *, row_number() OVER (PARTITION BY word, pos ORDER BY key, synonym) AS rank FROM cand)
SELECT word, pos, rank::INTEGER AS rank, synonym FROM r WHERE rank <= 10
"""
)


def _walk_sql(upward: bool) -> str:
    nxt, cur = ("parent_id", "child_id") if upward else ("child_id", "parent_id")
    return (
        _query_words_sql().replace("WITH prep AS", "WITH RECURSIVE prep AS", 1)
        + ","
        + _LINKS_SQL
        + rf""",
start AS (SELECT DISTINCT word, synset_id FROM mine),
walk(word, synset_id, depth) AS (
  SELECT word, synset_id, 0 FROM start
  UNION
  SELECT w.word, l.{nxt}, w.depth + 1 FROM walk w JOIN links l ON l.{cur} = w.synset_id WHERE w.depth < 60),
best AS (SELECT word, synset_id, min(depth) AS depth FROM walk GROUP BY word, synset_id)
SELECT b.word, b.synset_id, b.depth::INTEGER AS depth FROM best b
WHERE NOT EXISTS (SELECT 1 FROM start s2 WHERE s2.word = b.word AND s2.synset_id = b.synset_id)
"""
    )


WORD_HYPERNYMS_SQL = _walk_sql(True)
WORD_HYPONYMS_SQL = _walk_sql(False)

_GAZETTEER_ANCESTORS_SQL = (
    "WITH RECURSIVE qw AS (SELECT DISTINCT lower(trim(term)) AS word FROM lexicon_terms "
    "WHERE list = 'gazetteer' AND lower(trim(term)) <> ''),\ns AS ("
    + _SENSES_SQL
    + "),\nmine AS (SELECT qw.word, s.synset_id FROM qw JOIN s USING (word)),"
    + _LINKS_SQL
    + r""",
walk(word, synset_id, depth) AS (
  SELECT DISTINCT word, synset_id, 0 FROM mine
  UNION
  SELECT w.word, l.parent_id, w.depth + 1 FROM walk w JOIN links l ON l.child_id = w.synset_id WHERE w.depth < 60),
anc AS (SELECT word, synset_id, min(depth) AS hops FROM walk GROUP BY word, synset_id),
shared AS (
  SELECT a.word AS a, b.word AS b, a.synset_id AS parent, a.hops AS hops_a, b.hops AS hops_b,
         a.hops + b.hops AS total
  FROM anc a JOIN anc b ON a.synset_id = b.synset_id AND a.word < b.word),
cp AS (SELECT * FROM shared WHERE total = (SELECT min(total) FROM shared s2 WHERE s2.a = shared.a AND s2.b = shared.b))"""
)

COMMON_PARENTS_SQL = (
    _GAZETTEER_ANCESTORS_SQL
    + "\nSELECT a, b, parent, hops_a::INTEGER AS hops_a, hops_b::INTEGER AS hops_b FROM cp\n"
)

WORD_DISTANCE_SQL = (
    _GAZETTEER_ANCESTORS_SQL
    + r""",
nodes AS (SELECT synset_id FROM synsets UNION SELECT child_id FROM links),
roots AS (SELECT synset_id FROM nodes WHERE synset_id NOT IN (SELECT child_id FROM links)),
down(synset_id, depth) AS (
  SELECT synset_id, 0 FROM roots
  UNION
  SELECT l.child_id, d.depth + 1 FROM down d JOIN links l ON l.parent_id = d.synset_id WHERE d.depth < 60),
r AS (SELECT synset_id, min(depth) + 1 AS r FROM down GROUP BY synset_id),
best AS (
  SELECT a, b, min(total / (total + coalesce(r.r, 1))) AS distance
  FROM cp LEFT JOIN r ON r.synset_id = cp.parent GROUP BY a, b),
pairs AS (SELECT x.word AS a, y.word AS b FROM qw x JOIN qw y ON x.word < y.word)
SELECT p.a, p.b, coalesce(best.distance, 1.0)::DOUBLE AS distance FROM pairs p LEFT JOIN best USING (a, b)
"""
)
