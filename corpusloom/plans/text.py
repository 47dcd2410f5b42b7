"""Text and term-weighting jobs over the note tables.

Each job takes a Spark session and the folder holding the tables, and
returns a DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over the same tables and are used as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, checkpointed, fresh_dir
from corpusloom.functions import text as T
from corpusloom.functions.hashing import hashed_counts
from corpusloom.functions.lexicon import Lexicon
from corpusloom.operators import terms as TM
from corpusloom.operators import text as TX
from corpusloom.sources.corpus import corpus, labelled_notes
from corpusloom.sources.sinks import write_term_counts
from corpusloom.sources.tables import Tables


def prepared(spark: SparkSession, folder: str, source: str = "note_lines") -> DataFrame:
    """``(doc_id, tokens)``: the shared front end over a note table."""
    tables = Tables(spark, folder)
    return TX.prepare_corpus(corpus(tables, source), Lexicon(tables.lexicon_terms))


def labelled_tokens(spark: SparkSession, folder: str, categories=CATEGORIES) -> DataFrame:
    """``(note_id, category, label, tokens)`` for notes of the listed categories."""
    tables = Tables(spark, folder)
    notes = labelled_notes(tables.case_notes, categories)
    return TX.prepare_corpus(notes, Lexicon(tables.lexicon_terms), "body", "note_id").select(
        "note_id", "category", "label", "tokens"
    )


# -- corpus-level reports ---------------------------------------------------


def word_count_report(
    spark: SparkSession, folder: str, keep_empty: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Word counts of the line corpus split on single spaces, written as
    ``(word,count)`` text part files to ``out_dir`` (default: a new folder
    under the shared checkpoint folder)."""
    counts = TM.word_count(Tables(spark, folder).note_lines, "text", keep_empty)
    write_term_counts(counts, out_dir or fresh_dir(spark, "reports", "word_counts"))
    return counts


WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM note_lines)
WHERE word <> ''
GROUP BY word
"""


def tfidf_keyword_report(
    spark: SparkSession, folder: str, k: int = 20, score_mode: str = "max"
) -> DataFrame:
    """The corpus's ``k`` most distinctive space-separated terms by TF-IDF."""
    lines = Tables(spark, folder).note_lines.select(
        "line_id", T.split_on_space("text").alias("tokens")
    )
    return TM.top_terms(lines, "line_id", "tokens", k, score_mode)


TFIDF_KEYWORDS_SQL = r"""
WITH docs AS (
  SELECT line_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS toks FROM note_lines),
n AS (SELECT count(*) AS n FROM docs),
pairs AS (
  SELECT line_id, t AS term, count(*) AS tf
  FROM (SELECT line_id, unnest(toks) AS t FROM docs) GROUP BY line_id, t),
per_term AS (SELECT term, count(*) AS df, max(tf) AS tf FROM pairs GROUP BY term),
scored AS (SELECT term, tf * ln((n.n + 1)::DOUBLE / (df + 1)::DOUBLE) AS score FROM per_term, n)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, term))::INTEGER AS rank, term, score
FROM scored ORDER BY round(score, 9) DESC, term LIMIT 20
"""


# -- row-level text transforms ----------------------------------------------


def clean_text(spark: SparkSession, folder: str, alphabet: str = "ascii") -> DataFrame:
    lines = Tables(spark, folder).note_lines.select("line_id", "text")
    return TX.clean_text(lines, "text", alphabet)


CLEAN_TEXT_SQL = r"""
SELECT line_id, replace(regexp_replace(text, '[^A-Za-z \t\n\r\f\v:]', ' ', 'g'), ':', '') AS text
FROM note_lines
"""


def tokenize_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).note_lines.select("line_id", "text")
    return TX.tokenize(lines, "text", "tokens").select("line_id", "tokens")


TOKENIZE_LOWERCASE_SQL = r"""
WITH s AS (
  SELECT line_id, lower(text) AS t, string_split_regex(lower(text), '[ \t\n\r\f\v]') AS parts
  FROM note_lines),
l AS (
  SELECT line_id, t, parts,
         list_max(list_filter(range(1, len(parts) + 1), lambda i: parts[i] <> '')) AS last_kept
  FROM s)
SELECT line_id,
       CASE WHEN t = '' THEN ['']
            WHEN last_kept IS NULL THEN []::VARCHAR[]
            ELSE parts[1:last_kept] END AS tokens
FROM l
"""


def regex_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).note_lines.select("line_id", "text")
    return TX.regex_tokenize(lines, "text", "tokens").select("line_id", "tokens")


REGEX_TOKENIZE_SQL = r"""
SELECT line_id, regexp_extract_all(lower(text), '[^ \t\n\r\f\v]+') AS tokens FROM note_lines
"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    lines = TX.regex_tokenize(tables.note_lines.select("line_id", "text"), "text", "tokens")
    return TX.remove_stop_words(
        lines.select("line_id", "tokens"), Lexicon(tables.lexicon_terms), key_cols=("line_id",)
    )


REMOVE_STOP_WORDS_SQL = r"""
WITH stop AS (
  SELECT list(DISTINCT lower(trim(term))) AS words FROM lexicon_terms WHERE list = 'stopword')
SELECT line_id,
       list_filter(regexp_extract_all(lower(text), '[^ \t\n\r\f\v]+'),
                   lambda x: NOT list_contains(stop.words, lower(x))) AS tokens
FROM note_lines, stop
"""


def bigrams(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return TX.bigrams(remove_stop_words(spark, folder), "tokens", "ngrams", n).select(
        "line_id", "ngrams"
    )


BIGRAMS_SQL = (
    r"""
WITH rs AS ("""
    + REMOVE_STOP_WORDS_SQL
    + r""")
SELECT line_id,
       CASE WHEN len(tokens) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])
       END AS ngrams
FROM rs
"""
)


def top_bigrams(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    grams = bigrams(spark, folder)
    return TM.top_terms(grams, "line_id", "ngrams", k, "max", term_name="phrase")


TOP_BIGRAMS_SQL = (
    r"""
WITH docs AS ("""
    + BIGRAMS_SQL
    + r"""),
n AS (SELECT count(*) AS n FROM docs),
pairs AS (
  SELECT line_id, t AS phrase, count(*) AS tf
  FROM (SELECT line_id, unnest(ngrams) AS t FROM docs) GROUP BY line_id, t),
per AS (SELECT phrase, count(*) AS df, max(tf) AS tf FROM pairs GROUP BY phrase),
scored AS (SELECT phrase, tf * ln((n.n + 1)::DOUBLE / (df + 1)::DOUBLE) AS score FROM per, n)
SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, phrase))::INTEGER AS rank, phrase, score
FROM scored ORDER BY round(score, 9) DESC, phrase LIMIT 10
"""
)


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    notes = TX.regex_tokenize(tables.case_notes.select("note_id", "body"), "body", "tokens")
    return TX.lemmatize(
        notes.select("note_id", "tokens"),
        Lexicon(tables.lexicon_terms),
        "tokens",
        "lemmas",
        key_cols=("note_id",),
    ).select("note_id", "lemmas")


def _resolve_sql(tokens_cte: str, prefix: str = "") -> str:
    """SQL that resolves ``tokens_cte(doc_id, pos, t)`` rows into
    ``<prefix>resolved(doc_id, pos, lemma)``."""
    p = prefix
    return rf"""
{p}lem AS (
  SELECT trim(term) AS k, arg_min(value, entry_id) AS v
  FROM lexicon_terms WHERE list = 'lemma' GROUP BY trim(term)),
{p}suf AS (
  SELECT trim(term) AS s, coalesce(value, '') AS r, entry_id
  FROM lexicon_terms WHERE list = 'suffix' AND trim(term) <> ''),
{p}by_suffix AS (
  SELECT tk.doc_id, tk.pos,
         arg_min(left(tk.t, length(tk.t) - length(sf.s)) || sf.r,
                 -length(sf.s) * 1000000000 + sf.entry_id) AS lemma
  FROM {tokens_cte} tk JOIN {p}suf sf ON suffix(tk.t, sf.s) AND length(tk.t) - length(sf.s) >= 3
  GROUP BY tk.doc_id, tk.pos),
{p}resolved AS (
  SELECT tk.doc_id, tk.pos, coalesce(lm.v, bs.lemma, tk.t) AS lemma
  FROM {tokens_cte} tk
  LEFT JOIN {p}lem lm ON tk.t = lm.k
  LEFT JOIN {p}by_suffix bs ON bs.doc_id = tk.doc_id AND bs.pos = tk.pos)"""


LEMMATIZE_CORPUS_SQL = (
    r"""
WITH docs AS (
  SELECT note_id AS doc_id, regexp_extract_all(lower(body), '[^ \t\n\r\f\v]+') AS toks
  FROM case_notes),
tok AS (SELECT doc_id, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos FROM docs),"""
    + _resolve_sql("tok")
    + r"""
SELECT d.doc_id AS note_id, coalesce(r.lemmas, []::VARCHAR[]) AS lemmas
FROM docs d
LEFT JOIN (SELECT doc_id, list(lemma ORDER BY pos) AS lemmas FROM resolved GROUP BY doc_id) r
  ON r.doc_id = d.doc_id
"""
)


def _prepare_sql(source: str) -> str:
    """DuckDB SQL for ``prepare_corpus`` over a source table, as ``(doc_id, tokens)``."""
    if source == "note_lines":
        base = "SELECT line_id AS doc_id, text FROM note_lines"
    else:
        base = "SELECT note_id AS doc_id, body AS text FROM case_notes"
    return (
        rf"""
WITH src AS ({base}),
docs AS (
  SELECT doc_id,
         regexp_extract_all(
           lower(replace(regexp_replace(text, '[^A-Za-z \t\n\r\f\v:]', ' ', 'g'), ':', '')),
           '[^ \t\n\r\f\v]+') AS toks
  FROM src),
tok AS (SELECT doc_id, unnest(toks) AS t, generate_subscripts(toks, 1) AS pos FROM docs),"""
        + _resolve_sql("tok")
        + r""",
stop AS (SELECT DISTINCT lower(trim(term)) AS w FROM lexicon_terms WHERE list = 'stopword'),
kept AS (SELECT * FROM resolved WHERE lower(lemma) NOT IN (SELECT w FROM stop WHERE w IS NOT NULL))
SELECT d.doc_id, coalesce(k.tokens, []::VARCHAR[]) AS tokens
FROM docs d
LEFT JOIN (SELECT doc_id, list(lemma ORDER BY pos) AS tokens FROM kept GROUP BY doc_id) k
  ON k.doc_id = d.doc_id
"""
    )


PREPARE_CORPUS_SQL = _prepare_sql("note_lines")
PREPARE_NOTES_SQL = _prepare_sql("case_notes")


def prepare_corpus(spark: SparkSession, folder: str, source: str = "note_lines") -> DataFrame:
    return prepared(spark, folder, source)


# -- term statistics over prepared tokens -------------------------------------


def build_vocabulary(
    spark: SparkSession, folder: str, size: int | None = None, min_df: int = 1
) -> DataFrame:
    return TM.build_vocabulary(prepared(spark, folder), "tokens", size, min_df)


def _with_prepared(sql: str, source: str = "note_lines") -> str:
    prep = PREPARE_CORPUS_SQL if source == "note_lines" else PREPARE_NOTES_SQL
    return "WITH prep AS (" + prep + ")," + sql


BUILD_VOCABULARY_SQL = _with_prepared(
    r"""
pairs AS (SELECT doc_id, t AS term, count(*) AS tf
          FROM (SELECT doc_id, unnest(tokens) AS t FROM prep) GROUP BY doc_id, t),
stats AS (SELECT term, sum(tf)::BIGINT AS tf, count(*)::BIGINT AS df FROM pairs GROUP BY term)
SELECT term, (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_id, tf, df FROM stats
"""
)


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    docs = checkpointed(prepared(spark, folder, "case_notes"))
    vocab = TM.build_vocabulary(docs, "tokens")
    return TM.count_vectors(docs, "doc_id", vocab).withColumnRenamed("doc_id", "note_id")


COUNT_VECTORS_SQL = _with_prepared(
    r"""
pairs AS (SELECT doc_id, t AS term, count(*)::BIGINT AS tf
          FROM (SELECT doc_id, unnest(tokens) AS t FROM prep) GROUP BY doc_id, t),
vocab AS (SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INTEGER AS term_id
          FROM pairs GROUP BY term)
SELECT p.doc_id AS note_id, v.term_id, p.tf FROM pairs p JOIN vocab v USING (term)
""",
    "case_notes",
)


def hashed_term_frequencies(spark: SparkSession, folder: str, num_features: int = 1 << 18) -> DataFrame:
    """``(note_id, bucket, tf)``: term counts by MurmurHash3 bucket."""
    docs = prepared(spark, folder, "case_notes")
    counts = hashed_counts(docs, "doc_id", "tokens", num_features)
    return counts.select(F.col("doc_id").alias("note_id"), "bucket", "tf")


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return TM.inverse_document_frequency(prepared(spark, folder), "tokens")


IDF_SQL = _with_prepared(
    r"""
n AS (SELECT count(*) AS n FROM prep),
dfs AS (SELECT t AS term, count(DISTINCT doc_id)::BIGINT AS df
        FROM (SELECT doc_id, unnest(tokens) AS t FROM prep) GROUP BY t)
SELECT term, df, ln((n.n + 1)::DOUBLE / (df + 1)::DOUBLE) AS idf FROM dfs, n
"""
)


def document_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return TM.tfidf(prepared(spark, folder), "doc_id", "tokens").withColumnRenamed(
        "doc_id", "line_id"
    )


DOCUMENT_TFIDF_SQL = _with_prepared(
    r"""
n AS (SELECT count(*) AS n FROM prep),
pairs AS (SELECT doc_id, t AS term, count(*)::BIGINT AS tf
          FROM (SELECT doc_id, unnest(tokens) AS t FROM prep) GROUP BY doc_id, t),
dfs AS (SELECT term, count(*) AS df FROM pairs GROUP BY term)
SELECT p.doc_id AS line_id, p.term, p.tf, p.tf * ln((n.n + 1)::DOUBLE / (d.df + 1)::DOUBLE) AS tfidf
FROM pairs p JOIN dfs d USING (term), n
"""
)


def corpus_summary(spark: SparkSession, folder: str) -> DataFrame:
    return TM.corpus_summary(prepared(spark, folder), "doc_id", "tokens")


CORPUS_SUMMARY_SQL = _with_prepared(
    r"""
toks AS (SELECT doc_id, unnest(tokens) AS t FROM prep)
SELECT (SELECT count(*) FROM prep)::BIGINT AS n_docs,
       (SELECT count(DISTINCT t) FROM toks)::BIGINT AS n_terms,
       (SELECT count(*) FROM toks)::BIGINT AS n_tokens,
       (SELECT count(*) FROM (SELECT DISTINCT doc_id, t FROM toks))::BIGINT AS n_doc_terms
"""
)


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct terms from mergeable HyperLogLog sketches (one per
    task, merged), so no term-level shuffle happens."""
    terms = prepared(spark, folder).select(F.explode("tokens").alias("term"))
    return terms.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("term", 14)).cast("double").alias("n_terms")
    )


_CATEGORY_LIST_SQL = ", ".join("'" + c + "'" for c in CATEGORIES)

_LABELLED_PREP_SQL = (
    "WITH prep AS ("
    + PREPARE_NOTES_SQL
    + r"""),
lab AS (
  SELECT p.doc_id AS note_id, split_part(n.path, '/', len(string_split(n.path, '/')) - 1) AS category,
         p.tokens
  FROM prep p JOIN case_notes n ON n.note_id = p.doc_id),
labelled AS (SELECT * FROM lab WHERE category IN ("""
    + _CATEGORY_LIST_SQL
    + """)),"""
)


def class_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    docs = labelled_tokens(spark, folder)
    return TM.class_tfidf(docs, "note_id", "tokens", "category")


CLASS_TFIDF_SQL = (
    _LABELLED_PREP_SQL
    + r"""
ncat AS (SELECT category, count(*) AS n FROM labelled GROUP BY category),
pairs AS (SELECT category, note_id, t AS term, count(*)::BIGINT AS tf
          FROM (SELECT category, note_id, unnest(tokens) AS t FROM labelled)
          GROUP BY category, note_id, t),
dfs AS (SELECT category, term, count(*) AS df FROM pairs GROUP BY category, term)
SELECT p.category, p.note_id, p.term, p.tf,
       p.tf * ln((c.n + 1)::DOUBLE / (d.df + 1)::DOUBLE) AS tfidf
FROM pairs p JOIN dfs d USING (category, term) JOIN ncat c USING (category)
"""
)


def top_terms_by_class(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return TM.top_terms_by_class(class_tfidf(spark, folder), k, "category")


TOP_TERMS_BY_CLASS_SQL = (
    "WITH ct AS ("
    + CLASS_TFIDF_SQL
    + r"""),
s AS (SELECT category, term, max(tfidf) AS score FROM ct GROUP BY category, term),
r AS (SELECT category, (row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term))::INTEGER
             AS rank, term, score FROM s)
SELECT category, rank, term, score FROM r WHERE rank <= 10
"""
)
