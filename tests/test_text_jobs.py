"""Text jobs against their DuckDB statements, on the small and the odd tables."""

import pytest

from corpusloom.plans import text as J
from tests.conftest import assert_matches_sql

CASES = [
    (J.word_count_report, J.WORD_COUNT_SQL),
    (J.tfidf_keyword_report, J.TFIDF_KEYWORDS_SQL),
    (J.clean_text, J.CLEAN_TEXT_SQL),
    (J.tokenize_lowercase, J.TOKENIZE_LOWERCASE_SQL),
    (J.regex_tokenize, J.REGEX_TOKENIZE_SQL),
    (J.remove_stop_words, J.REMOVE_STOP_WORDS_SQL),
    (J.bigrams, J.BIGRAMS_SQL),
    (J.top_bigrams, J.TOP_BIGRAMS_SQL),
    (J.lemmatize_corpus, J.LEMMATIZE_CORPUS_SQL),
    (J.prepare_corpus, J.PREPARE_CORPUS_SQL),
    (J.build_vocabulary, J.BUILD_VOCABULARY_SQL),
    (J.count_vectors, J.COUNT_VECTORS_SQL),
    (J.inverse_document_frequency, J.IDF_SQL),
    (J.document_tfidf, J.DOCUMENT_TFIDF_SQL),
    (J.corpus_summary, J.CORPUS_SUMMARY_SQL),
    (J.class_tfidf, J.CLASS_TFIDF_SQL),
    (J.top_terms_by_class, J.TOP_TERMS_BY_CLASS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_count_vectors_prepare_the_notes_once(spark, tmp_path):
    notes = [(1, "x/Asthma/a", "Fever the fever"), (1, "x/Asthma/b", "cough"), (2, "x/Asthma/c", None), (3, "x/Asthma/d", " ")]
    spark.createDataFrame(notes, "note_id long, path string, body string").write.parquet(f"{tmp_path}/case_notes.parquet")
    terms = [(1, "stopword", "the", None, None)]
    schema = "entry_id long, list string, term string, value string, score double"
    spark.createDataFrame(terms, schema).write.parquet(f"{tmp_path}/lexicon_terms.parquet")
    counts = J.count_vectors(spark, str(tmp_path))
    assert sorted(map(tuple, counts.collect())) == [(1, 0, 2), (1, 1, 1)]
    assert "regexp" not in counts._jdf.queryExecution().optimizedPlan().toString()
