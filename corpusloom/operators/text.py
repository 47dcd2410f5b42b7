"""Token tables: cleaning, tokenising, lemmatising, stop words and n-grams.

Every operator adds or replaces an array column row by row. Nothing here
shuffles, except lexicon lists too long to apply as in-row maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.functions import text as T
from corpusloom.functions.lexicon import Lexicon, long_list_lookup, resolve_lemma


def clean_text(df: DataFrame, col: str = "text", alphabet: str = "ascii") -> DataFrame:
    """Replace characters outside the alphabet with spaces and delete colons."""
    return df.withColumn(col, T.clean_text(col, alphabet))


def tokenize(df: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case and split at every single white-space character (Java split)."""
    return df.withColumn(out, T.split_each_ws(F.lower(F.col(col))))


def regex_tokenize(df: DataFrame, col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-case and split on runs of white space, without empty tokens."""
    return df.withColumn(out, T.split_ws_runs(F.lower(F.col(col))))


def remove_stop_words(
    df: DataFrame,
    lexicon: Lexicon,
    tokens: str = "tokens",
    out: str = "tokens",
    key_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Drop tokens equal (case-insensitively) to a stop word; keep order and repeats."""
    if lexicon.fits_map("stopword"):
        return df.withColumn(out, F.filter(tokens, lambda t: ~lexicon.contains("stopword", F.lower(t))))
    lowered = df.withColumn("__lower", F.transform(tokens, lambda t: F.lower(t)))
    flagged = long_list_lookup(lowered, lexicon, "stopword", "__lower", "__stop", key_cols)
    kept = F.transform(
        F.filter(F.arrays_zip(F.col(tokens).alias("t"), F.col("__stop").alias("s")), lambda p: p["s"].isNull()),
        lambda p: p["t"],
    )
    return flagged.withColumn(out, kept).drop("__lower", "__stop")


def lemmatize(
    df: DataFrame,
    lexicon: Lexicon,
    tokens: str = "tokens",
    out: str = "lemmas",
    key_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Base form of every token, in order: the lemma list's entry (lowest
    entry_id), else the longest suffix rule leaving three characters, else
    the token itself. Matching is exact (case-sensitive)."""
    rules = lexicon.suffix_rules()
    if lexicon.fits_map("lemma"):
        return df.withColumn(
            out, F.transform(tokens, lambda t: resolve_lemma(t, lambda k: lexicon.lookup("lemma", k), rules))
        )
    looked = long_list_lookup(df, lexicon, "lemma", tokens, "__dict", key_cols)
    resolved = F.zip_with(tokens, "__dict", lambda t, d: F.coalesce(d, resolve_lemma(t, lambda _: F.lit(None), rules)))
    return looked.withColumn(out, resolved).drop("__dict")


def bigrams(df: DataFrame, tokens: str = "tokens", out: str = "ngrams", n: int = 2) -> DataFrame:
    """Space-joined runs of ``n`` adjacent tokens."""
    return df.withColumn(out, T.ngrams(tokens, n))


def prepare_corpus(docs: DataFrame, lexicon: Lexicon, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The shared front end: clean (ASCII letters), lower-case, split on white
    space, lemmatise and drop stop words. The text column is replaced by
    ``tokens``; the key and any other columns are kept."""
    df = docs.withColumn("tokens", T.split_ws_runs(F.lower(T.clean_text(text)))).drop(text)
    df = lemmatize(df, lexicon, "tokens", "tokens", key_cols=(key,))
    return remove_stop_words(df, lexicon, "tokens", "tokens", key_cols=(key,))


def token_count(tokens: str | Column = "tokens") -> Column:
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.size(c).cast("long")
