"""Column expressions for text: cleaning, splitting and token-array helpers.

All of these are built-in Spark SQL expressions (regexes and higher-order
functions), so they run inside the JVM next to the scan, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six white-space characters the jobs recognise: space, tab, line feed,
# carriage return, form feed and vertical tab (Java's ``\s`` without Unicode).
WS_CLASS = r"[ \t\n\r\f\x0B]"
NOT_WS_PIECE = r"[^ \t\n\r\f\x0B]+"

# What lies outside each alphabet. Ranges match about four times as fast as an excluding class.
_ALPHABETS = {
    "ascii": r"[\x00-\x08\x0E-\x1F!-9;-@\[-`{-\x{10FFFF}]",
    "unicode": r"[^\p{L} \t\n\r\f\x0B:]",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text, alphabet: str = "ascii") -> Column:
    """Turn every character outside letters, white space and ':' into a space,
    then delete every ':' (so ``a:b`` becomes ``ab``)."""
    if alphabet not in _ALPHABETS:
        raise ValueError(f"alphabet must be one of {sorted(_ALPHABETS)}, got {alphabet!r}")
    return F.regexp_replace(F.regexp_replace(_col(text), _ALPHABETS[alphabet], " "), ":", "")


def trim_ws(text) -> Column:
    """Strip leading and trailing white space (all six characters)."""
    return F.regexp_replace(_col(text), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")


def drop_trailing_empties(parts: Column, text: Column) -> Column:
    """Java ``String.split`` semantics on a Spark ``split`` result: trailing
    empty strings are removed, except that an empty input stays ``[""]``."""
    # 1-based position, counted from the end, of the last non-empty element.
    from_end = F.array_position(F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    kept = F.when(from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(parts, F.lit(1), F.size(parts) - from_end + 1)
    )
    return F.when(text == F.lit(""), F.array(F.lit(""))).otherwise(kept)


def split_on_space(text, keep_empty: bool = False) -> Column:
    """Split at every single U+0020 space; case and punctuation are kept.

    ``keep_empty=False`` drops empty strings; ``True`` follows Java: leading
    and inner empties stay, trailing ones go, ``""`` gives ``[""]``.
    """
    t = _col(text)
    parts = F.split(t, " ", -1)
    if keep_empty:
        return drop_trailing_empties(parts, t)
    return F.filter(parts, lambda x: x != F.lit(""))


def split_each_ws(text) -> Column:
    """Split at each single white-space character with Java semantics."""
    t = _col(text)
    return drop_trailing_empties(F.split(t, WS_CLASS, -1), t)


def split_ws_runs(text) -> Column:
    """Split on maximal runs of white space; no empty tokens."""
    return F.regexp_extract_all(_col(text), F.lit(f"({NOT_WS_PIECE})"), 1)


def ngrams(tokens, n: int = 2) -> Column:
    """Adjacent runs of ``n`` tokens joined by one space, in order."""
    if n < 1:
        raise ValueError("n must be positive")
    t = _col(tokens)
    grams = F.transform(
        F.sequence(F.lit(0), F.size(t) - n),
        lambda i: F.array_join(F.slice(t, i + 1, n), " "),
    )
    return F.when(F.size(t) >= n, grams).otherwise(F.array().cast("array<string>"))


def inline_runs(df: DataFrame, keys, runs: str) -> DataFrame:
    """One row per element of a run array: ``(*keys, term, tf)``.

    The outer generator is used on purpose: a plain ``inline`` makes the
    optimizer push a ``size(array) > 0`` filter below the projections, which
    would rebuild the array inside that filter.
    """
    return df.select(*keys, F.inline_outer(runs)).filter(F.col("term").isNotNull())


def with_run_lengths(df: DataFrame, tokens: str, out: str) -> DataFrame:
    """Add ``out``: ``array<struct<term, tf>>``, the distinct tokens of the
    array with their counts.

    The array is sorted and run-length counted in place, so per-document term
    frequencies need no shuffle. Lambdas are evaluated per element without
    common-subexpression elimination, so the sorted array and the run starts
    are materialised as columns first and the lambdas only read them.
    """
    s, st = f"__rl_sorted_{out}", f"__rl_starts_{out}"
    df = df.withColumn(s, F.array_sort(F.col(tokens)))
    n = F.size(F.col(s))
    df = df.withColumn(
        st,
        F.filter(
            F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
            lambda i: (i < n) & ((i == 0) | (F.get(F.col(s), i) != F.get(F.col(s), i - 1))),
        ),
    )
    runs = F.transform(
        F.col(st),
        lambda start, j: F.struct(
            F.get(F.col(s), start).alias("term"),
            (F.coalesce(F.get(F.col(st), j + 1), n) - start).cast("long").alias("tf"),
        ),
    )
    return df.withColumn(out, runs).drop(s, st)


def md5_bucket(key, seed: int, buckets: int = 100) -> Column:
    """``unsigned(first 8 hex digits of md5(seed + ':' + key)) mod buckets``.

    A seeded hash of the key rather than ``randomSplit``: every cluster layout,
    and any other engine, assigns the same rows to the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def category_from_path(path) -> Column:
    """The second-to-last segment of a ``/``-separated path."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-2))
