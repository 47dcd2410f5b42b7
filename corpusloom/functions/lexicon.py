"""Lexicon lists as lookups over token arrays.

A lexicon table (``entry_id, list, term, value, score``) holds several word
lists. Each list becomes a ``(key, value)`` table with the list's matching
rule. A list of at most ``map_limit`` entries (checked with one small
aggregate) is read once and applied inside each row as a literal set, which
Spark evaluates as a hash lookup, with the value map consulted only on a hit;
annotating a corpus then needs no shuffle at all. A longer list, up to
``task_limit`` entries, is handed to the tasks, which look up whole batches of
token arrays; this needs no shuffle either. Only lists beyond that are applied by
exploding the token arrays, joining on the token (Spark's adaptive planner
picks broadcast or shuffle join from the measured size) and regrouping per
document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.config import MAP_LOOKUP_LIMIT, TASK_LOOKUP_LIMIT

# How each list is keyed and what value it yields. Keys are trimmed; lists
# compared case-insensitively are lower-cased too. Repeated keys resolve to
# the lowest entry_id, except entity types (alphabetically first) and
# relation confidences (highest).
_LIST_RULES = {
    "lemma": ("trim", "value", "first"),
    "suffix": ("trim", "suffix", "first"),
    "stopword": ("lower", "true", "first"),
    "gazetteer": ("lower", "true", "first"),
    "entity": ("exact", "value", "min"),
    "polarity": ("trim", "score", "first"),
    "negator": ("lower", "true", "first"),
    "relation": ("lower", "score", "max"),
}


def _key(rule: str) -> Column:
    term = F.col("term")
    if rule == "exact":
        return term
    trimmed = F.trim(term)
    return F.lower(trimmed) if rule == "lower" else trimmed


class Lexicon:
    """The word lists of a lexicon table, as lookup tables and maps."""

    def __init__(
        self,
        terms: DataFrame,
        map_limit: int = MAP_LOOKUP_LIMIT,
        overrides: dict[str, DataFrame] | None = None,
        task_limit: int = TASK_LOOKUP_LIMIT,
    ):
        self.terms = terms
        self.map_limit = map_limit
        self.task_limit = task_limit
        self.overrides = dict(overrides or {})
        self._sizes: dict[str, int] | None = None
        self._entries: dict[str, dict] = {}

    def table(self, name: str) -> DataFrame:
        """``(key, value, entry_id)``: one row per distinct key of the list."""
        if name in self.overrides:
            return self.overrides[name]
        key_rule, value_kind, pick = _LIST_RULES[name]
        rows = self.terms.filter(F.col("list") == name).filter(F.col("term").isNotNull())
        if value_kind == "true":
            value = F.lit(True)
        elif value_kind == "suffix":
            value = F.coalesce(F.col("value"), F.lit(""))
        else:
            value = F.col(value_kind)
        rows = rows.select(_key(key_rule).alias("key"), value.alias("value"), "entry_id")
        rows = rows.filter(F.col("key") != "")
        if pick == "min":
            agg = F.min("value")
        elif pick == "max":
            agg = F.max("value")
        else:
            agg = F.min_by("value", "entry_id")
        return rows.groupBy("key").agg(agg.alias("value"), F.min("entry_id").alias("entry_id"))

    def size(self, name: str) -> int:
        """Entries of a list (one small aggregate over the lexicon, computed once)."""
        if self._sizes is None:
            counts = self.terms.groupBy("list").count().collect()
            self._sizes = {r["list"]: r["count"] for r in counts}
        return int(self._sizes.get(name, 0))

    def fits_map(self, *names: str) -> bool:
        return all(self.size(n) <= self.map_limit for n in names)

    def entries(self, name: str) -> dict:
        """``{key: value}`` of a list within the lookup limit, read once."""
        if name not in self._entries:
            if self.size(name) > self.map_limit:
                raise ValueError(f"the {name} list is longer than the in-row lookup limit")
            rows = self.table(name).select("key", "value").collect()
            self._entries[name] = {r["key"]: r["value"] for r in rows}
        return self._entries[name]

    def contains(self, name: str, key: Column) -> Column:
        """Whether ``key`` is in the list (a hashed literal set)."""
        keys = list(self.entries(name))
        return key.isin(keys) if keys else F.lit(False)

    def lookup(self, name: str, key: Column) -> Column:
        """The list's value for ``key``, null when absent."""
        return in_row_map(self.entries(name), key)

    def gazetteer_lemmas(self) -> "Lexicon":
        """This lexicon with the gazetteer keyed by the lemma of each term
        (lower-cased and trimmed, then resolved like any token)."""
        g = self.table("gazetteer").select("key")
        lemmas = self.table("lemma").select("key", F.col("value").alias("dict"))
        rules = self.suffix_rules()
        resolved = g.join(lemmas, "key", "left").select(
            F.coalesce(F.col("dict"), resolve_lemma(F.col("key"), lambda t: F.lit(None), rules)).alias("lemma")
        )
        table = resolved.groupBy("lemma").agg(F.lit(True).alias("value"), F.lit(0).alias("entry_id"))
        overrides = {**self.overrides, "gazetteer": table.withColumnRenamed("lemma", "key")}
        derived = Lexicon(self.terms, self.map_limit, overrides, self.task_limit)
        derived._sizes = {n: self.size(n) for n in _LIST_RULES}
        return derived

    def suffix_rules(self) -> list[tuple[str, str]]:
        """``(suffix, replacement)`` rules, longest suffix first (then lowest entry_id)."""
        rows = self.table("suffix").select("key", "value", "entry_id").collect()
        rows.sort(key=lambda r: (-len(r["key"]), r["entry_id"]))
        return [(r["key"], r["value"]) for r in rows]


def in_row_map(values: dict, key: Column) -> Column:
    """The value for ``key``, null when absent. The map is only read for keys
    that pass a hashed membership test."""
    if not values:
        return F.lit(None)
    pairs = F.create_map(*[F.lit(x) for pair in values.items() for x in pair])
    return F.when(key.isin(list(values)), F.element_at(pairs, key))


def resolve_lemma(
    token: Column, dictionary: Callable[[Column], Column], rules: Sequence[tuple[str, str]]
) -> Column:
    """Base form of one token: its dictionary entry, else the longest
    matching suffix rule that leaves at least three characters, else the
    token itself. ``rules`` are ``(suffix, replacement)``; the first of equal
    suffixes counts. The token's ending of each length that occurs is looked
    up among the suffixes of that length, so many rules cost no more than few."""
    by_length: dict[int, dict[str, str]] = {}
    for suffix, replacement in rules:
        by_length.setdefault(len(suffix), {}).setdefault(suffix, replacement)
    found = [dictionary(token)]
    for size in sorted(by_length, reverse=True):
        stem = F.substring(token, F.lit(1), F.length(token) - size)
        ending = in_row_map(by_length[size], F.substring(token, -size, size))
        found.append(F.when(F.length(token) - size >= 3, F.concat(stem, ending)))
    return F.coalesce(*found, token)


def _batch_lookup(entries: pa.Table, value_type: str) -> Callable[[str], Column]:
    """For each array of a column, the values of its elements among ``entries(key, value)``, null when absent."""
    entries = entries.combine_chunks()
    keys, values = entries["key"].combine_chunks(), entries["value"].combine_chunks()

    def look_up(tokens: pa.Array) -> pa.Array:
        found = values.take(pc.index_in(tokens.flatten(), keys))
        ends = pc.cumulative_sum(pc.fill_null(tokens.value_lengths(), 0)).cast(pa.int32())
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends])
        return pa.ListArray.from_arrays(offsets, found, mask=tokens.is_null())

    return F.arrow_udf(look_up, f"array<{value_type}>")


def long_list_lookup(df: DataFrame, lexicon: Lexicon, name: str, tokens: str, out: str, key_cols: Sequence[str]) -> DataFrame:
    """Add ``out``: the value of each token, null when absent, for a list beyond the in-row limit."""
    table = lexicon.table(name).select("key", "value")
    if lexicon.size(name) <= lexicon.task_limit:
        return df.withColumn(out, _batch_lookup(table.toArrow(), table.schema["value"].dataType.simpleString())(tokens))
    if not key_cols:
        raise ValueError(f"the {name} list is too long to hand to tasks; pass key_cols so tokens can be joined and regrouped per document")
    return map_tokens_by_join(df, key_cols, tokens, table, out)


def map_tokens_by_join(df: DataFrame, key_cols: Sequence[str], tokens_col: str, table: DataFrame, out_col: str) -> DataFrame:
    """Per-token lookup for lists too long for one task.

    The output array has the value of each token, in token order. Documents are
    regrouped by their key. The outer generator keeps the optimizer from building
    the token arrays again in a filter on their size.
    """
    exploded = df.select(*key_cols, F.posexplode_outer(tokens_col).alias("__pos", "__tok")).filter(F.col("__pos").isNotNull())
    joined = exploded.join(table.select(F.col("key").alias("__tok"), F.col("value").alias("__val")), "__tok", "left")
    pairs = F.sort_array(F.collect_list(F.struct("__pos", F.col("__val").alias("v"))))
    regrouped = joined.groupBy(*key_cols).agg(pairs.alias("__pairs"))
    mapped = regrouped.select(*key_cols, F.transform("__pairs", lambda p: p["v"]).alias("__mapped"))
    out = df.join(mapped, list(key_cols), "left")
    element_type = out.schema["__mapped"].dataType.simpleString()
    return out.withColumn(
        out_col, F.coalesce(F.col("__mapped"), F.array().cast(element_type))
    ).drop("__mapped")


def aligned_lookup(
    df: DataFrame,
    lexicon: Lexicon,
    list_name: str,
    tokens: str,
    out: str,
    key_cols: Sequence[str],
    key_of: Callable[[Column], Column] = lambda t: t,
) -> DataFrame:
    """Add ``out``: the list's value for each token (null when absent), aligned
    with the ``tokens`` array. The key of a token is ``key_of(token)``.

    A list within the lookup limit is applied in-row; for a longer one see
    ``long_list_lookup``.
    """
    if lexicon.fits_map(list_name):
        return df.withColumn(out, F.transform(tokens, lambda t: lexicon.lookup(list_name, key_of(t))))
    keyed = df.withColumn("__lookup_keys", F.transform(tokens, key_of))
    return long_list_lookup(keyed, lexicon, list_name, "__lookup_keys", out, key_cols).drop("__lookup_keys")
