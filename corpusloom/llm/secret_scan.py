"""Secrets in texts: known formats, and strings that look random.

Beside patterns for assignments, access keys and long hexadecimal strings,
every long run of key characters is a candidate. A window slides over it and
keeps the counts of its characters up to date, which gives the Shannon entropy
at each step; a candidate whose entropy is high for its character class is
reported unless the allow list explains it. Only SQL functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import unused
from corpusloom.sources.tables import read_table

#: Patterns by kind, in the order of reports that start at the same place.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Shorter values of an assignment are no secrets.
MIN_VALUE_LENGTH = 8

#: Characters of candidates, and the window whose entropy is taken.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: Character classes, narrowest first: pattern of the whole candidate and least bits a character.
CLASSES = (
    (r"^[0-9]+$", math.inf),
    (r"^[0-9a-f]+$|^[0-9A-F]+$", 3.2),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    (r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])", 3.7),
)

#: Candidates that are no secrets: UUIDs, dates, paths of plain words, and stand-ins.
#: Possessive repeats (``++``) keep long paths from overflowing the stack.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"^/?([A-Za-z]++|[0-9]++)([/_=-]++([A-Za-z]++|[0-9]++))++/?$",
    r"(?i)example|sample|dummy|placeholder|xxxx",
)


def _matches(text: Column, pattern: str) -> Column:
    """``array<struct<start, end, value>>`` of all matches, in code points."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def place(found: Column, pair: Column) -> Column:
        start = F.when(F.size(found) > 0, F.element_at(found, -1)["end"]).otherwise(0) + F.length(pair["gap"])
        here = F.struct(start.alias("start"), (start + F.length(pair["value"])).alias("end"), pair["value"].alias("value"))
        return F.concat(found, F.array(here))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, none, place)).otherwise(none)


def highest_entropy(value: Column) -> Column:
    """The highest entropy, in bits a character, of any window of a string over ``ALPHABET``."""

    def part(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, move: Column) -> Column:
        counts, enters, leaves = state["counts"], move["enters"], move["leaves"]
        old = F.when(leaves > 0, counts[leaves - 1]).otherwise(0)
        new = counts[enters - 1] - (enters == leaves).cast("int")
        total = state["total"] - part(old) + part(old - 1) + part(new + 1) - part(new)
        after = F.transform(counts, lambda n, j: n + (j + 1 == enters).cast("int") - (j + 1 == leaves).cast("int"))
        seen = state["seen"] + 1
        entropy = F.when(seen >= WINDOW, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(after.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"), seen.alias("seen"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), F.lit(0).alias("seen")
    )
    # Places in the alphabet, from 1; 0 leaves while the window fills. The state is
    # copied at each step, so it holds nothing that grows with the string.
    enters = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    leaves = F.concat(F.array_repeat(F.lit(0), WINDOW), enters)
    moves = F.zip_with(enters, F.slice(leaves, 1, F.length(value)), lambda x, y: F.struct(x.alias("enters"), y.alias("leaves")))
    return F.aggregate(moves, start, step, lambda s: s["best"])


def _looks_random(value: Column) -> Column:
    least = F.lit(math.inf)
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), bits).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when((least < math.inf) & ~allowed, highest_entropy(value) >= least).otherwise(False)


def find_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, an ``array<struct<start, kind, end>>``, to ``df``.

    ``kind`` is a position in ``KINDS``; spans are in code points with the end
    exclusive, sorted by start and kind. Spans by entropy are left out where
    they touch one of the other kinds. Null and empty texts have none. A column
    named ``secrets`` is replaced.
    """
    names = [unused(df, x) for x in ("assigned", "access_keys", "hex_strings", "candidates")]
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = (ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE)
    out = df.withColumns({name: _matches(body, pattern) for name, pattern in zip(names, patterns, strict=True)})

    def spans(name: str, kind: int) -> Column:
        return F.transform(name, lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end")))

    long_enough = F.filter(names[0], lambda x: F.length(F.regexp_extract(x["value"], ASSIGNMENT, 2)) >= MIN_VALUE_LENGTH)
    out = out.withColumn(names[0], long_enough)
    known, base = unused(out, "known"), F.concat(*(spans(x, i) for i, x in enumerate(names[:3])))
    out = out.withColumn(known, base)
    random = F.filter(
        names[3],
        lambda x: ~F.exists(known, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])) & _looks_random(x["value"]),
    )
    out = out.withColumn(names[3], random)
    return out.withColumn("secrets", F.array_sort(F.concat(F.col(known), spans(names[3], 3)))).drop(known, *names)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("secrets", lambda x: x["kind"] < 3)
    return docs.select("doc_id", *map(count, range(3)), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
