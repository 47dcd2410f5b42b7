"""Enrichment of corpus words from a lexical database.

Tables: ``word_senses(word, pos, synset_id, sense_no)``, ``synsets(synset_id,
pos, gloss)`` and ``synset_links(child_id, parent_id, kind)``. Query words are
a one-column table ``(word)`` of lower-case words; sense words are compared
lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.config import checkpointed
from corpusloom.operators.graph import least_hops
from corpusloom.operators.terms import top_k_per_group

# Words of each side that one task pairs (in expectation).
PAIRED_WORDS = 1_000


def senses_of(words: DataFrame, senses: DataFrame) -> DataFrame:
    """``(word, pos, synset_id, sense_no)`` for every sense of each query word."""
    s = senses.select(F.lower("word").alias("word"), "pos", "synset_id", "sense_no")
    return words.select("word").distinct().join(s, "word")


def word_pos(words: DataFrame, senses: DataFrame) -> DataFrame:
    return senses_of(words, senses).select("word", "pos").distinct()


def best_pos(words: DataFrame, senses: DataFrame) -> DataFrame:
    """``(word, pos, n_senses)``: the part of speech with most senses, ties by pos."""
    counts = senses_of(words, senses).groupBy("word", "pos").agg(F.count(F.lit(1)).alias("n_senses"))
    return top_k_per_group(counts, ["word"], ["n_senses"], ["pos"], 1).select("word", "pos", "n_senses")


def word_glosses(words: DataFrame, senses: DataFrame, synsets: DataFrame) -> DataFrame:
    """``(word, pos, synset_id, sense_no, gloss)`` under each word's main pos."""
    main = best_pos(words, senses).select("word", "pos")
    mine = senses_of(words, senses).join(main, ["word", "pos"])
    per_synset = mine.groupBy("word", "pos", "synset_id").agg(F.min("sense_no").alias("sense_no"))
    return per_synset.join(synsets.select("synset_id", "gloss"), "synset_id", "left").select(
        "word", "pos", "synset_id", F.col("sense_no").cast("int"), "gloss"
    )


def word_synonyms(words: DataFrame, senses: DataFrame, k: int = 10) -> DataFrame:
    """``(word, pos, rank, synonym)``: up to ``k`` other words sharing a synset
    of each pos, ranked by the word's lowest sense number there, then name.

    Each synset offers only its ``k + 1`` alphabetically first words: any
    later word of that synset has at least ``k`` other candidates ranked
    ahead of it, so the cut is exact and a synset with many words never
    multiplies into all pairs.
    """
    members = senses.select("synset_id", F.lower("word").alias("synonym")).distinct()
    offered = top_k_per_group(members, ["synset_id"], [], ["synonym"], k + 1).drop("rank")
    mine = senses_of(words, senses)
    cands = mine.join(offered, "synset_id").filter(F.col("synonym") != F.col("word"))
    best = cands.groupBy("word", "pos", "synonym").agg(F.min("sense_no").alias("key"))
    ranked = top_k_per_group(
        best.withColumn("neg_key", -F.col("key")), ["word", "pos"], ["neg_key"], ["synonym"], k
    )
    return ranked.select("word", "pos", "rank", "synonym")


def valid_links(links: DataFrame, synsets: DataFrame) -> DataFrame:
    """``(child_id, parent_id)``: distinct links whose parent is a known synset."""
    known = synsets.select(F.col("synset_id").alias("parent_id"))
    return links.select("child_id", "parent_id").join(known, "parent_id", "left_semi").distinct()


def synset_closure(links: DataFrame, synsets: DataFrame, upward: bool = True) -> DataFrame:
    """``(synset_id, other_id, depth)``: every synset reachable from each synset
    (broader when ``upward``, else narrower) at its least hop count.

    Computed once from the lexical database by path doubling; its size
    depends on the lexicon, not on the corpus.
    """
    valid = valid_links(links, synsets)
    src, dst = ("child_id", "parent_id") if upward else ("parent_id", "child_id")
    found = least_hops(valid.select(F.col(src).alias("src"), F.col(dst).alias("dst")))
    return found.select(F.col("src").alias("synset_id"), F.col("dst").alias("other_id"), "depth")


def _word_reach(words: DataFrame, senses: DataFrame, closure: DataFrame, max_depth: int | None) -> DataFrame:
    """Least hop count from any of a word's synsets; its own synsets are not reported."""
    own = senses_of(words, senses).select("word", "synset_id").distinct()
    reach = own.join(closure, "synset_id").groupBy("word", "other_id").agg(F.min("depth").alias("depth"))
    if max_depth is not None:
        reach = reach.filter(F.col("depth") <= max_depth)
    reach = reach.join(own.withColumnRenamed("synset_id", "other_id"), ["word", "other_id"], "left_anti")
    return reach.select("word", F.col("other_id").alias("synset_id"), F.col("depth").cast("int"))


def word_hypernyms(
    words: DataFrame,
    senses: DataFrame,
    links: DataFrame,
    synsets: DataFrame,
    max_depth: int | None = None,
    closure: DataFrame | None = None,
) -> DataFrame:
    """``(word, synset_id, depth)``: broader synsets at their least hop count."""
    up = closure if closure is not None else synset_closure(links, synsets, True)
    return _word_reach(words, senses, up, max_depth)


def word_hyponyms(
    words: DataFrame, senses: DataFrame, links: DataFrame, synsets: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """``(word, synset_id, depth)``: narrower synsets at their least hop count."""
    return _word_reach(words, senses, synset_closure(links, synsets, False), max_depth)


def ancestors(
    words: DataFrame, senses: DataFrame, links: DataFrame, synsets: DataFrame, closure: DataFrame | None = None
) -> DataFrame:
    """``(word, synset_id, hops)``: the word's own synsets at 0 plus every
    broader synset at its least hop count."""
    own = senses_of(words, senses).select("word", "synset_id", F.lit(0).alias("hops")).distinct()
    up = word_hypernyms(words, senses, links, synsets, closure=closure).withColumnRenamed("depth", "hops")
    return own.unionByName(up.join(own.select("word", "synset_id"), ["word", "synset_id"], "left_anti"))


def _met(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame) -> DataFrame:
    """Rows of both sides with equal ``key``, in cells of about ``PAIRED_WORDS`` words a side.

    ``sizes(key, n)`` counts the words of each key. Where many words meet, each
    side is dealt into pages, and each page of one side meets each of the other."""
    pages = sizes.select(key, F.ceil(F.col("n") / PAIRED_WORDS).alias("pages"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1))
    left = left.join(pages, key).withColumn("page_a", F.pmod(F.xxhash64("a"), "pages")).withColumn("page_b", every).drop("pages")
    right = right.join(pages, key).withColumn("page_b", F.pmod(F.xxhash64("b"), "pages")).withColumn("page_a", every).drop("pages")
    return left.join(right, [key, "page_a", "page_b"])


def word_pairs(words: DataFrame) -> DataFrame:
    """``(a, b)``: all unordered pairs ``a < b`` of a word list.

    Meant for lexicon lists: the result grows with the square of the list,
    and is dealt over the cluster."""
    every = words.select(F.col("word").alias("a"), F.lit(0).alias("list")).distinct()
    sizes = every.groupBy("list").agg(F.count(F.lit(1)).alias("n"))
    return _met(every, every.withColumnRenamed("a", "b"), "list", sizes).filter("a < b").select("a", "b")


def common_parents(
    words: DataFrame, senses: DataFrame, links: DataFrame, synsets: DataFrame, closure: DataFrame | None = None
) -> DataFrame:
    """``(a, b, parent, hops_a, hops_b)``: shared ancestors with the least total
    hops for each pair ``a < b``, all ties kept.

    Two words that come to a synset through the same narrower one have met there
    before, so each synset joins only words that come from different sides."""
    reached = checkpointed(ancestors(words, senses, links, synsets, closure))
    step = valid_links(links, synsets).withColumnRenamed("parent_id", "synset_id")
    below = reached.select("word", F.col("synset_id").alias("child_id"), (F.col("hops") + 1).alias("hops"))
    sides = below.join(step, "child_id").groupBy("word", "synset_id", "hops").agg(F.collect_set("child_id").alias("via"))
    reached = checkpointed(reached.join(sides, ["word", "synset_id", "hops"], "left"))
    sizes = reached.groupBy("synset_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    left, right = (
        reached.select("synset_id", F.col("word").alias(x), F.col("hops").cast("int").alias(f"hops_{x}"), F.col("via").alias(f"via_{x}"))
        for x in "ab"
    )
    apart = ~F.coalesce(F.arrays_overlap("via_a", "via_b"), F.lit(False))
    met = _met(left, right, "synset_id", sizes).filter((F.col("a") < F.col("b")) & apart)
    found = F.struct((F.col("hops_a") + F.col("hops_b")).alias("total"), F.col("synset_id").alias("parent"), "hops_a", "hops_b")
    pairs = met.groupBy("a", "b").agg(F.collect_list(found).alias("met"))
    least = F.array_min("met")["total"]
    return pairs.select("a", "b", F.inline(F.filter("met", lambda x: x["total"] == least))).drop("total")


def synset_depths(links: DataFrame, synsets: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """``(synset_id, r)``: 1 + least links up to a synset without parent link;
    synsets with no reachable root are absent (their depth counts as 1)."""
    valid = valid_links(links, synsets)
    up = closure if closure is not None else synset_closure(links, synsets, True)
    nodes = synsets.select("synset_id").unionByName(valid.select(F.col("child_id").alias("synset_id"))).distinct()
    roots = nodes.join(valid.select(F.col("child_id").alias("synset_id")), "synset_id", "left_anti")
    to_root = up.join(roots.select(F.col("synset_id").alias("other_id")), "other_id")
    above = to_root.groupBy("synset_id").agg(F.min("depth").alias("depth"))
    at_root = roots.select("synset_id", F.lit(0).alias("depth"))
    return at_root.unionByName(above).select("synset_id", (F.col("depth") + 1).alias("r"))


def word_distance(words: DataFrame, senses: DataFrame, links: DataFrame, synsets: DataFrame) -> DataFrame:
    """``(a, b, distance)``: ``min d / (d + r)`` over the nearest common parents,
    1 for pairs without one."""
    up = synset_closure(links, synsets, True)
    parents = common_parents(words, senses, links, synsets, up)
    depths = synset_depths(links, synsets, up).withColumnRenamed("synset_id", "parent")
    scored = parents.join(depths, "parent", "left").withColumn("r", F.coalesce("r", F.lit(1)))
    d = F.col("hops_a") + F.col("hops_b")
    best = scored.groupBy("a", "b").agg(F.min(d / (d + F.col("r"))).alias("distance"))
    return word_pairs(words).join(best, ["a", "b"], "left").select(
        "a", "b", F.coalesce("distance", F.lit(1.0)).cast("double").alias("distance")
    )


def broader_words(words: DataFrame, senses: DataFrame, links: DataFrame, synsets: DataFrame) -> DataFrame:
    """``(word, broader)``: the other words of the synsets one step above each word's own."""
    step = valid_links(links, synsets).select(F.col("child_id").alias("synset_id"), F.col("parent_id").alias("other_id"), F.lit(1).alias("depth"))
    above = _word_reach(words, senses, step, None).select("word", "synset_id")
    names = senses.select("synset_id", F.lower("word").alias("broader"))
    return above.join(names, "synset_id").filter("broader <> word").select("word", "broader").distinct()


def synset_mates(words: DataFrame, senses: DataFrame) -> DataFrame:
    """``(word, mate)``: every lexical-database word, as written there, that shares a synset with the word."""
    own = senses_of(words, senses).select("word", "synset_id").distinct()
    return own.join(senses.select("synset_id", F.col("word").alias("mate")), "synset_id").select("word", "mate").distinct()
