"""Drug catalog, rating histories and what recommendations have in common.

Ratings are reduced per ``(user, drug)`` with order-independent aggregates
(``max``, ``max_by``), so replayed events and arrival order never change a
result, and hot drugs are handled by map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusloom.config import checkpointed
from corpusloom.operators.terms import top_k_per_group

# Pairs of ratings by the same user that one task compares (in expectation).
BLOCK_PAIRS = 60_000_000

# -- catalog -----------------------------------------------------------------


def drug_genres(catalog: DataFrame) -> DataFrame:
    """``(drug_id, genre, position)``: distinct trimmed pipe-separated genres;
    position is the 1-based index of the genre's first occurrence among the
    drug's kept (non-empty) pieces. Computed per row; no shuffle."""
    pieces = F.filter(
        F.transform(F.split(F.col("genres"), r"\|", -1), lambda g: F.trim(g)), lambda g: g != F.lit("")
    )
    df = catalog.select("drug_id", pieces.alias("pieces"))
    firsts = F.filter(
        F.transform("pieces", lambda g, i: F.struct(g.alias("genre"), (i + 1).alias("position"))),
        lambda e: F.array_position(F.col("pieces"), e["genre"]) == e["position"],
    )
    return (
        df.select("drug_id", F.explode_outer(firsts).alias("e"))
        .filter(F.col("e").isNotNull())
        .select("drug_id", "e.genre", F.col("e.position").cast("int").alias("position"))
    )


def entity_name(name) -> F.Column:
    """Graph node name: ':' deleted, every space replaced by '_'."""
    return F.translate(name, " :", "_")


def drug_entity_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("drug_id", entity_name(F.col("name")).alias("entity"))


# -- rating histories ----------------------------------------------------------


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating events with ``0 < rating <= 5``, each ``rating_id`` once."""
    valid = ratings.filter((F.col("rating") > 0) & (F.col("rating") <= 5))
    return valid.dropDuplicates(["rating_id"])


def current_ratings(ratings: DataFrame) -> DataFrame:
    """``(user_id, drug_id, rating, rated_at, rating_id)``: the latest valid event
    per pair (ties to the larger rating_id); a latest rating of 0 withdraws it.

    ``max_by`` is idempotent and order-free, so replays need no de-duplication.
    """
    usable = ratings.filter(F.col("rating").isNotNull() & (F.col("rating") >= 0) & (F.col("rating") <= 5))
    latest = usable.groupBy("user_id", "drug_id").agg(
        F.max_by(
            F.struct("rating", "rated_at", "rating_id"), F.struct("rated_at", "rating_id")
        ).alias("e")
    )
    return latest.select("user_id", "drug_id", "e.rating", "e.rated_at", "e.rating_id").filter(
        F.col("rating") > 0
    )


def drug_rating_profile(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(drug_id, n_users, avg_rating, name, genres)`` over current ratings."""
    per_drug = current_ratings(ratings).groupBy("drug_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("avg_rating")
    )
    return per_drug.join(catalog.select("drug_id", "name", "genres"), "drug_id", "left")


def best_rated(ratings: DataFrame, k: int = 5) -> DataFrame:
    """``(user_id, rank, drug_id)``: each user's ``k`` drugs with the highest
    own rating (valid ratings only), ties by drug_id. The ranking keeps at
    most k rows per task and user before the shuffle, so heavy raters do not
    skew it."""
    valid = ratings.filter((F.col("rating") > 0) & (F.col("rating") <= 5))
    per_pair = valid.groupBy("user_id", "drug_id").agg(F.max("rating").alias("best"))
    return top_k_per_group(per_pair, ["user_id"], ["best"], ["drug_id"], k).select(
        "user_id", "rank", "drug_id"
    )


def recommended_genres(recs: DataFrame, genres: DataFrame) -> DataFrame:
    """``(user_id, genres)``: genres of each user's ranked drugs, in rank and
    position order, repeats across drugs kept (empty when none)."""
    joined = recs.join(genres, "drug_id", "left")
    entry = F.when(F.col("genre").isNotNull(), F.struct("rank", "position", "genre"))
    per_user = joined.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("g"))
    return per_user.select("user_id", F.transform("g", lambda e: e["genre"]).alias("genres"))


def genre_match_share(user_genres: DataFrame, classes: DataFrame) -> DataFrame:
    """``(user_id, matched, percent)``: how many topics have a class that is
    among the user's genres, whole-string and case-sensitive. ``classes`` is a
    small table with a ``category`` for each topic; topics may share one."""
    class_list = classes.agg(F.sort_array(F.collect_list("category")).alias("c")).scalar()
    df = user_genres.withColumn("__classes", class_list)
    matched = F.size(F.filter("__classes", lambda c: F.array_contains("genres", c)))
    k = F.size(F.col("__classes"))
    return df.select(
        "user_id",
        matched.cast("int").alias("matched"),
        F.try_divide(matched * F.lit(100.0), k).alias("percent"),
    )


def _most_similar(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best for each drug of a block, from everything that its raters rated and the norms of all drugs."""

    def search(block: pa.Table, norms: pa.Table) -> pa.Table:
        norms = norms.sort_by("drug_id")
        known, norm = norms["drug_id"].to_numpy(), norms["norm"].to_numpy()
        columns = {name: block[name].combine_chunks() for name in ("own_ids", "own_offs", "ids", "offs")}
        flat = {name: column.flatten().to_numpy() for name, column in columns.items()}
        own_units = flat["own_offs"] / norm[np.searchsorted(known, flat["own_ids"])]
        units = flat["offs"] / norm[np.searchsorted(known, flat["ids"])]
        sizes, own_sizes = (columns[name].value_lengths().to_numpy().astype(np.int64) for name in ("ids", "own_ids"))
        starts, users = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), own_sizes)
        order = np.argsort(flat["own_ids"], kind="stable")
        drugs, first = np.unique(flat["own_ids"][order], return_index=True)
        found = [(np.array([], int), np.array([], int), np.array([]), np.array([]), np.array([], int))]
        for drug, raters in zip(drugs, np.split(order, first)[1:], strict=True):
            lengths = sizes[users[raters]]
            before = np.cumsum(lengths) - lengths
            places = np.repeat(starts[users[raters]] - before, lengths) + np.arange(lengths.sum())
            other, place = np.unique(flat["ids"][places], return_inverse=True)
            products = np.repeat(own_units[raters], lengths) * units[places]
            similarity = np.minimum(np.bincount(place, products), 1.0)
            common, key = np.bincount(place), np.round(similarity, 9)
            near = np.flatnonzero((key > 0) & (other != drug))
            if len(near) > k:
                near = near[key[near] >= -np.partition(-key[near], k - 1)[k - 1]]
            near = near[np.lexsort((other[near], -key[near]))][:k]
            found.append((np.full(len(near), drug), other[near], similarity[near], key[near], common[near]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["drug_id", "similar_id", "similarity", "key", "n_common"])

    return search


def similar_drugs(ratings: DataFrame, k: int = 5) -> DataFrame:
    """``(drug_id, rank, similar_id, similarity, n_common)``: the ``k`` drugs that the same users rate most alike.

    ``ratings`` has one row per user and drug. Each rating counts as its deviation
    from its user's mean; similarity is the cosine over all users, and only above 0.
    Drugs are dealt into blocks. A user's ratings go once to each block with a drug
    of theirs, where all pairs of its drugs are summed up, so pairs are not shuffled.
    Drugs with too many raters for one task are few; their pairs are summed up by
    every task before they are shuffled.
    """
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("n"))
    off = F.col("rating") - F.col("mean")
    off = F.when(F.abs(off) < 1e-9, 0.0).otherwise(off)
    rated = checkpointed(ratings.join(means, "user_id").select("user_id", "drug_id", off.alias("off"), "n"))
    drugs = rated.groupBy("drug_id").agg(F.sqrt(F.sum(F.col("off") ** 2)).alias("norm"), F.sum("n").alias("pairs"))
    drugs = checkpointed(drugs.filter("norm > 0"))
    popular = F.col("pairs") > BLOCK_PAIRS
    blocks = (drugs.filter(~popular).agg(F.sum("pairs")).first()[0] or 0) // BLOCK_PAIRS + 1
    blocks = max(blocks, 2 * ratings.sparkSession.sparkContext.defaultParallelism)
    rated = checkpointed(rated.join(drugs, "drug_id").select("user_id", "drug_id", "off", "norm", popular.alias("popular")))

    def listed(ids: str, offs: str) -> list[Column]:
        pairs = F.collect_list(F.struct("drug_id", "off"))
        return [pairs["drug_id"].alias(ids), pairs["off"].alias(offs)]

    block = F.pmod(F.xxhash64("drug_id"), F.lit(blocks)).alias("block")
    own = rated.filter("not popular").groupBy("user_id", block).agg(*listed("own_ids", "own_offs"))
    every = rated.groupBy("user_id").agg(*listed("ids", "offs"))
    dealt = own.join(every, "user_id").drop("user_id").groupBy("block")
    norms = drugs.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "drug_id", "norm")
    near = dealt.cogroup(norms.groupBy("block")).applyInArrow(_most_similar(k), "drug_id long, similar_id long, similarity double, key double, n_common long")

    unit = F.col("off") / F.col("norm")
    other = rated.select("user_id", F.col("drug_id").alias("similar_id"), unit.alias("other"))
    pairs = rated.filter("popular").withColumn("unit", unit).join(other, "user_id").filter("drug_id != similar_id").groupBy("drug_id", "similar_id")
    pairs = pairs.agg(F.least(F.sum(F.col("unit") * F.col("other")), F.lit(1.0)).alias("similarity"), F.count(F.lit(1)).alias("n_common"))
    pairs = pairs.select("drug_id", "similar_id", "similarity", F.round("similarity", 9).alias("key"), "n_common").filter("key > 0")
    ranked = top_k_per_group(near.union(pairs), ["drug_id"], ["key"], ["similar_id"], k)
    return ranked.select("drug_id", "rank", "similar_id", "similarity", "n_common")


def merge_ratings(*parts: Sequence[DataFrame]) -> DataFrame:
    """Bag union of ``(user_id, drug_id, rating)`` tables; repeated pairs stay."""
    cols = ["user_id", "drug_id", "rating"]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out
