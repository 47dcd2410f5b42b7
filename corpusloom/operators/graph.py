"""Least-hop reachability over link tables, computed with distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusloom.config import checkpointed


def least_hops(edges: DataFrame) -> DataFrame:
    """``(src, dst, depth)``: for every pair connected by a path of links, the
    least number of links, by path doubling.

    Each round extends the pairs that the last round found or shortened by all
    known pairs, so paths of length up to ``2^k`` are found after ``k`` rounds;
    it stops when a round changes nothing. Cycles cannot make it diverge:
    pairs are finite and depths only decrease. Each round is checkpointed.
    """
    table = checkpointed(edges.select("src", "dst").distinct().withColumns({"depth": F.lit(1), "round": F.lit(0)}))
    done = 0
    while not table.filter(F.col("round") == done).isEmpty():
        new, known = table.filter(F.col("round") == done), table
        pair = F.col("x.src").alias("src"), F.col("y.dst").alias("dst"), (F.col("x.depth") + F.col("y.depth")).alias("depth")
        met = F.col("x.dst") == F.col("y.src")
        longer = new.alias("x").join(known.alias("y"), met).select(*pair)
        longer = longer.unionByName(known.filter(F.col("round") < done).alias("x").join(new.alias("y"), met).select(*pair))
        done += 1
        shortest = table.unionByName(longer.withColumn("round", F.lit(done))).groupBy("src", "dst")
        table = checkpointed(shortest.agg(F.min(F.struct("depth", "round")).alias("best")).select("src", "dst", "best.*"))
    return table.drop("round")
