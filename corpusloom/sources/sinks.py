"""Text report writers: part files written by the executors, never the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_term_counts(counts: DataFrame, path: str) -> None:
    """``(word,count)`` lines, one per row of ``(word, n)``, as text part files."""
    line = F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    counts.select(line.alias("value")).write.mode("overwrite").text(path)


def read_term_counts(spark, path: str) -> DataFrame:
    """Parse ``(word,count)`` lines back; the count follows the last comma."""
    raw = spark.read.text(path)
    m = F.regexp_extract("value", r"^\((.*),(-?\d+)\)$", 1)
    n = F.regexp_extract("value", r"^\((.*),(-?\d+)\)$", 2)
    return raw.select(m.alias("word"), n.cast("long").alias("n"))


def write_topic_report(topic_terms: DataFrame, path: str) -> None:
    """``TOPIC_i;term;weight`` lines, topics numbered from 0, heaviest first."""
    line = F.concat_ws(
        ";", F.concat(F.lit("TOPIC_"), F.col("topic").cast("string")), "term", F.col("weight").cast("string")
    )
    (
        topic_terms.repartition("topic")
        .sortWithinPartitions("topic", "rank")
        .select(line.alias("value"))
        .write.mode("overwrite")
        .text(path)
    )


def write_cluster_report(assigned: DataFrame, path: str) -> None:
    """One JSON object a line for each document: path, text, sparse count
    vector (JSON object of term to count, column ``vector``) and cluster."""
    assigned.select("path", "text", "vector", "cluster").write.mode("overwrite").json(path)
