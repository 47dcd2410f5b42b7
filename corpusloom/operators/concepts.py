"""Concept-graph edges from stored search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EDGE_SCHEMA = "struct<rel: string, start: string, end: string, surfaceText: string>"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``edges`` (null when the status is not 200 or the body is anything
    but one JSON object with an ``edges`` array). Edges that are no objects
    are left out; the others stay."""
    # As the only element of an array, a body with more text behind it does not parse.
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<struct<edges: array<string>>>")
    edges = F.transform(F.get(parsed, F.lit(0))["edges"], lambda e: F.when(e.startswith("{"), F.from_json(e, EDGE_SCHEMA)))
    ok = (F.col("status") == 200) & (F.size(parsed) == 1)
    return responses.withColumn("edges", F.when(ok, F.filter(edges, lambda e: e.isNotNull())))


def concept_edges(responses: DataFrame) -> DataFrame:
    """``(rel, start, end, surface_text)``: distinct edges of usable responses."""
    edges = parse_responses(responses).filter(F.col("edges").isNotNull())
    flat = edges.select(F.explode_outer("edges").alias("e")).filter(F.col("e").isNotNull())
    return flat.select(
        F.col("e.rel").alias("rel"),
        F.col("e.start").alias("start"),
        F.col("e.end").alias("end"),
        F.col("e.surfaceText").alias("surface_text"),
    ).distinct()


def skipped_responses(responses: DataFrame) -> DataFrame:
    """``(reason, n)``: responses left out, by reason."""
    parsed = parse_responses(responses)
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("edges").isNull(), F.lit("unparseable body"))
    )
    return parsed.select(reason.alias("reason")).filter(F.col("reason").isNotNull()).groupBy("reason").count()


def search_edges(edges: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """``(rel, end, rank, start, surface_text)``: per requested ``(rel, end)``
    the ``k`` edges with the smallest start, then surface text (nulls first)."""
    answering = edges.join(
        requests.select("rel", F.col("end_concept").alias("end")).distinct(), ["rel", "end"]
    )
    w_order = [F.col("start").asc_nulls_first(), F.col("surface_text").asc_nulls_first()]
    ranked = answering.withColumn(
        "rank", F.row_number().over(Window.partitionBy("rel", "end").orderBy(*w_order)).cast("int")
    ).filter(F.col("rank") <= k)
    return ranked.select("rel", "end", "rank", "start", "surface_text")
