"""Preparation of a document corpus for language-model training, stage by stage.

Each stage takes the session, what the stage before it kept, and the data
folder. All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm import byte_bpe, decontamination, language_id, line_dedup, simhash
from corpusloom.llm.common import stored
from corpusloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mostly in one language, by a model fitted on those whose language is given."""
    return language_id.drop_unidentified(docs, language_id.fit(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds."""
    out = line_dedup.drop_repeated_lines(docs).select(docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, their number, and whether they decode to the text."""
    out = byte_bpe.tokenize(docs, byte_bpe.default_model())
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return out.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same}).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
