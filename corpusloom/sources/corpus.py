"""Document corpora: one document per line, or one labelled document per file.

The table forms (``note_lines``, ``case_notes``) are the usual input; the file
readers build the same shapes from raw text files with stable ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, SPLIT_SEED, TRAIN_SHARE
from corpusloom.functions.text import category_from_path, md5_bucket


def line_corpus(note_lines: DataFrame) -> DataFrame:
    """``(doc_id, text)``: each line is a document, blank lines included."""
    return note_lines.select(F.col("line_id").alias("doc_id"), "text")


def note_corpus(case_notes: DataFrame) -> DataFrame:
    """``(doc_id, text)``: each note body is a document."""
    return case_notes.select(F.col("note_id").alias("doc_id"), F.col("body").alias("text"))


def corpus(tables, source: str = "note_lines") -> DataFrame:
    """The document table of a named source: ``note_lines`` or ``case_notes``."""
    if source == "note_lines":
        return line_corpus(tables.note_lines)
    if source == "case_notes":
        return note_corpus(tables.case_notes)
    raise ValueError("source must be 'note_lines' or 'case_notes'")


def labelled_notes(case_notes: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """``(note_id, category, label, body)`` for notes in a listed category.

    The category is the second-to-last path segment, exact and case-sensitive;
    the label is its position in ``categories``. Other notes are left out
    (see :func:`unlisted_notes`).
    """
    cats = F.array(*[F.lit(c) for c in categories])
    with_cat = case_notes.select("note_id", category_from_path("path").alias("category"), "body")
    return with_cat.filter(F.col("category").isin(list(categories))).select(
        "note_id",
        "category",
        (F.array_position(cats, F.col("category")) - 1).cast("int").alias("label"),
        "body",
    )


def unlisted_notes(case_notes: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """``(note_id, path, folder)`` of notes whose folder is not a listed category."""
    folder = category_from_path("path")
    return case_notes.select("note_id", "path", folder.alias("folder")).filter(
        F.col("folder").isNull() | ~F.col("folder").isin(list(categories))
    )


def train_test_split(
    df: DataFrame, key: str = "note_id", seed: int = SPLIT_SEED, train_share: int = TRAIN_SHARE
) -> DataFrame:
    """Add ``bucket`` (seeded md5 of the key, mod 100) and ``split``
    ('train' when ``bucket < train_share``). Unstratified, and identical on
    any cluster layout."""
    bucket = md5_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_share, "train").otherwise("test")
    )


def read_line_corpus(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """``(doc_id, source, line_no, text)`` from text files, one document per line.

    ``doc_id`` numbers the lines by ``(source, line_no)`` from 0. Large files are
    read in several splits: lines are counted within each, and a table with one
    row for each split tells how many lines come before it. Files without
    content have no lines.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", "\r$", "").alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    splits = lines.groupBy("source", "start").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    files = Window.orderBy("source", "start")
    file = Window.partitionBy("source").orderBy("start")
    before, above = F.sum("n").over(files) - F.col("n"), F.sum("n").over(file) - F.col("n")
    splits = splits.select("source", "start", "first", before.alias("before"), above.alias("above"))
    place = F.col("row") - F.col("first")
    return lines.join(F.broadcast(splits), ["source", "start"]).select(
        (F.col("before") + place).alias("doc_id"), "source", (F.col("above") + place + 1).cast("int").alias("line_no"), "text"
    )


def read_labeled_corpus(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """``(path, category, text)``: one document per file, category = parent folder.

    The file path is percent-decoded (``+`` is protected first) before the
    folder name is taken.
    """
    files = spark.read.text(paths, wholetext=True)
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return files.select(path.alias("path"), F.col("value").alias("text")).select(
        "path", category_from_path("path").alias("category"), "text"
    )
