"""Removal of lines that repeat across documents.

An index of line keys is kept as sorted runs on levels, like a log-structured
merge tree. Each new batch of documents is merge-anti-joined with the runs to
find its unseen keys, which become a new run; runs are compacted into the next
level when a level has filled up.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.llm.common import stored, unused
from corpusloom.sources.tables import read_table

#: Shorter keys (in code points) are common by chance and never dropped.
MIN_KEY_LENGTH = 10

#: Batches into which a whole table is dealt, and runs that fill a level.
BATCHES, RUNS_PER_LEVEL = 4, 3

_BLANKS = b" \t\n\v\f\r"


def _line_key(line: bytes) -> bytes | None:
    """The 128-bit key of a line without outer blanks and ASCII case; None if too short."""
    line = line.strip(_BLANKS).lower()
    if len(line) < MIN_KEY_LENGTH or len(line) < 4 * MIN_KEY_LENGTH and len(line.decode()) < MIN_KEY_LENGTH:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_keys(texts: pa.Array) -> pa.Array:
    lines = (x.as_py().split(b"\n") if x.is_valid else () for x in texts.cast(pa.binary()))
    return pa.array([list({_line_key(y) for y in x} - {None}) for x in lines], pa.list_(pa.binary()))


def _without_lines(texts: pa.Array, doomed: pa.Array) -> pa.Array:
    kept, total, dropped = [], [], []
    for text, keys in zip(texts.cast(pa.binary()), doomed, strict=True):
        lines = (text.as_py() or b"").split(b"\n")
        keys = set(keys.as_py() or ())
        rest = [x for x in lines if _line_key(x) not in keys] if keys else lines
        kept.append(b"\n".join(rest))
        total.append(len(lines))
        dropped.append(len(lines) - len(rest))
    arrays = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())]
    return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])


class LineIndex:
    """Sorted runs of ``(line_key, first_id)``, newest runs on the lowest level."""

    def __init__(self, runs_per_level: int = RUNS_PER_LEVEL):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def entries(self) -> DataFrame | None:
        """All keys with the document that held each first; None when nothing was added."""
        runs = [run for level in self.levels for run in level]
        out = runs[0] if runs else None
        for run in runs[1:]:
            out = out.union(run)
        return out

    def add(self, lines: DataFrame) -> None:
        """Add the unseen keys of a batch of ``(line_key, holder)`` rows as a new run."""
        fresh = lines.groupBy("line_key").agg(F.min("holder").alias("first_id"))
        if (seen := self.entries()) is not None:
            fresh = fresh.join(seen.select("line_key").hint("merge"), "line_key", "left_anti")
        self._place(fresh, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(stored(run.sortWithinPartitions("line_key")))
        if len(runs) >= self.runs_per_level:
            merged = runs[0]
            for other in runs[1:]:
                merged = merged.union(other)
            self.levels[level] = []
            self._place(merged.repartition("line_key"), level + 1)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", batches: int = BATCHES) -> DataFrame:
    """Keep each line only in the document with the smallest id that holds it.

    Lines are compared without outer white space and ASCII case; keys shorter
    than ``MIN_KEY_LENGTH`` stay everywhere. The document that keeps a line
    keeps all its repeats. ``text`` is replaced by the remaining lines, and
    ``n_lines`` and ``n_dropped`` are added (or replaced). Null texts count as
    one empty line. Rows without an id neither claim nor lose lines; rows that
    share an id are treated as one document.
    """
    keys = F.arrow_udf(_line_keys, "array<binary>")
    remove = F.arrow_udf(_without_lines, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    ids = docs.select(F.col(id_col).alias("holder")).filter("holder is not null")
    cuts = ids.agg(F.percentile_approx("holder", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = sum(((F.col("holder") > c).cast("int") for c in cuts), F.lit(0))
    lines = stored(
        docs.filter(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("holder"), F.explode(keys(F.col(text))).alias("line_key"))
        .withColumn("batch", batch),
        "batch",
    )
    index = LineIndex()
    for i in range(len(cuts) + 1):  # in the order of ids, so the first holder has the smallest
        index.add(lines.filter(F.col("batch") == i))

    held, doomed = unused(docs, "holder"), unused(docs, "doomed")
    losing = (
        lines.join(index.entries(), "line_key")
        .filter("holder <> first_id")
        .groupBy(F.col("holder").alias(held))
        .agg(F.collect_set("line_key").alias(doomed))
    )
    joined = docs.join(losing, docs[id_col] == losing[held], "left")
    result = unused(joined, "result")
    out = joined.withColumn(result, remove(F.col(text), F.col(doomed)))
    return out.withColumns({text: F.col(f"{result}.text"), "n_lines": F.col(f"{result}.n_lines"), "n_dropped": F.col(f"{result}.n_dropped")}).drop(
        result, held, doomed
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of those it keeps."""
    out = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
