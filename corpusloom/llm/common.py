"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusloom.config import fresh_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the first variant of it that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    This cuts the lineage, so a lost executor costs only its running tasks,
    and gives the planner the table's true size.
    """
    path = fresh_dir(df.sparkSession, "llm")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``place``, each row's position from 0 within its group in the given order, and ``total``, the group's size.

    Nulls come first, and a null group is a group. Rows are sorted by ranges
    and counted within each range, so a large group is spread over many tasks;
    only one row for each range and group is summed up. ``df`` has no columns
    of these names, nor ``part`` and ``row``.
    """
    rows = df.orderBy(group, *order).withColumn("part", F.spark_partition_id())
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    spans = rows.groupBy("part", group).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    within = Window.partitionBy(group)
    before = F.sum("n").over(within.orderBy("part")) - F.col("n")
    spans = spans.select("part", F.col(group).alias("of"), "first", before.alias("before"), F.sum("n").over(within).alias("total"))
    both = rows.join(spans, (rows["part"] == spans["part"]) & rows[group].eqNullSafe(spans["of"]))
    return both.select(*(rows[c] for c in df.columns), (F.col("row") - F.col("first") + F.col("before")).alias("place"), "total")


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``size`` rows."""
    for part in batched(rows, size):
        columns = [pa.array(x, kind) for x, kind in zip(zip(*part, strict=True), schema.types, strict=True)]
        yield pa.record_batch(columns, schema=schema)
