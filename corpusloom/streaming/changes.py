"""Streaming plumbing shared by the jobs: file sources and change tables.

A job writes, for every micro-batch, the rows that batch changes into its own
folder ``<table>/batch=<id>`` with overwrite semantics. After a failure Spark
replays an unfinished batch under the same id, so the replay replaces its
own output instead of adding to it; together with the source offsets kept in
the checkpoint this gives exactly-once results. Readers merge the change
folders with an order-free aggregate (merge on read); nothing rewrites the
whole table per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_stream(
    spark: SparkSession, source: str, schema: StructType, name: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream. ``name`` restricts the
    stream to the table ``<name>.parquet``, a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if name is not None:  # as a pattern, the path may be either
        source = f"{source.rstrip('/')}/{name}.parque[t]"
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one batch's changes to its own folder, replacing a replay's."""
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_changes(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All change rows written so far (empty when none)."""
    from corpusloom.sources.models import path_exists

    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Process everything available (``once``) or keep running, resuming from
    the checkpoint after any stop."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
