"""Access to the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a table by its key when it arrives in fewer partitions
    than the cluster runs tasks (one large file with few row groups).

    Text and rating jobs are CPU-bound per row, so a single input split would
    leave the cluster idle; partitioning by the key also gives later
    aggregations by that key a partitioning they can reuse. Tables that are
    already split widely are left untouched (no extra shuffle).
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)


# Tables whose rows are processed individually at length, by their key.
_SPREAD = {"case_notes": "note_id", "note_lines": "line_id", "drug_ratings": "rating_id"}


class Tables:
    """Lazy accessor: ``Tables(spark, folder).case_notes`` reads that table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.folder, name)
        if name in _SPREAD:
            df = spread(df, _SPREAD[name])
        return df
