"""Defaults shared by the jobs and helpers to find shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Note categories of the labelled corpus, in label order (label = position).
CATEGORIES = (
    "Arthritis",
    "Asthma",
    "Dermatitis",
    "Hypertension",
    "Influenza",
    "Gastritis",
    "Anemia",
    "Heart Failure",
)

# Seed and training share of the hash-based train/test split.
SPLIT_SEED = 11
TRAIN_SHARE = 60

# Lexicon lists at most this long are applied in-row as hashed literal sets;
# longer ones are handed to the tasks up to the second limit (about 100 MB), and
# joined to the exploded tokens beyond it (see functions.lexicon).
MAP_LOOKUP_LIMIT = 2000
TASK_LOOKUP_LIMIT = 1_000_000


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path in storage that all machines of the cluster share.

    Jobs that must persist models, change tables or stream checkpoints put
    them here unless the caller passes an explicit path: in the folder of the
    session setting ``spark.checkpoint.dir``, or else in the warehouse, which
    only a session on a single machine may leave at its local default.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    base = base or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/corpusloom_files"
    return "/".join([base.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    return shared_dir(spark, *parts, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in shared storage, its lineage cut."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark, "checkpoints"))
    return df.checkpoint(eager=True)
