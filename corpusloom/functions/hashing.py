"""Feature hashing into term counts of fixed width."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_counts(docs: DataFrame, key: str, tokens: str, num_features: int) -> DataFrame:
    """``(key, bucket, tf)``: each document's tokens counted by hash bucket.

    A term's bucket is the standard 32-bit MurmurHash3 of its UTF-8 bytes, which
    Spark SQL's ``hash`` is not, so ``HashingTF`` counts and its vectors are unpacked.
    """
    hashing = HashingTF(inputCol=tokens, outputCol="__counts", numFeatures=num_features)
    counts = hashing.transform(docs.select(key, tokens)).select(key, F.unwrap_udt("__counts").alias("__counts"))
    entries = F.arrays_zip(F.col("__counts.indices").alias("bucket"), F.col("__counts.values").alias("tf"))
    return counts.select(key, F.inline(entries)).select(key, "bucket", F.col("tf").cast("long"))
