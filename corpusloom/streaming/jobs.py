"""Streaming jobs: current ratings, running word counts, daily rating
statistics and note sentiment, each equal to its batch definition once the
stream has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import fresh_dir
from corpusloom.functions.lexicon import Lexicon
from corpusloom.functions.text import split_on_space
from corpusloom.operators.annotate import document_sentiment
from corpusloom.sources.tables import read_table
from corpusloom.streaming.changes import read_changes, run_available, table_stream, write_batch

RATING_CHANGE_SCHEMA = (
    "user_id long, drug_id long, rating double, rated_at timestamp, rating_id long, batch int"
)
QUARANTINE_SCHEMA = (
    "rating_id long, user_id long, drug_id long, rating double, rated_at timestamp, "
    "received_at timestamp, channel string, batch int"
)


# -- current ratings ------------------------------------------------------------------


def upsert_ratings(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    name: str | None = "drug_ratings",
    max_files: int | None = None,
    once: bool = True,
):
    """Stream rating events into the current-ratings change table.

    Each batch keeps, per ``(user_id, drug_id)``, its latest valid event
    (``0 <= rating <= 5``; latest ``rated_at``, then larger ``rating_id``);
    invalid events go to the quarantine. Both writes are idempotent per
    batch, and the latest-event rule is order-free, so replays, late events
    and restarts cannot change the result.
    """
    schema = read_table(spark, source, name).schema if name else spark.read.parquet(source).schema
    stream = table_stream(spark, source, schema, name, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = F.col("rating").isNotNull() & (F.col("rating") >= 0) & (F.col("rating") <= 5)
        latest = batch.filter(valid).groupBy("user_id", "drug_id").agg(
            F.max_by(F.struct("rating", "rated_at", "rating_id"), F.struct("rated_at", "rating_id")).alias("e")
        )
        write_batch(latest.select("user_id", "drug_id", "e.*"), table, batch_id)
        write_batch(batch.filter(~valid).dropDuplicates(["rating_id"]), quarantine, batch_id)

    return run_available(stream, handle, checkpoint, once)


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """``(user_id, drug_id, rating, rated_at, rating_id)``: the current table,
    merged from all batches; withdrawn pairs (latest rating 0) are absent."""
    changes = read_changes(spark, table, RATING_CHANGE_SCHEMA)
    latest = changes.groupBy("user_id", "drug_id").agg(
        F.max_by(F.struct("rating", "rated_at", "rating_id"), F.struct("rated_at", "rating_id")).alias("e")
    )
    return latest.select("user_id", "drug_id", "e.rating", "e.rated_at", "e.rating_id").filter(F.col("rating") > 0)


def store_current_ratings(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """Compact the changes so far into ``table``, one row per user and drug, and read it."""
    current = current_ratings(spark, changes)
    current.write.mode("overwrite").parquet(table)
    return spark.read.schema(current.schema).parquet(table)


def rating_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upsert stream over the rating table and return the stored current table."""
    run = fresh_dir(spark, "streams", "rating_upsert")
    upsert_ratings(spark, folder, f"{run}/changes", f"{run}/quarantine", f"{run}/checkpoint")
    return store_current_ratings(spark, f"{run}/changes", f"{run}/current")


# -- running word counts ---------------------------------------------------------------


def count_words(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    name: str | None = "note_lines",
    max_files: int | None = None,
    once: bool = True,
):
    """Stream line files into running word counts.

    Lines are de-duplicated by ``line_id`` in the stream's state, so a line
    delivered again is counted once; each batch writes its partial counts.
    """
    schema = read_table(spark, source, name).schema if name else spark.read.parquet(source).schema
    lines = table_stream(spark, source, schema, name, max_files).dropDuplicates(["line_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(F.explode_outer(split_on_space("text")).alias("word")).filter(
            F.col("word").isNotNull()
        )
        write_batch(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), table, batch_id)

    return run_available(lines, handle, checkpoint, once)


def word_counts(spark: SparkSession, table: str) -> DataFrame:
    changes = read_changes(spark, table, "word string, n long, batch int")
    return changes.groupBy("word").agg(F.sum("n").alias("n"))


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "streams", "word_count")
    count_words(spark, folder, f"{run}/counts", f"{run}/checkpoint")
    return word_counts(spark, f"{run}/counts")


# -- daily rating statistics ----------------------------------------------------------------

EVENT_SCHEMA = "rating_id long, drug_id long, day date, rating double, batch int"
LATE_SCHEMA = "rating_id long, day date, batch int"


def daily_rating_stats(
    spark: SparkSession,
    source: str,
    table: str,
    late_table: str,
    checkpoint: str,
    name: str | None = "drug_ratings",
    max_files: int | None = None,
    max_delay_days: int = 7,
    once: bool = True,
):
    """Stream rating events into the table behind the per-drug, per-day statistics.

    The valid events of each batch are kept with their UTC day. Replays are
    dropped when the statistics are read, so files may arrive in any order and
    the stream holds no state. Events received more than ``max_delay_days``
    after they happened go to ``late_table`` instead.
    """
    schema = read_table(spark, source, name).schema if name else spark.read.parquet(source).schema
    events = table_stream(spark, source, schema, name, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        happened, received = F.unix_micros("rated_at"), F.unix_micros("received_at")
        day = F.date_from_unix_date(F.floor(happened / 86_400_000_000).cast("int"))
        late = received - happened > max_delay_days * 86_400_000_000
        events = batch.withColumns({"day": day, "late": late}).dropDuplicates(["rating_id"])
        write_batch(events.filter("late").select("rating_id", "day"), late_table, batch_id)
        counted = events.filter(~F.col("late") & (F.col("rating") > 0) & (F.col("rating") <= 5))
        write_batch(counted.select("rating_id", "drug_id", "day", "rating"), table, batch_id)

    return run_available(events, handle, checkpoint, once)


def daily_stats(spark: SparkSession, table: str) -> DataFrame:
    events = read_changes(spark, table, EVENT_SCHEMA).dropDuplicates(["rating_id"])
    return events.groupBy("drug_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def late_events(spark: SparkSession, late_table: str) -> DataFrame:
    events = read_changes(spark, late_table, LATE_SCHEMA).dropDuplicates(["rating_id"])
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("n"))


def daily_drug_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "streams", "daily_stats")
    daily_rating_stats(spark, folder, f"{run}/stats", f"{run}/late", f"{run}/checkpoint")
    return daily_stats(spark, f"{run}/stats")


# -- note sentiment -----------------------------------------------------------------------


def score_notes(
    spark: SparkSession,
    source: str,
    lexicon_terms: DataFrame,
    table: str,
    checkpoint: str,
    name: str | None = "case_notes",
    max_files: int | None = None,
    once: bool = True,
):
    """Stream notes into the sentiment output table; each note once."""
    schema = read_table(spark, source, name).schema if name else spark.read.parquet(source).schema
    notes = table_stream(spark, source, schema, name, max_files).dropDuplicates(["note_id"])
    lexicon = Lexicon(lexicon_terms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(document_sentiment(batch.select("note_id", "body"), lexicon), table, batch_id)

    return run_available(notes, handle, checkpoint, once)


def scored_notes(spark: SparkSession, table: str) -> DataFrame:
    out = read_changes(spark, table, "note_id long, sentiment int, code int, label string, batch int")
    return out.select("note_id", "sentiment", "code", "label")


def streaming_note_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    run = fresh_dir(spark, "streams", "note_sentiment")
    score_notes(spark, folder, read_table(spark, folder, "lexicon_terms"), f"{run}/scores", f"{run}/checkpoint")
    return scored_notes(spark, f"{run}/scores")


CURRENT_RATINGS_SQL = r"""
WITH usable AS (SELECT * FROM drug_ratings WHERE rating IS NOT NULL AND rating >= 0 AND rating <= 5),
cur AS (
  SELECT user_id, drug_id, arg_max(rating, (epoch_us(rated_at), rating_id)) AS rating,
         arg_max(rated_at, (epoch_us(rated_at), rating_id)) AS rated_at,
         arg_max(rating_id, (epoch_us(rated_at), rating_id)) AS rating_id
  FROM usable GROUP BY user_id, drug_id)
SELECT user_id, drug_id, rating, rated_at, rating_id FROM cur WHERE rating > 0
"""

DAILY_STATS_SQL = r"""
WITH once AS (SELECT DISTINCT ON (rating_id) * FROM drug_ratings),
ok AS (
  SELECT drug_id, (rated_at AT TIME ZONE 'UTC')::DATE AS day, rating FROM once
  WHERE epoch(received_at) - epoch(rated_at) <= 7 * 86400 AND rating > 0 AND rating <= 5)
SELECT drug_id, day, count(*)::BIGINT AS n, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating
FROM ok GROUP BY drug_id, day
"""
