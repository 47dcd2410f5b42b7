"""Rating, catalog and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusloom.config import CATEGORIES, checkpointed, fresh_dir
from corpusloom.functions.text import category_from_path
from corpusloom.operators import factors as FC
from corpusloom.operators import recommend as R
from corpusloom.sources.corpus import train_test_split
from corpusloom.sources.models import load_or_fit_factors, model_dir
from corpusloom.sources.ratings import validate_personal_ratings
from corpusloom.sources.tables import Tables

ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED = 12, 20, 0.1, 42


def rating_ingest_validation(
    spark: SparkSession, folder: str, on_bad: str = "quarantine", quarantine_path: str | None = None
) -> DataFrame:
    """Positive, well-formed personal ratings. Malformed lines, with line_id
    and reason, are written to ``quarantine_path`` (default: a new folder
    under the shared checkpoint folder)."""
    path = quarantine_path or fresh_dir(spark, "quarantine", "rating_lines")
    kept, _ = validate_personal_ratings(Tables(spark, folder).rating_lines, on_bad, path)
    return kept


_PARSE_LINES_SQL = r"""
WITH c AS (
  SELECT line_id, line, regexp_replace(regexp_replace(line, '\r$', ''), '^ +| +$', '', 'g') AS clean
  FROM rating_lines),
f AS (SELECT line_id, line, string_split(clean, '::') AS f FROM c WHERE clean <> ''),
p AS (
  SELECT line_id, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS drug_id,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(f[3] AS DOUBLE) END AS rating
  FROM f),
parsed AS (
  SELECT line_id, user_id, drug_id, rating FROM p
  WHERE n >= 3 AND user_id IS NOT NULL AND drug_id IS NOT NULL AND rating IS NOT NULL)"""

RATING_INGEST_SQL = _PARSE_LINES_SQL + "\nSELECT * FROM parsed WHERE rating > 0\n"


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Rating events without any null column, repeats kept."""
    return Tables(spark, folder).drug_ratings.na.drop(how="any")


DROP_INCOMPLETE_SQL = r"""
SELECT * FROM drug_ratings
WHERE rating_id IS NOT NULL AND user_id IS NOT NULL AND drug_id IS NOT NULL AND rating IS NOT NULL
  AND rated_at IS NOT NULL AND received_at IS NOT NULL AND channel IS NOT NULL
"""


def drug_genres(spark: SparkSession, folder: str) -> DataFrame:
    return R.drug_genres(Tables(spark, folder).drug_catalog)


DRUG_GENRES_SQL = r"""
WITH p AS (
  SELECT drug_id, list_filter(list_transform(string_split(genres, '|'), lambda g: trim(g)),
                              lambda g: g <> '') AS g
  FROM drug_catalog WHERE genres IS NOT NULL),
e AS (SELECT drug_id, unnest(g) AS genre, generate_subscripts(g, 1) AS pos FROM p)
SELECT drug_id, genre, min(pos)::INTEGER AS position FROM e GROUP BY drug_id, genre
"""


def drug_entity_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.drug_entity_names(Tables(spark, folder).drug_catalog)


DRUG_ENTITY_NAMES_SQL = r"""
SELECT drug_id, replace(replace(name, ':', ''), ' ', '_') AS entity FROM drug_catalog
"""


def drug_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return R.drug_rating_profile(tables.drug_ratings, tables.drug_catalog)


DRUG_RATING_PROFILE_SQL = r"""
WITH usable AS (SELECT * FROM drug_ratings WHERE rating IS NOT NULL AND rating >= 0 AND rating <= 5),
cur AS (
  SELECT user_id, drug_id, arg_max(rating, (epoch_us(rated_at), rating_id)) AS rating
  FROM usable GROUP BY user_id, drug_id),
per AS (
  SELECT drug_id, count(*)::BIGINT AS n_users, avg(rating) AS avg_rating
  FROM cur WHERE rating > 0 GROUP BY drug_id)
SELECT per.drug_id, n_users, avg_rating, c.name, c.genres
FROM per LEFT JOIN drug_catalog c USING (drug_id)
"""


def similar_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """For each drug the five that the same users rate most alike."""
    return R.similar_drugs(R.current_ratings(Tables(spark, folder).drug_ratings))


def _stand_in_recs(tables, k: int = 5) -> DataFrame:
    return R.best_rated(tables.drug_ratings, k)


def recommended_genres(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return R.recommended_genres(_stand_in_recs(tables), R.drug_genres(tables.drug_catalog))


_STAND_IN_SQL = (
    r"""
WITH best AS (
  SELECT user_id, drug_id, max(rating) AS best FROM drug_ratings
  WHERE rating > 0 AND rating <= 5 GROUP BY user_id, drug_id),
recs AS (
  SELECT * FROM (
    SELECT user_id, drug_id, row_number() OVER (PARTITION BY user_id ORDER BY best DESC, drug_id) AS rank
    FROM best) WHERE rank <= 5),
gen AS ("""
    + DRUG_GENRES_SQL
    + r"""),
ug AS (
  SELECT r.user_id,
         coalesce(list(g.genre ORDER BY r.rank, g.position) FILTER (WHERE g.genre IS NOT NULL),
                  []::VARCHAR[]) AS genres
  FROM recs r LEFT JOIN gen g USING (drug_id) GROUP BY r.user_id)"""
)

RECOMMENDED_GENRES_SQL = _STAND_IN_SQL + "\nSELECT user_id, genres FROM ug\n"


def _topic_classes(tables, categories=CATEGORIES) -> DataFrame:
    cats = tables.case_notes.select(category_from_path("path").alias("category"))
    return cats.filter(F.col("category").isin(list(categories))).distinct()


def genre_match_share(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    user_genres = R.recommended_genres(_stand_in_recs(tables), R.drug_genres(tables.drug_catalog))
    return R.genre_match_share(user_genres, _topic_classes(tables))


GENRE_MATCH_SHARE_SQL = (
    _STAND_IN_SQL
    + r""",
classes AS (
  SELECT DISTINCT split_part(path, '/', len(string_split(path, '/')) - 1) AS category FROM case_notes),
k AS (SELECT list(category) AS c FROM classes WHERE category IN ("""
    + ", ".join("'" + c + "'" for c in CATEGORIES)
    + r"""))
SELECT user_id, len(list_intersect(k.c, genres))::INTEGER AS matched,
       100.0 * len(list_intersect(k.c, genres)) / len(k.c) AS percent
FROM ug, k
"""
)


def approx_drug_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile per drug from mergeable quantile sketches."""
    valid = R.valid_ratings(Tables(spark, folder).drug_ratings)
    q = F.percentile_approx("rating", [0.5, 0.9], 10000)
    per = valid.groupBy("drug_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("drug_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_users_per_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per drug from HyperLogLog sketches merged across tasks."""
    valid = Tables(spark, folder).drug_ratings.filter((F.col("rating") > 0) & (F.col("rating") <= 5))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", 14))
    return valid.groupBy("drug_id").agg(sketch.cast("double").alias("users"))


# -- matrix factorisation jobs ------------------------------------------------------


def training_ratings(tables) -> tuple[DataFrame, DataFrame]:
    """``(all valid ratings, valid personal lines)``: bulk ratings with
    ``0 < rating <= 5`` (each rating_id once) merged with the personal ones."""
    personal, _ = validate_personal_ratings(tables.rating_lines)
    bulk = R.valid_ratings(tables.drug_ratings)
    return R.merge_ratings(bulk, personal), personal


def fitted_factors(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(factors, ratings, personal)``: the rank-12 factor table, loaded from
    ``model_path`` when saved there, otherwise fitted and saved. Without a path,
    changed rating tables get a model of their own."""
    ratings, personal = training_ratings(Tables(spark, folder))
    path = model_path or model_dir(
        spark, "factors", folder, ("drug_ratings", "rating_lines"), ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED
    )

    def fit() -> DataFrame:
        return FC.fit_factors(ratings, ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)

    return load_or_fit_factors(spark, path, fit, ALS_RANK), ratings, personal


def drug_rating_factors(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """``(side, id, factors)`` of every user and drug; the dot product of two predicts a rating."""
    factors, _, _ = fitted_factors(spark, folder, model_path)
    return factors


def unrated_drug_scores(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Each personal user's predicted rating of every catalog drug that somebody, but not the user, has rated."""
    factors, ratings, personal = fitted_factors(spark, folder, model_path)
    return FC.score(factors, personal, Tables(spark, folder).drug_catalog, ratings)


def drug_recommendation_report(
    spark: SparkSession, folder: str, exclude_rated: bool = False, model_path: str | None = None
) -> DataFrame:
    """Each personal user's top five drugs with catalog names."""
    factors, ratings, personal = fitted_factors(spark, folder, model_path)
    top = FC.recommend_top_k(factors, personal, 5, ratings if exclude_rated else None)
    names = Tables(spark, folder).drug_catalog.select("drug_id", "name")
    return top.join(names, "drug_id", "left").select("user_id", "rank", "drug_id", "score", "name")


def recommender_holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """How well factors fitted on about 60% of the user-drug pairs predict the ratings
    of the others, against always predicting the mean; see ``factors.holdout_errors``."""
    ratings, _ = training_ratings(Tables(spark, folder))
    ratings = ratings.withColumn("pair", F.concat_ws(":", "user_id", "drug_id"))
    split = checkpointed(train_test_split(ratings, "pair"))
    train, held_out = split.filter("split = 'train'"), split.filter("split = 'test'")
    factors = checkpointed(FC.fit_factors(train, ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED))
    return FC.holdout_errors(factors, train, held_out)
