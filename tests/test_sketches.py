"""Approximate aggregates against exact answers computed by DuckDB."""

import math

from corpusloom.plans import ratings as R
from corpusloom.plans import text as T
from tests.conftest import duck


def test_quantiles_within_rank_bound(spark, odd):
    got = {r["drug_id"]: r for r in R.approx_drug_rating_quantiles(spark, odd).collect()}
    exact = duck(odd).execute(
        "SELECT drug_id, list(rating ORDER BY rating) FROM (SELECT DISTINCT ON (rating_id) * FROM drug_ratings) "
        "WHERE rating > 0 AND rating <= 5 GROUP BY drug_id"
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for drug, values in exact:
        n = len(values)
        row = got[drug]
        assert row["n"] == n and row["p50"] <= row["p90"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_users_per_drug_within_five_percent(spark, odd):
    got = {r["drug_id"]: r["users"] for r in R.approx_users_per_drug(spark, odd).collect()}
    exact = dict(
        duck(odd).execute(
            "SELECT drug_id, count(DISTINCT user_id) FROM drug_ratings WHERE rating > 0 AND rating <= 5 GROUP BY drug_id"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for drug, n in exact.items():
        if n < 100:
            assert got[drug] == n
        else:
            assert abs(got[drug] - n) <= 0.05 * n


def test_distinct_terms_within_five_percent(spark, odd):
    estimate = T.approx_distinct_terms(spark, odd).first()["n_terms"]
    exact = T.corpus_summary(spark, odd).first()["n_terms"]
    assert abs(estimate - exact) <= 0.05 * exact
