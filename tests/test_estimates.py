"""Approximate jobs checked against exact brute-force answers and their bounds."""

import math

import pytest

from reelscope.plans import estimates
from tests.compare import rows_of_sql
from reelscope.plans import sql_base

B = sql_base.BASE


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_users(spark, sf_dir):
    got = {r.movie_id: (r.users_est, r.n_ratings) for r in estimates.approx_distinct_users_per_film(spark, sf_dir).collect()}
    exact = rows_of_sql(sf_dir, B + "\nSELECT movie_id, COUNT(DISTINCT user_id), COUNT(*) FROM block_ratings GROUP BY 1")
    exact = {m: (u, n) for (m, u, n) in exact}
    assert set(got) == set(exact)
    within5 = 0
    for m, (u, n) in exact.items():
        est, cnt = got[m]
        assert cnt == n
        err = abs(est - u) / u
        assert err <= 0.15
        within5 += err <= 0.05
        if u <= 100:
            assert est == u
    assert within5 >= 0.95 * len(exact)


def test_quartiles(spark, sf_dir):
    vals = {}
    for company, v in rows_of_sql(sf_dir, B + "\nSELECT company, avg_rating FROM avg_ratings WHERE avg_rating IS NOT NULL").elements():
        vals.setdefault(company, []).append(v)
    for r in estimates.approx_rating_quantiles(spark, sf_dir).collect():
        xs = sorted(vals[r.company])
        n = len(xs)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - float(q)) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_jaccard(spark, sf_dir):
    [row] = estimates.approx_catalog_jaccard(spark, sf_dir).collect()
    [(inter, union)] = rows_of_sql(sf_dir, B + """
, a AS (SELECT DISTINCT title FROM avg_ratings WHERE company = 'amazon' AND title IS NOT NULL),
  b AS (SELECT DISTINCT title FROM avg_ratings WHERE company = 'netflix' AND title IS NOT NULL)
SELECT (SELECT COUNT(*) FROM a JOIN b USING (title)), (SELECT COUNT(*) FROM (SELECT * FROM a UNION SELECT * FROM b))""")
    assert row.union_size == union
    exact = inter / union
    if union <= 1000:
        assert abs(row.jaccard_est - exact) < 1e-12
    else:
        assert abs(row.jaccard_est - exact) <= 0.02


def test_heavy_hitters(spark, sf_dir):
    counts = dict(rows_of_sql(sf_dir, B + "\nSELECT movie_id, COUNT(*) FROM block_ratings GROUP BY 1").elements())
    n = sum(counts.values())
    got = {r.movie_id: r.n_est for r in estimates.heavy_hitter_films(spark, sf_dir).collect()}
    for m, c in counts.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert counts[m] - 0.001 * n <= est <= counts[m]


def test_top_products(spark, sf_dir):
    counts = dict(rows_of_sql(sf_dir, "SELECT product_id, COUNT(*) FROM reviews GROUP BY 1").elements())
    n = sum(counts.values())
    got = {r.product_id: r.n_est for r in estimates.approx_top_products(spark, sf_dir).collect()}
    assert len(got) <= 20
    c20 = sorted(counts.values(), reverse=True)[19]
    for p, c in counts.items():
        if c > c20 + 0.002 * n:
            assert p in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_sample(spark, sf_dir):
    a = estimates.sample_ratings_by_company(spark, sf_dir, seed=7)
    b = estimates.sample_ratings_by_company(spark, sf_dir, seed=7)
    ra = sorted(map(tuple, a.collect()), key=repr)
    assert ra == sorted(map(tuple, b.collect()), key=repr)
    full = rows_of_sql(sf_dir, B + "\nSELECT company, title, year, rating FROM unified")
    from collections import Counter
    sample = Counter(ra)
    assert not (sample - full)
    per_company = Counter(r[0] for r in full.elements())
    kept = Counter(r[0] for r in ra)
    for c, n in per_company.items():
        assert abs(kept[c] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
