"""Recommendations, link quality and held-out accuracy on made-up rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelscope.operators import learning


def test_factor_accuracy(spark):
    rng = random.Random(3)
    rows = [(f, u, min(5, max(1, round(3 + f % 3 - 1 + u % 2 + rng.gauss(0, 0.4))))) for f in range(20) for u in range(60) if rng.random() < 0.7] + [(999, 1, 5)]
    got = learning.factor_accuracy(spark.createDataFrame(rows, "movie_id long, user_id long, rating int")).collect()
    held = [r for r in rows if (r[0] + r[1]) % 10 == 0]
    train = [r for r in rows if (r[0] + r[1]) % 10]
    mean = sum(r[2] for r in train) / len(train)
    digits = {f: len(str(n)) for f, n in Counter(f for f, *_ in train).items()}
    errors = {}
    for film, _, rating in held:
        errors.setdefault(digits.get(film, 0), []).append((rating - mean) ** 2)
    assert {r.band: (r.n, round(r.rmse_mean, 9)) for r in got} == {b: (len(e), round((sum(e) / len(e)) ** 0.5, 9)) for b, e in errors.items()}
    assert 0 in errors
    assert sum(r.n * r.rmse_factors ** 2 for r in got if r.band) < sum(r.n * r.rmse_mean ** 2 for r in got if r.band)


def test_star_accuracy(spark):
    words = ["awful", "poor", "fair", "good", "superb"]
    rows = [(k, str(k % 5 + 1), words[k % 5] if k % 3 else None, f"{words[k % 5]} film {k}" if k % 4 else None) for k in range(400)] + [(1000, "1", None, None), (1005, None, "x", "x")]
    reviews = spark.createDataFrame(rows, "review_id long, star_rating string, review_headline string, review_body string")
    got = {r.star_rating: r for r in learning.star_accuracy(reviews, F.col("review_id") % 7 == 0).collect()}
    held = [int(r[1]) for r in rows if r[0] % 7 == 0 and r[1]]
    assert {k: r.n for k, r in got.items()} == Counter(held)
    assert sum(r.n_right for r in got.values()) > 0.8 * len(held)
    assert all(r.n_right <= r.n_near <= r.n for r in got.values())
    assert sum(r.n_base > 0 for r in got.values()) == 1
