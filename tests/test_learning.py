"""Models judged on held-out rows against trivial baselines."""

import random

from pyspark.sql import functions as F

from reelscope.operators import learning as learning_ops
from tests.counting import counted


def test_factors_read_the_ratings_three_times(spark):
    # Made-up ratings of 30 users and 12 films.
    rows = [(f, u, 1 + (f * u) % 5) for f in range(12) for u in range(30) if (f + u) % 4]
    read = spark.sparkContext.accumulator(0)
    ratings = counted(spark.createDataFrame(rows, "movie_id long, user_id long, rating int"), read)
    got = learning_ops.rating_factors(ratings, iterations=1).collect()
    assert sorted((r.movie_id, r.user_id, r.rating) for r in got) == sorted(rows)
    # To number the users, to number the films, and to fit.
    assert read.value <= 3 * len(rows)


def test_factors_compute_the_ratings_once(spark):
    # Made-up ratings of 20 users and 10 films.
    rows = [(f, u, 1 + (f * u) % 5) for f in range(10) for u in range(20)]
    read = spark.sparkContext.accumulator(0)
    ratings = counted(spark.createDataFrame(rows, "movie_id long, user_id long, rating int"), read)
    got = learning_ops.factor_accuracy(ratings).collect()
    assert sum(r.n for r in got) == sum((f + u) % 10 == 0 for f, u, _ in rows)
    assert read.value == len(rows)


def test_predictions_compute_the_ratings_once(spark):
    # Made-up ratings of 20 users and 10 films.
    rows = [(f, u, 1 + (f * u) % 5) for f in range(10) for u in range(20)]
    read = spark.sparkContext.accumulator(0)
    ratings = counted(spark.createDataFrame(rows, "movie_id long, user_id long, rating int"), read)
    got = learning_ops.rating_factors(ratings, iterations=1).collect()
    assert sorted((r.movie_id, r.user_id, r.rating) for r in got) == sorted(rows)
    assert read.value == len(rows)


def _accuracy(pred):
    test = pred.where(F.col("is_test"))
    acc = test.agg(F.avg((F.col("rating") == F.col("prediction")).cast("double"))).first()[0]
    top = pred.where(~F.col("is_test")).groupBy("rating").count().orderBy(F.desc("count")).first()["rating"]
    majority = test.agg(F.avg((F.col("rating") == F.lit(top)).cast("double"))).first()[0]
    return acc, majority


def test_classifier_learns_a_clear_signal(spark):
    # Made-up reviews: the star rating shows in a few marker words among noise.
    rng = random.Random(3)
    marks = {1: "awful", 2: "poor", 3: "fine", 4: "good", 5: "superb"}
    noise = ["plot", "cast", "disc", "picture", "sound", "season", "box", "price"]
    rows = []
    for i in range(3000):
        s = rng.choice([1, 2, 3, 4, 5, 5, 5, 4])
        body = " ".join(rng.choice(noise) for _ in range(12)) + " " + marks[s]
        rows.append((f"R{i:06d}", str(s), "headline", body))
    reviews = spark.createDataFrame(rows, "review_id string, star_rating string, review_headline string, review_body string")
    acc, majority = _accuracy(learning_ops.star_classifier(reviews))
    assert acc > majority + 0.3, (acc, majority)
