"""Models trained with Spark MLlib on the providers' data.

- Low-rank rating factors: alternating least squares over (user, film)
  ratings. Ids are 64-bit, so users and films are first numbered densely
  with a distributed numbering.
- Star classifier: TF-IDF of a review's headline and body (hashed terms,
  so the vocabulary is never collected) and multinomial logistic regression.

Train and test rows are split by a hash of the row's key, so the split is
reproducible and all copies of one review land on the same side.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.operators.joins import attach_scalars
from reelscope.operators.models import FILM_DAMPING, USER_DAMPING
from reelscope.operators.similarity import dense_index
from reelscope.session import checkpoint_root, written
from reelscope.sources.reviews import star_rating


def holdout(*cols: str, test_share: int = 20, seed: int = 17) -> Column:
    """True for the test side: about ``test_share`` percent of keys."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(100)) < test_share


def rating_factors(
    ratings: DataFrame, rank: int = 8, iterations: int = 10, reg: float = 0.3, seed: int = 7, is_test: Column | None = None
) -> DataFrame:
    """Predict ``movie_id, user_id, rating`` rows from a damped-bias baseline
    plus low-rank user and film factors fitted (with ALS) to the baseline's
    residuals, trained on the training side only. Returns every row with
    ``prediction``, its parts ``mean`` and ``baseline`` (mean and biases), and ``is_test``;
    a user or film unseen in training falls back to the parts of the model that know it.
    ``is_test`` may say which rows are held out."""
    checkpoint_root(ratings.sparkSession)
    # Numbering and fitting read them three times.
    ratings = written(ratings.select("movie_id", "user_id", "rating"), "factor_ratings")
    users = dense_index(ratings, "user_id", "u")
    films = dense_index(ratings, "movie_id", "f")
    # Dense numbering follows the order of a shuffle, which a recomputation may
    # change: number once and checkpoint, so training and prediction share it.
    rows = (
        ratings.join(users, "user_id")
        .join(films, "movie_id")
        .select("movie_id", "user_id", "u", "f", F.col("rating").cast("double").alias("r"),
                (holdout("movie_id", "user_id") if is_test is None else is_test).alias("is_test"))
        .checkpoint()
    )
    train = rows.where(~F.col("is_test"))
    mu = train.agg(F.avg("r").alias("mu"))
    t = attach_scalars(train, mu)
    b_f = t.groupBy("f").agg((F.sum(F.col("r") - F.col("mu")) / (F.count(F.lit(1)) + FILM_DAMPING)).alias("b_f"))
    t = t.join(b_f, "f")
    b_u = t.groupBy("u").agg(
        (F.sum(F.col("r") - F.col("mu") - F.col("b_f")) / (F.count(F.lit(1)) + USER_DAMPING)).alias("b_u")
    )
    scored = (
        attach_scalars(rows, mu).join(b_f, "f", "left").join(b_u, "u", "left")
        .withColumn("base", F.col("mu") + F.coalesce("b_f", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0)))
        .withColumn("resid", (F.col("r") - F.col("base")).cast("float"))
    )
    als = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol="u", itemCol="f", ratingCol="resid",
        coldStartStrategy="nan", seed=seed, checkpointInterval=4,
    )
    model = als.fit(scored.where(~F.col("is_test")))
    pred = model.transform(scored)
    factor = F.when(~F.isnan("prediction"), F.col("prediction").cast("double")).otherwise(0.0)
    return pred.select(
        "movie_id", "user_id", F.col("r").cast("int").alias("rating"),
        (F.col("base") + factor).alias("prediction"), "is_test", F.col("mu").alias("mean"), F.col("base").alias("baseline"),
    )


def factor_accuracy(ratings: DataFrame) -> DataFrame:
    """Errors of the factor model, of the damped biases and of the mean on held-out ratings,
    per ``band``: the number of digits of the film's count of training ratings.

    Held out are the rows whose ids add up to a multiple of ten."""
    ten = F.lit(10)
    held_out = (F.pmod("movie_id", ten) + F.pmod("user_id", ten)) % ten == 0
    rows = rating_factors(ratings, is_test=held_out).checkpoint()
    known = rows.where(~F.col("is_test")).groupBy("movie_id").agg(F.length(F.count(F.lit(1)).cast("string")).alias("band"))

    def rmse(prediction: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction) - F.col("rating")) ** 2))

    return rows.where("is_test").join(known, "movie_id", "left").groupBy(F.coalesce("band", F.lit(0)).alias("band")).agg(
        F.count(F.lit(1)).alias("n"), rmse("mean").alias("rmse_mean"), rmse("baseline").alias("rmse_bias"), rmse("prediction").alias("rmse_factors")
    )


def star_classifier(reviews: DataFrame, features: int = 1 << 16, seed: int = 11, is_test: Column | None = None) -> DataFrame:
    """Train on reviews with a readable star rating (training side) and
    predict every such review: ``review_id, rating, prediction, is_test``.
    ``is_test`` may say which rows are held out."""
    rows = reviews.select(
        "review_id",
        star_rating().alias("rating"),
        F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit(""))).alias("text"),
        (holdout("review_id", seed=seed) if is_test is None else is_test).alias("is_test"),
    ).where(F.col("rating").isNotNull())
    rows = rows.withColumn("label", (F.col("rating") - 1).cast("double"))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern="[^a-zA-Z]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(family="multinomial", maxIter=50, regParam=0.1),
        ]
    )
    model = pipeline.fit(rows.where(~F.col("is_test")))
    return model.transform(rows).select(
        "review_id", "rating", (F.col("prediction") + 1).cast("int").alias("prediction"), "is_test"
    )


def star_accuracy(reviews: DataFrame, is_test: Column) -> DataFrame:
    """Per star rating: held-out reviews (``n``), those predicted exactly (``n_right``) or at
    most one star off (``n_near``), and those right if all had the commonest training
    rating (``n_base``)."""
    rows = star_classifier(reviews, is_test=is_test).checkpoint()
    counts = rows.where(~F.col("is_test")).groupBy("rating").count()
    commonest = counts.agg(F.max_by("rating", F.struct("count", -F.col("rating"))).alias("commonest"))
    off = F.abs(F.col("prediction") - F.col("rating"))
    return attach_scalars(rows.where("is_test"), commonest).groupBy(F.col("rating").alias("star_rating")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(off == 0).alias("n_right"), F.count_if(off <= 1).alias("n_near"),
        F.count_if(F.col("rating") == F.col("commonest")).alias("n_base"),
    )
