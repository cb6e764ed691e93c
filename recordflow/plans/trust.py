"""Business ratings that weigh reviewers by how close they come to everyone's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import shared_root


def trusted_ratings(valid: DataFrame, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """(business_id, reviews, avg_stars, trusted_stars) and the reviewers' final (user_id, weight).

    Every reviewer begins with weight 1.  In each round a business's rating is
    the weighted mean of its reviews' stars, and then a reviewer's weight is
    1 / (1 + d), with d the mean squared distance of their stars from these
    ratings.  Only reviews with 1 to 5 stars count.

    Reviews are first reduced to one row per reviewer and business.  Both
    sides of every join come from written rows, so that adaptive execution can
    split a business or a reviewer with very many reviews.
    """
    shared_root(valid.sparkSession)
    edges = valid.where("stars between 1 and 5").groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.sum(F.col("stars") * F.col("stars")).alias("squares"),
        F.min("stars").alias("low"), F.max("stars").alias("high")).checkpoint()
    weights = edges.select("user_id").distinct().withColumn("weight", F.lit(1.0))
    ratings = None
    for _ in range(rounds):
        ratings = edges.join(weights, "user_id").groupBy("business_id").agg(
            (F.sum(F.expr("weight * s")) / F.sum(F.expr("weight * n"))).alias("rating")).checkpoint()
        apart = F.sum(F.expr("squares - 2 * rating * s + n * rating * rating")) / F.sum("n")
        weights = edges.join(ratings, "business_id").groupBy("user_id").agg(
            (1 / (1 + F.greatest(apart, F.lit(0.0)))).alias("weight")).checkpoint()
    plain = edges.groupBy("business_id").agg(
        F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars"), F.min("low").alias("low"), F.max("high").alias("high"))
    within = F.least(F.greatest("rating", "low"), "high")  # rounding can lead just outside
    return plain.join(ratings, "business_id").select("business_id", "reviews", "avg_stars", within.alias("trusted_stars")), weights
