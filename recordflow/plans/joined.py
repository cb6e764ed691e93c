"""Analyses that join valid reviews to the current business listings.

Where the result is per business or coarser, reviews are aggregated per
business first and only the small per-business rows are joined, so the
business holding a large share of all reviews never reaches the join as
one huge key.  Row-level joins rely on adaptive execution: it broadcasts
the listing side when its measured size is small and splits skewed
partitions otherwise.  The listings are written before such a join, since a
side that comes straight from a grouping could not be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.topk import top_k_per_group
from recordflow.session import shared_root


def _per_business(valid: DataFrame) -> DataFrame:
    return valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("stars").alias("_rated"),
        F.sum("stars").alias("_sum"),
    )


def orphan_reviews(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Valid reviews whose business id is not in the current listings."""
    shared_root(valid.sparkSession)
    return valid.join(latest.select("business_id").checkpoint(), "business_id", "left_anti").select(
        "review_id", "business_id", "user_id"
    )


def enrich_reviews_with_business(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Every valid review with its business's current name, place, categories and status."""
    shared_root(valid.sparkSession)
    biz = latest.select("business_id", "name", "city", "state", "categories", "is_open").checkpoint()
    return valid.select("review_id", "business_id", "user_id", "stars", "date").join(biz, "business_id", "left").select(
        "review_id", "business_id", "user_id", "stars", "date", "name", "city", "state", "categories", "is_open"
    )


def city_review_summary(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Reviewed businesses, reviews and mean stars per (state, city) of the business."""
    per = _per_business(valid).join(latest.select("business_id", "state", "city"), "business_id")
    return per.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("_n").cast("bigint").alias("reviews"),
        F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("avg_stars"),
    )


def listed_categories(categories: Column) -> Column:
    """The distinct categories of a comma-separated list, without white space around them."""
    parts = F.transform(F.split(categories, ","), lambda p: F.regexp_replace(p, r"^\s+|\s+\z", ""))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def category_review_counts(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Businesses, reviews and mean stars per listed category."""
    cats = latest.select("business_id", F.explode(listed_categories(F.col("categories"))).alias("category"))
    per = cats.join(_per_business(valid), "business_id", "left")
    return per.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.try_divide(F.sum("_sum"), F.sum("_rated")).alias("avg_stars"),
    )


def top_businesses_per_city(valid: DataFrame, latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most reviewed businesses of each (state, city)."""
    per = _per_business(valid).join(latest.select("business_id", "state", "city", "name"), "business_id")
    top = top_k_per_group(per, ["state", "city"], [F.col("_n").desc(), F.col("business_id").asc()], k)
    return top.select("state", "city", F.col("rank").cast("int").alias("rank"), "business_id", "name",
                      F.col("_n").alias("reviews"))


def business_rating_drift(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Listed stars and review count beside what the loaded reviews show, per business."""
    per = _per_business(valid)
    joined = latest.select("business_id", "stars", "review_count").join(per, "business_id", "left")
    avg = F.try_divide(F.col("_sum"), F.col("_rated"))
    return joined.select(
        "business_id",
        F.col("stars").alias("listed_stars"),
        F.col("review_count").alias("listed_reviews"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("loaded_reviews"),
        avg.alias("avg_review_stars"),
        (avg - F.col("stars")).alias("stars_gap"),
    )


__all__ = [
    "business_rating_drift",
    "category_review_counts",
    "city_review_summary",
    "enrich_reviews_with_business",
    "listed_categories",
    "orphan_reviews",
    "top_businesses_per_city",
]
