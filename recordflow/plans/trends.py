"""Reviews over time: sudden changes of a business's review rate, and active reviewers of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import usable_datetime

#: Precision of the daily sketches: estimates are within about 0.8% (standard error).
SKETCH_BITS = 14


def _with_day(valid: DataFrame) -> DataFrame:
    return valid.withColumn("day", F.to_date(usable_datetime(F.col("date")))).where("day is not null")


def review_rate_changes(valid: DataFrame, least_gain: float = 10.0) -> DataFrame:
    """Per business, the day that best splits its history into two spans of different review rates.

    The gain of a split is the logarithm of how much likelier two rates make
    the reviews than one does; businesses whose best gain is below
    ``least_gain`` are left out.  Between two days with reviews the gain is
    greatest right at their edges, so only these days are tried.  A business
    is reduced to one row per day with reviews before its days are ordered.
    """
    daily = _with_day(valid).groupBy("business_id", "day").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("business_id")
    ordered = whole.orderBy("day")
    spans = daily.select(
        "business_id", F.lag("day").over(ordered).alias("_before"), "day",
        (F.sum("n").over(ordered) - F.col("n")).alias("a"), F.sum("n").over(whole).alias("all"),
        F.min("day").over(whole).alias("first"), F.max("day").over(whole).alias("last")).where("_before is not null")
    tried = spans.select("*", F.explode(F.array_distinct(F.array(F.date_add("_before", 1), F.col("day")))).alias("split"))
    p, q = F.datediff("split", "first"), F.datediff("last", "split") + 1
    a, c = F.col("a"), F.col("all") - F.col("a")
    gain = a * F.log(a / p) + c * F.log(c / q) - (a + c) * F.log((a + c) / (p + q))
    scored = tried.select("business_id", "split", (a / p).alias("rate_before"), (c / q).alias("rate_after"), gain.alias("gain"))
    best = scored.withColumn("best", F.max("gain").over(whole)).where(f"best >= {least_gain!r} and best - gain < 1e-9")
    return best.groupBy("business_id").agg(F.min(F.struct("split", "rate_before", "rate_after")).alias("s")).select(
        "business_id", F.col("s.split").alias("change_day"), "s.rate_before", "s.rate_after")


def daily_reviewers(valid: DataFrame) -> DataFrame:
    """(day, reviews, reviewers): the reviews of each day and a sketch of who wrote them, which can be merged with others."""
    return _with_day(valid).groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("reviewers"))


def active_reviewers(daily: DataFrame, periods: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per day, about how many distinct reviewers wrote in the last so many days, from the stored sketches alone."""
    back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    shared = daily.select("day", "reviews", "reviewers", back.alias("back")).select(
        F.expr("date_add(day, back)").alias("day"), "back", F.expr("if(back = 0, reviews, null)").alias("reviews"), "reviewers")
    actives = [F.expr(f"hll_sketch_estimate(hll_union_agg(reviewers) FILTER (WHERE back < {p}))").alias(f"active_{p}") for p in periods]
    return shared.groupBy("day").agg(F.max("reviews").alias("reviews"), *actives).where("reviews is not null")
