"""Analyses of loaded reviews.

Most take *valid reviews*: one row per review id, the version from the line
with the greatest (file_ts, path, line_no), as produced by
``dedupe_reviews``.  Aggregations group with partial (map-side)
aggregation, so the business that holds a large share of all reviews is
reduced inside each task before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.text import usable_date_text, usable_datetime, words
from recordflow.operators.latest import latest_by_key
from recordflow.operators.topk import top_k_per_group
from recordflow.session import stored
from recordflow.specs import REVIEW

LINE_ORDER = ("file_ts", "path", "line_no")
STAR_VALUES = (1.0, 2.0, 3.0, 4.0, 5.0)

#: What ``duplicate_review_lines`` returns, as DuckDB SQL over the landing tables.
REPEATED_LINES_SQL = """
WITH g AS (
    SELECT value, count(*) AS copies, count(DISTINCT path) AS files,
           arg_min(path, (file_ts, path, line_no)) AS first_path,
           arg_min(line_no, (file_ts, path, line_no)) AS first_line_no
    FROM review_lines GROUP BY value HAVING count(*) >= 2)
SELECT value, copies, files, first_path, first_line_no FROM g
"""


def dedupe_reviews(review_data: DataFrame, keep_origin: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """One current row per review id from review data rows with their line origin.

    ``review_data`` holds the review columns plus file_ts, path and line_no.
    The kept row is the one whose line has the greatest (file_ts, path,
    line_no); exact repeats and older versions are dropped.  Name the
    ``columns`` that are needed, so that others, long texts above all, are
    not shuffled; by default all review columns are kept.
    """
    kept = [*(columns or REVIEW.columns), *(LINE_ORDER if keep_origin else ())]
    latest = latest_by_key(review_data, ["review_id"], LINE_ORDER, [c for c in kept if c != "review_id"])
    return latest.select(*kept)


def reviews_per_business(valid: DataFrame) -> DataFrame:
    """Review count, rated count, mean stars and distinct users per business."""
    return valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("user_id").alias("users"),
    )


def also_reviewed_businesses(valid: DataFrame, k: int = 3, busy: int = 1000) -> DataFrame:
    """For each business, the ``k`` others that share most reviewers with it (ties by id).

    Reviewers of up to ``busy`` businesses give one row per pair of them.
    That would grow with the square of what a reviewer covers, so busier ones
    are counted otherwise: businesses with the same busy reviewers form one
    circle, and only circles are paired.  The result is exact for every ``busy``.
    """
    reviewed = stored(valid.select("user_id", "business_id").where(
        "user_id is not null and business_id is not null").distinct(), "reviewed")
    busiest = stored(reviewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy).select("user_id"),
                     "busy-reviewers")
    circles = stored(reviewed.join(busiest, "user_id").groupBy("business_id").agg(
        F.sort_array(F.collect_set("user_id")).alias("circle")), "circles")
    other = lambda df: df.withColumnRenamed("business_id", "other_business_id")

    few = reviewed.join(busiest, "user_id", "left_anti")
    pairs = few.join(other(few), "user_id").where("business_id < other_business_id").groupBy(
        "business_id", "other_business_id").agg(F.count(F.lit(1)).alias("few"))
    pairs = pairs.join(circles, "business_id", "left").join(
        other(circles).withColumnRenamed("circle", "other_circle"), "other_business_id", "left")
    busy_too = F.greatest(F.size(F.array_intersect("circle", "other_circle")), F.lit(0))  # a missing circle counts as none
    a, b = F.col("business_id"), F.col("other_business_id")
    both_ways = pairs.select((F.col("few") + busy_too).alias("shared_reviewers"), F.inline(F.array(
        F.struct(a.alias("business_id"), b.alias("other_business_id")),
        F.struct(b.alias("business_id"), a.alias("other_business_id")))))

    # A business that shares busy reviewers only can be among the best k only if it is among its circle's best k + 1.
    best = [F.desc("shared_reviewers"), F.asc("other_business_id")]
    in_circles = top_k_per_group(_circle_partners(circles, k + 1), ["circle"], best, k + 1)
    by_circle = circles.join(in_circles.drop("rank"), "circle").where("business_id != other_business_id")
    # Only the best k pairs meet those of the circles: what circles add, or repeat with a lower count, lifts no other pair.
    best_pairs = top_k_per_group(both_ways, ["business_id"], best, k).drop("rank")
    found = best_pairs.unionByName(by_circle.drop("circle")).groupBy("business_id", "other_business_id").agg(
        F.max("shared_reviewers").alias("shared_reviewers"))
    return top_k_per_group(found, ["business_id"], best, k).select(
        "business_id", "rank", "other_business_id", "shared_reviewers")


def _circle_partners(circles: DataFrame, k: int) -> DataFrame:
    """(circle, other_business_id, shared_reviewers): the first ``k`` businesses of every circle that shares a reviewer."""
    members = top_k_per_group(circles, ["circle"], [F.asc("business_id")], k).drop("rank")
    named = stored(circles.select("circle").distinct().select("circle", F.explode("circle").alias("user_id")), "circle-reviewers")
    shared = named.join(named.withColumnRenamed("circle", "other_circle"), "user_id").groupBy("circle", "other_circle").agg(
        F.count(F.lit(1)).alias("shared_reviewers"))
    return shared.join(members.select(F.col("circle").alias("other_circle"), F.col("business_id").alias("other_business_id")),
                       "other_circle").drop("other_circle")


def business_star_histogram(valid: DataFrame) -> DataFrame:
    """Reviews per exact star value (1.0 to 5.0) and the rest, per business."""
    counts = [F.count_if(F.col("stars") == s).alias(f"stars_{int(s)}") for s in STAR_VALUES]
    out = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"), *counts)
    named = [f"stars_{int(s)}" for s in STAR_VALUES]
    other = F.col("_n") - sum((F.col(c) for c in named), F.lit(0))
    return out.select("business_id", *named, other.cast("bigint").alias("other_stars"))


def reviews_by_month(valid: DataFrame) -> DataFrame:
    """Review count and mean stars per ``yyyy-MM`` month of a usable date (null month otherwise)."""
    month = F.substring(usable_date_text(F.col("date")), 1, 7)
    return valid.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars")
    )


def user_review_activity(valid: DataFrame) -> DataFrame:
    """Per reviewer: volume, mean rating, places reviewed, date span and useful votes."""
    usable = usable_date_text(F.col("date"))
    return valid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.min(usable).alias("first_date"),
        F.max(usable).alias("last_date"),
        F.coalesce(F.sum("useful"), F.lit(0)).cast("bigint").alias("useful_votes"),
    )


def top_useful_reviews(valid: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most useful reviews of each business (ties by review id)."""
    rated = valid.where(F.col("useful").isNotNull()).select("business_id", "review_id", "useful", "stars")
    top = top_k_per_group(rated, ["business_id"], [F.col("useful").desc(), F.col("review_id").asc()], k)
    return top.select("business_id", F.col("rank").cast("int").alias("rank"), "review_id", "useful", "stars")


def approx_distinct_reviewers(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reviewers per business, and its exact review count.

    The sketch merges partially on the map side, so its cost does not grow
    with the number of reviewers of the hottest business.
    """
    return valid.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reviewers"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_review_length_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of review length (code points) per star rating."""
    rows = valid.where(F.col("text").isNotNull() & F.col("stars").isin(*STAR_VALUES))
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
    return out.select(
        "stars", "reviews", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def review_term_frequencies(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words per star rating, with the reviews that hold them."""
    rows = valid.where(F.col("text").isNotNull() & F.col("stars").isin(*STAR_VALUES))
    # Sorted words show which is the first of its kind in the review, so one grouping gives both counts.
    in_order = rows.select("stars", F.array_sort(words(F.col("text"))).alias("_words"))
    marked = in_order.select("stars", F.explode(F.transform("_words", lambda w, i: F.struct(
        w.alias("word"), ((i == 0) | (F.get("_words", i - 1) != w)).alias("first")))).alias("_w"))
    per_word = marked.groupBy("stars", F.col("_w.word").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("_w.first").alias("reviews")
    )
    top = top_k_per_group(per_word, ["stars"], [F.col("occurrences").desc(), F.col("word").asc()], k)
    return top.select("stars", F.col("rank").cast("int").alias("rank"), "word", "occurrences", "reviews")


def review_sentiment_words(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words whose share among low-star reviews most exceeds their share among high-star reviews.

    Low reviews have 1 or 2 stars, high ones 4 or 5.  Differences are
    compared as whole numbers over a common denominator, so equal ones tie
    exactly and go by word.
    """
    low = F.col("stars").isin(1.0, 2.0)
    rows = valid.where(F.col("text").isNotNull() & F.col("stars").isin(1.0, 2.0, 4.0, 5.0)).select(
        low.alias("low"), F.array_distinct(words(F.col("text"))).alias("_words"))
    totals = rows.agg(F.count_if("low").alias("_lows"), F.count_if(~F.col("low")).alias("_highs"))
    per_word = rows.select("low", F.explode("_words").alias("word")).groupBy("word").agg(
        F.count_if("low").alias("_low"), F.count_if(~F.col("low")).alias("_high"))
    lows, highs = (F.greatest(F.col(c), F.lit(1)).cast("decimal(19,0)") for c in ("_lows", "_highs"))
    scored = per_word.join(F.broadcast(totals)).withColumn(  # one row of totals
        "_lead", F.col("_low").cast("decimal(19,0)") * highs - F.col("_high").cast("decimal(19,0)") * lows)
    top = scored.where("_lead > 0").orderBy(F.col("_lead").desc(), "word").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("_lead").desc(), "word"))
    return top.select(rank.alias("rank"), "word", (F.col("_low") / F.greatest("_lows", F.lit(1))).alias("low_share"),
                      (F.col("_high") / F.greatest("_highs", F.lit(1))).alias("high_share"))


def late_review_arrivals(valid_with_origin: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landing day: reviews, late (written over ``late_days`` before landing), future and unusable dates."""
    review_ts = usable_datetime(F.col("date"))
    landed = F.col("file_ts")
    cutoff = landed - F.expr(f"INTERVAL {int(late_days)} DAYS")
    return valid_with_origin.groupBy(F.to_date(landed).alias("landing_day")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(review_ts < cutoff).alias("late"),
        F.count_if(review_ts > landed).alias("future"),
        F.count_if(review_ts.isNull()).alias("unusable"),
    )


def content_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's columns: equal exactly when the values are equal (nulls equal, -0.0 = 0.0)."""
    parts = []
    for c in columns:
        col = F.col(c)
        parts.append(F.when(col == 0, F.lit(0.0)).otherwise(col) if c == "stars" else col)
    return F.sha2(F.to_json(F.array(F.struct(*[p.alias(c) for p, c in zip(parts, columns)])),
                            {"ignoreNullFields": "false"}), 256)


def conflicting_review_ids(review_data: DataFrame) -> DataFrame:
    """Review ids loaded more than once with different contents.

    Versions are counted on a digest of the nine columns, so the distinct
    count shuffles 32-byte digests rather than whole review texts.
    """
    content = content_digest(REVIEW.columns)
    out = review_data.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(content).alias("versions"),
        F.min("file_ts").alias("first_ts"),
        F.max("file_ts").alias("last_ts"),
    )
    return out.where(F.col("versions") > 1)


def duplicate_review_lines(lines: DataFrame) -> DataFrame:
    """Lines delivered two or more times byte for byte, and where each first appeared.

    Rows are grouped on a SHA-256 digest of the text, so texts stay out of
    that shuffle.  The first places are stored before they meet the texts:
    few of them are then broadcast, by their measured size, and the texts are
    not shuffled at all.
    """
    firsts = stored(
        lines.groupBy(F.sha2("value", 256).alias("_digest")).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("path").alias("files"),
            F.min(F.struct("file_ts", "path", "line_no")).alias("_first"),
        ).where("copies >= 2").select(
            "_digest", "copies", "files", F.col("_first.path").alias("first_path"), F.col("_first.line_no").alias("first_line_no")),
        "repeated-lines",
    )
    here = (F.col("path") == F.col("first_path")) & (F.col("line_no") == F.col("first_line_no"))
    found = lines.select("path", "line_no", "value").join(firsts, here & (F.sha2("value", 256) == F.col("_digest")))
    found = found.dropDuplicates(["_digest"])  # a place may itself be listed twice
    return found.select("value", "copies", "files", "first_path", "first_line_no")


def approx_heavy_businesses(review_data: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all review data rows.

    Counts are exact: a grouped count combines on the map side, so the
    shuffle carries one small row per business per task however skewed the
    keys are, and exact counts meet any error bound on the estimates.  The
    total is one scalar computed first.
    """
    total = int(review_data.agg(F.count(F.lit(1)).alias("n")).first()["n"])
    per = review_data.groupBy("business_id").agg(F.count(F.lit(1)).alias("est_rows"))
    if total == 0:
        return per.select("business_id", "est_rows", F.lit(None).cast("double").alias("share")).where(F.lit(False))
    return per.where(F.col("est_rows") >= F.lit(min_share * total)).select(
        "business_id", "est_rows", (F.col("est_rows") / F.lit(float(total))).alias("share")
    )
