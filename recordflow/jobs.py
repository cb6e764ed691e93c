"""Named jobs over a folder of landing tables.

Each function takes a SparkSession and the folder that holds the landing
tables as Parquet (``review_lines``, ``business_lines``, ``covid_lines``,
``covid_messages``, ``load_requests``) and returns the job's result as a
DataFrame.  Jobs that write tables write them under a fresh folder in the
session's shared checkpoint root and return what they wrote.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.classify import classify_lines, classify_messages
from recordflow.plans import business as B
from recordflow.plans import covid as C
from recordflow.plans import joined as J
from recordflow.plans import listings as L
from recordflow.plans import quality as Q
from recordflow.plans import reviews as R
from recordflow.plans import trends
from recordflow.plans.loads import load_lines, load_messages
from recordflow.plans.quarantine import Quarantine
from recordflow.plans.requests import run_load_requests as _run_requests
from recordflow.session import work_dir
from recordflow.sources.lines import line_table
from recordflow.sources.messages import read_message_log
from recordflow.sources.tables import Warehouse
from recordflow.specs import BUSINESS, COVID, REVIEW


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def review_lines(spark, tables_dir):
    return line_table(spark, f"{tables_dir.rstrip('/')}/review_lines.parquet")


def business_lines(spark, tables_dir):
    return line_table(spark, f"{tables_dir.rstrip('/')}/business_lines.parquet")


def covid_lines(spark, tables_dir):
    return line_table(spark, f"{tables_dir.rstrip('/')}/covid_lines.parquet")


def covid_messages(spark, tables_dir):
    return read_message_log(spark, f"{tables_dir.rstrip('/')}/covid_messages.parquet")


def _data(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("error_kind").isNull())


def review_data(spark, tables_dir) -> DataFrame:
    """Review data rows with their line origin (line_id, path, file_ts, line_no)."""
    return _data(classify_lines(review_lines(spark, tables_dir), REVIEW))


def business_data(spark, tables_dir) -> DataFrame:
    """Business data rows with their line origin."""
    return _data(classify_lines(business_lines(spark, tables_dir), BUSINESS))


def covid_message_data(spark, tables_dir) -> DataFrame:
    """COVID data rows of the message log with msg_offset, message_id and publish_ts."""
    return _data(classify_messages(covid_messages(spark, tables_dir), COVID))


def valid_reviews(spark, tables_dir, *columns: str, keep_origin: bool = False) -> DataFrame:
    """The current row of each review, with the named columns or all of them."""
    return R.dedupe_reviews(review_data(spark, tables_dir), keep_origin, columns)


def current_businesses(spark, tables_dir) -> DataFrame:
    return B.business_latest_state(business_data(spark, tables_dir))


# ---------------------------------------------------------------- batch loads


def load_review_files(spark, tables_dir):
    """Load review lines into ``test.review`` and ``test.error``; return the review table."""
    wh = Warehouse(spark, work_dir(spark, "load_review_files"))
    load_lines(review_lines(spark, tables_dir), REVIEW, wh, "test.review", "test.error")
    return wh.read("test.review", REVIEW.schema)


def load_business_files(spark, tables_dir):
    """Load business lines into ``test.business`` and ``test.error``; return the business table."""
    wh = Warehouse(spark, work_dir(spark, "load_business_files"))
    load_lines(business_lines(spark, tables_dir), BUSINESS, wh, "test.business", "test.error")
    return wh.read("test.business", BUSINESS.schema)


def load_covid_files(spark, tables_dir):
    """Load COVID feature lines into ``test.covid_features`` and ``test.error``; return the feature table."""
    wh = Warehouse(spark, work_dir(spark, "load_covid_files"))
    load_lines(covid_lines(spark, tables_dir), COVID, wh, "test.covid_features", "test.error")
    return wh.read("test.covid_features", COVID.schema)


def shared_error_table(spark, tables_dir):
    """Review, business and COVID loads appending to one error table with source and kind."""
    wh = Warehouse(spark, work_dir(spark, "shared_error_table"))
    cols = ("error", "error_kind", "source")
    load_lines(review_lines(spark, tables_dir), REVIEW, wh, "test.review", "test.error", error_columns=cols)
    load_lines(business_lines(spark, tables_dir), BUSINESS, wh, "test.business", "test.error", error_columns=cols)
    load_messages(covid_messages(spark, tables_dir), COVID, wh, "test.covid_features", "test.error", error_columns=cols)
    return wh.read("test.error", T.StructType([T.StructField(c, T.StringType()) for c in ("source", "error_kind", "error")]))


def run_load_requests(spark, tables_dir):
    """Run every load request against the review and business landing lines."""
    wh = Warehouse(spark, work_dir(spark, "run_load_requests"))
    landing = {"review": review_lines(spark, tables_dir), "business": business_lines(spark, tables_dir)}
    return _run_requests(_table(spark, tables_dir, "load_requests"), landing, wh)


def resolve_record_kind(spark, tables_dir):
    return Q.resolve_record_kind(_table(spark, tables_dir, "load_requests"))


def load_summary(spark, tables_dir):
    return Q.outcome_summary({
        "review": classify_lines(review_lines(spark, tables_dir), REVIEW),
        "business": classify_lines(business_lines(spark, tables_dir), BUSINESS),
        "covid": classify_messages(covid_messages(spark, tables_dir), COVID),
    })


def publish_covid_lines(spark, tables_dir):
    """Publish every COVID feature line as a UTF-8 message to a message folder; return the messages."""
    from recordflow.sources.messages import publish_lines

    topic = work_dir(spark, "publish_covid_lines") + "/topic"
    publish_lines(covid_lines(spark, tables_dir), topic)
    return spark.read.parquet(topic)


# ------------------------------------------------------- classification views


def classify_review_lines(spark, tables_dir):
    return classify_lines(review_lines(spark, tables_dir).select("line_id", "value"), REVIEW).select(
        "line_id", "error_kind", "error")


def classify_business_lines(spark, tables_dir):
    return classify_lines(business_lines(spark, tables_dir).select("line_id", "value"), BUSINESS).select(
        "line_id", "error_kind", "error")


def classify_covid_messages(spark, tables_dir):
    return classify_messages(covid_messages(spark, tables_dir).select("msg_offset", "value"), COVID).select(
        "msg_offset", "error_kind", "error")


def decode_covid_payloads(spark, tables_dir):
    return C.decode_covid_payloads(covid_messages(spark, tables_dir))


def validate_json_lines(spark, tables_dir):
    from functools import reduce

    parts = [Q.validate_json_lines(fn(spark, tables_dir), name)
             for name, fn in (("review", review_lines), ("business", business_lines), ("covid", covid_lines))]
    return reduce(DataFrame.unionByName, parts)


def find_missing_keys(spark, tables_dir):
    return Q.find_missing_keys(review_lines(spark, tables_dir), REVIEW)


def check_review_types(spark, tables_dir):
    return Q.check_review_types(review_lines(spark, tables_dir), REVIEW)


def project_business_hours(spark, tables_dir):
    return B.project_business_hours(business_data(spark, tables_dir))


def unexpected_keys_report(spark, tables_dir):
    return Q.unexpected_keys_report({
        "review": (review_lines(spark, tables_dir), REVIEW),
        "business": (business_lines(spark, tables_dir), BUSINESS),
        "covid": (covid_lines(spark, tables_dir), COVID),
    })


def column_null_rates(spark, tables_dir):
    return Q.column_null_rates({
        "review": (_data(classify_lines(review_lines(spark, tables_dir).select("value"), REVIEW)), REVIEW),
        "business": (_data(classify_lines(business_lines(spark, tables_dir).select("value"), BUSINESS)), BUSINESS),
        "covid": (_data(classify_lines(covid_lines(spark, tables_dir).select("value"), COVID)), COVID),
    })


def error_rate_by_file(spark, tables_dir):
    return Q.error_rate_by_file({
        "review": classify_lines(review_lines(spark, tables_dir), REVIEW),
        "business": classify_lines(business_lines(spark, tables_dir), BUSINESS),
        "covid": classify_lines(covid_lines(spark, tables_dir), COVID),
    })


def _quarantined(spark, tables_dir, folder: str) -> Quarantine:
    quarantine = Quarantine(spark, folder)
    quarantine.add(
        Q.quarantine_rows(classify_lines(review_lines(spark, tables_dir), REVIEW), "review").unionByName(
            Q.quarantine_rows(classify_lines(business_lines(spark, tables_dir), BUSINESS), "business")))
    return quarantine


def quarantine_bad_lines(spark, tables_dir):
    """Append rejected review and business lines, raw and located, to a quarantine table."""
    return _quarantined(spark, tables_dir, work_dir(spark, "quarantine_bad_lines")).read()


def replay_quarantined_lines(spark, tables_dir):
    """Quarantine rejected lines, then load those that only lack keys of columns that may be null."""
    root = work_dir(spark, "replay_quarantined_lines")
    return _quarantined(spark, tables_dir, f"{root}/quarantine").replay(
        {"review": (replace(REVIEW, optional_keys=True), "test.review"),
         "business": (replace(BUSINESS, optional_keys=True), "test.business")}, Warehouse(spark, root))


def landing_gaps(spark, tables_dir):
    """Landing days of reviews and snapshot months of businesses with no or unusually few lines."""
    return Q.landing_gaps(_table(spark, tables_dir, "review_lines"), "review", "dt", "day").unionByName(
        Q.landing_gaps(_table(spark, tables_dir, "business_lines"), "business", "snapshot", "month"))


def duplicate_review_lines(spark, tables_dir):
    return R.duplicate_review_lines(review_lines(spark, tables_dir))


# ------------------------------------------------------------- review analyses


def dedupe_reviews(spark, tables_dir):
    return valid_reviews(spark, tables_dir)


def conflicting_review_ids(spark, tables_dir):
    return R.conflicting_review_ids(review_data(spark, tables_dir))


def reviews_per_business(spark, tables_dir):
    return R.reviews_per_business(valid_reviews(spark, tables_dir, "business_id", "stars", "user_id"))


def business_star_histogram(spark, tables_dir):
    return R.business_star_histogram(valid_reviews(spark, tables_dir, "business_id", "stars"))


def reviews_by_month(spark, tables_dir):
    return R.reviews_by_month(valid_reviews(spark, tables_dir, "date", "stars"))


def user_review_activity(spark, tables_dir):
    return R.user_review_activity(valid_reviews(spark, tables_dir, "user_id", "stars", "business_id", "date", "useful"))


def top_useful_reviews(spark, tables_dir):
    return R.top_useful_reviews(valid_reviews(spark, tables_dir, "business_id", "review_id", "useful", "stars"))


def approx_distinct_reviewers(spark, tables_dir):
    return R.approx_distinct_reviewers(valid_reviews(spark, tables_dir, "business_id", "user_id"))


def approx_review_length_quantiles(spark, tables_dir):
    return R.approx_review_length_quantiles(valid_reviews(spark, tables_dir, "stars", "text"))


def review_term_frequencies(spark, tables_dir):
    return R.review_term_frequencies(valid_reviews(spark, tables_dir, "stars", "text"))


def review_sentiment_words(spark, tables_dir):
    return R.review_sentiment_words(valid_reviews(spark, tables_dir, "stars", "text"))


def also_reviewed_businesses(spark, tables_dir):
    return R.also_reviewed_businesses(valid_reviews(spark, tables_dir, "user_id", "business_id"))


def late_review_arrivals(spark, tables_dir):
    return R.late_review_arrivals(valid_reviews(spark, tables_dir, "date", keep_origin=True))


def approx_heavy_businesses(spark, tables_dir):
    return R.approx_heavy_businesses(review_data(spark, tables_dir))


# ----------------------------------------------------------- business analyses


def business_latest_state(spark, tables_dir):
    """Merge the listing snapshots into a keyed business table."""
    from recordflow.plans.snapshots import BusinessState, apply_snapshots

    state = BusinessState(spark, work_dir(spark, "business_latest_state") + "/business")
    apply_snapshots(_table(spark, tables_dir, "business_lines"), state)
    return state.read()


def business_history(spark, tables_dir):
    """Merge the listing snapshots into the history table, closing replaced versions."""
    from recordflow.plans.snapshots import BusinessHistory, apply_snapshots

    history = BusinessHistory(spark, work_dir(spark, "business_history") + "/history")
    apply_snapshots(_table(spark, tables_dir, "business_lines"), history)
    return history.read().select("business_id", "valid_from", "valid_to", "is_current", *B.HISTORY_COLUMNS)


def business_snapshot_changes(spark, tables_dir):
    return B.business_snapshot_changes(business_data(spark, tables_dir))


def business_closures(spark, tables_dir):
    return B.business_closures(B.business_history(business_data(spark, tables_dir)))


def business_weekly_hours(spark, tables_dir):
    return B.business_weekly_hours(current_businesses(spark, tables_dir))


def open_businesses_at(spark, tables_dir):
    return B.open_businesses_at(current_businesses(spark, tables_dir), "Saturday", "10:30")


# ------------------------------------------------------------ joined analyses


def orphan_reviews(spark, tables_dir):
    return J.orphan_reviews(valid_reviews(spark, tables_dir, "review_id", "business_id", "user_id"), current_businesses(spark, tables_dir))


def enrich_reviews_with_business(spark, tables_dir):
    """Join valid reviews with current listings and write the wide table; return it."""
    wh = Warehouse(spark, work_dir(spark, "enrich_reviews_with_business"))
    wide = J.enrich_reviews_with_business(valid_reviews(spark, tables_dir, "review_id", "business_id", "user_id", "stars", "date"), current_businesses(spark, tables_dir))
    wh.append(wide, "analytics.review_business")
    return wh.read("analytics.review_business", wide.schema)


def city_review_summary(spark, tables_dir):
    return J.city_review_summary(valid_reviews(spark, tables_dir, "business_id", "stars"), current_businesses(spark, tables_dir))


def category_review_counts(spark, tables_dir):
    return J.category_review_counts(valid_reviews(spark, tables_dir, "business_id", "stars"), current_businesses(spark, tables_dir))


def top_businesses_per_city(spark, tables_dir):
    return J.top_businesses_per_city(valid_reviews(spark, tables_dir, "business_id", "stars"), current_businesses(spark, tables_dir))


def business_rating_drift(spark, tables_dir):
    return J.business_rating_drift(valid_reviews(spark, tables_dir, "business_id", "stars"), current_businesses(spark, tables_dir))


def business_attributes(spark, tables_dir):
    """Load the listings with every undeclared field, and list the attributes of each current business."""
    wh = Warehouse(spark, work_dir(spark, "business_attributes"))
    return L.business_attributes(L.load_listings_with_extras(business_lines(spark, tables_dir), wh, "test.business_full"))


def reviews_with_listing_then(spark, tables_dir):
    return L.reviews_with_listing_then(
        valid_reviews(spark, tables_dir, "review_id", "business_id", "date"), B.business_history(business_data(spark, tables_dir)))


def duplicate_listings(spark, tables_dir):
    return L.duplicate_listings(current_businesses(spark, tables_dir))


def trusted_business_ratings(spark, tables_dir):
    """Rate businesses by reviewers' weights; the weights go to the table ``analytics.reviewer_weights``."""
    from recordflow.plans.trust import trusted_ratings

    ratings, weights = trusted_ratings(valid_reviews(spark, tables_dir, "user_id", "business_id", "stars"))
    Warehouse(spark, work_dir(spark, "trusted_business_ratings")).append(weights, "analytics.reviewer_weights")
    return ratings


def review_rate_changes(spark, tables_dir):
    return trends.review_rate_changes(valid_reviews(spark, tables_dir, "business_id", "date"))


def active_reviewers(spark, tables_dir):
    """Store one sketch of reviewers per day, and answer every period from the stored sketches."""
    wh = Warehouse(spark, work_dir(spark, "active_reviewers"))
    daily = trends.daily_reviewers(valid_reviews(spark, tables_dir, "user_id", "date"))
    wh.append(daily, "analytics.daily_reviewers")
    return trends.active_reviewers(wh.read("analytics.daily_reviewers", daily.schema))


# -------------------------------------------------------------- COVID analyses


def covid_latest_status(spark, tables_dir):
    return C.covid_latest_status(covid_message_data(spark, tables_dir))


def covid_status_changes(spark, tables_dir):
    return C.covid_status_changes(covid_message_data(spark, tables_dir))


def covid_temporary_closures(spark, tables_dir):
    return C.covid_temporary_closures(covid_latest_status(spark, tables_dir))


def covid_flags_by_state(spark, tables_dir):
    return C.covid_flags_by_state(covid_latest_status(spark, tables_dir), current_businesses(spark, tables_dir))


def covid_redelivered_messages(spark, tables_dir):
    return C.covid_redelivered_messages(covid_messages(spark, tables_dir))


# ------------------------------------------------------------------ streaming


def publish_and_stream_covid(spark, tables_dir):
    """Publish the COVID feature lines as messages, then stream them into the feature and error tables."""
    from recordflow.sources.messages import publish_lines
    from recordflow.streaming.ingest import StreamLoad, stream_messages

    root = work_dir(spark, "publish_and_stream_covid")
    topic = f"{root}/topic"
    publish_lines(covid_lines(spark, tables_dir), topic)
    wh = Warehouse(spark, f"{root}/warehouse")
    load = StreamLoad(COVID, wh, "test.covid_features", "test.error", payload="messages")
    query = load.start(stream_messages(spark, topic, max_files_per_trigger=4), f"{root}/checkpoint")
    query.awaitTermination()
    return wh.read("test.covid_features", COVID.schema)


# ------------------------------------------------------- graph, geo and model


def user_business_components(spark, tables_dir):
    from recordflow.plans.graph import user_business_components as components

    return components(valid_reviews(spark, tables_dir, "user_id", "business_id"))


def business_geo_clusters(spark, tables_dir):
    from recordflow.plans.geo import business_geo_clusters as clusters

    return clusters(current_businesses(spark, tables_dir))


def nearest_competitors(spark, tables_dir):
    from recordflow.plans.geo import nearest_competitors as nearest

    return nearest(current_businesses(spark, tables_dir))


def predict_review_stars(spark, tables_dir):
    """Train the star model on earlier reviews, save it, and score the latest ones."""
    from recordflow.plans.ml import predict_review_stars as predict

    model_path = work_dir(spark, "predict_review_stars") + "/model"
    return predict(valid_reviews(spark, tables_dir, "review_id", "text", "stars", keep_origin=True), model_path=model_path)


def incremental_review_load(spark, tables_dir):
    """Load the review files up to 2022-02-15, then the newer ones, then re-run; return the review table."""
    import datetime as dt

    from recordflow.plans.incremental import IncrementalReviewLoad

    wh = Warehouse(spark, work_dir(spark, "incremental_review_load"))
    load = IncrementalReviewLoad(wh)
    lines = review_lines(spark, tables_dir)
    load.run(lines, until=dt.datetime(2022, 2, 15))
    load.run(lines)
    load.run(lines)
    return load.read()
