"""Predicting a review's star rating from its text."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import NON_WORD
from recordflow.plans.reviews import STAR_VALUES
from recordflow.session import stored


def rated_reviews(valid_with_origin: DataFrame) -> DataFrame:
    """Valid reviews with text and a star value of exactly 1.0 to 5.0."""
    return valid_with_origin.where(F.col("text").isNotNull() & F.col("stars").isin(*STAR_VALUES))


def star_model_pipeline(features: int = 1 << 16, reg: float = 0.05) -> Pipeline:
    """Words, hashed word presence, inverse document frequency and a multinomial logistic model.

    The model learns one class per star value (label = stars - 1).
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_words", pattern=NON_WORD, toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features, binary=True),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=3),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_prob",
                           family="multinomial", regParam=reg, maxIter=60),
    ])


def median_class(probabilities: Column, classes: int = 5) -> Column:
    """1-based class at which the cumulative probability first reaches one half.

    The median of the predicted distribution minimises the expected absolute error.
    """
    p = vector_to_array(probabilities)
    cumulative = F.transform(
        F.sequence(F.lit(1), F.lit(classes)),
        lambda i: F.aggregate(F.slice(p, 1, i), F.lit(0.0), lambda acc, x: acc + x),
    )
    return F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True).cast("double")


def train_star_model(train: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the star model on reviews ``with_terms`` and save it to ``model_path`` when given.

    The model takes reviews with their text.
    """
    *text_stages, idf, classifier = star_model_pipeline().getStages()
    weights = idf.fit(train)
    labelled = weights.transform(train).select("_features", (F.col("stars") - 1).alias("_label"))
    model = PipelineModel([*text_stages, weights, classifier.fit(labelled)])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def with_terms(reviews: DataFrame) -> DataFrame:
    """Reviews with their hashed words, as the star model counts them, in place of their text."""
    return PipelineModel(star_model_pipeline().getStages()[:-2]).transform(reviews).drop("text", "_words")


def predict_review_stars(valid_with_origin: DataFrame, cutoff: str = "2022-03-15 00:00:00",
                         model_path: str | None = None) -> DataFrame:
    """Train on reviews landed before ``cutoff`` and predict the stars of those landed at or after it.

    Only the earlier reviews are used for training; the fitted model is
    saved to ``model_path`` when given.  Predictions lie in [1, 5].
    """
    # Fitting passes over the data many times.  So the reviews are parsed and their words hashed once, and read
    # back in few large parts: in every pass each part sends its own copy of all the model's coefficients.
    rated = stored(with_terms(rated_reviews(valid_with_origin).select("review_id", "text", "stars", "file_ts")), "rated-reviews")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    model = train_star_model(rated.where(F.col("file_ts") < cut), model_path)
    scored = PipelineModel(model.stages[-2:]).transform(rated.where(F.col("file_ts") >= cut))
    return scored.select("review_id", median_class(F.col("_prob")).alias("predicted"))
