"""Classify customer reviews as complaints based on their text."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.analytics.reviews import LOW_SCORES
from marketstrata.functions.text import words
from marketstrata.jobs import job
from marketstrata.learning import evaluation
from marketstrata.learning.evaluation import DEFAULT_CUTOFF, is_before
from marketstrata.learning.stored_model import VersionedModel
from marketstrata.models.access import open_models
from marketstrata.operators.frames import create_literal_df, union_all
from marketstrata.sources.declarations import ORDER_REVIEWS
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import Warehouse

_TITLE = "review_comment_title"
_MESSAGE = "review_comment_message"
_ANSWERED = "review_answer_timestamp"
_REVIEW_COLUMNS = ("review_id", "order_id", "review_score")
_NUM_HASH_FEATURES = 1 << 17
_TERM_SMOOTHING = 1e-3


def _with_term_vector(reviews: DataFrame) -> DataFrame:
    """Add ``features``, a hashed vector of the unigrams and bigrams present in the title and message.

    The vector is L2-normalized, so that long messages do not produce overconfident predictions.
    """
    tokenized = reviews.withColumn("words", words(F.concat_ws(" ", _TITLE, _MESSAGE)))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="present",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    hashed = hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
    return (
        Normalizer(inputCol="present", outputCol="features")
        .transform(hashed)
        .select(*reviews.columns, "features")
    )


@dataclass(frozen=True)
class ComplaintModel(VersionedModel):
    """Naive Bayes classifier that predicts ``is_complaint`` from titles and messages, trained in a single pass."""

    name = "complaint_text"

    classifier: NaiveBayesModel

    @classmethod
    def fit(cls, train_df: DataFrame, model_dir: str) -> ComplaintModel:
        """Fit and save the classifier, adding one empty example per class so that both classes are always present."""
        empty_examples = create_literal_df(
            train_df.sparkSession, [(0.0,), (1.0,)], "is_complaint double"
        ).coalesce(1)
        estimator = NaiveBayes(labelCol="is_complaint", smoothing=_TERM_SMOOTHING)
        classifier = estimator.fit(
            _with_term_vector(union_all([train_df, empty_examples]))
        )
        classifier.save(model_dir)
        return cls(classifier)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ComplaintModel:
        return cls(NaiveBayesModel.load(model_dir))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``complaint_probability``, computed from the title and message only."""
        probability = vector_to_array(F.col("probability"))[1].alias(
            "complaint_probability"
        )
        return self.classifier.transform(_with_term_vector(df)).select(
            *df.columns, probability
        )


@job
def classify_review_text(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the complaint probability of each review answered on or after the cutoff, using only its text."""
    warehouse = warehouse or Warehouse.trial(spark)
    score = F.col("review_score")
    reviews = (
        open_models(spark, data_dir)
        .staged(ORDER_REVIEWS)
        .filter(F.col(_MESSAGE) != "")
        .withColumn(
            "is_complaint",
            F.when(score.between(1, 5), score.isin(*LOW_SCORES).cast("double")),
        )
    )
    train_df = reviews.filter(is_before(_ANSWERED, cutoff)).dropna(
        subset="is_complaint"
    )
    model = (
        ComplaintModel.train(train_df, warehouse)
        if retrain
        else ComplaintModel.latest(warehouse)
    )
    predictions = model.predict(reviews.filter(~is_before(_ANSWERED, cutoff)))
    scored = materialize(
        predictions.select(*_REVIEW_COLUMNS, "complaint_probability", "is_complaint")
    )
    metrics = evaluation.compute_ranking_metrics(
        scored, "complaint_probability", "is_complaint"
    )
    evaluation.log_model_metrics(warehouse, model.name, metrics)
    return scored.drop("is_complaint")
