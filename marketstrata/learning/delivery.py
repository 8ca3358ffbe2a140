"""Predict delivery duration and late-delivery risk at purchase time.

Both predictions use the same model of log delivery days: a regression on route features, plus residual
effects for the seller, destination state and week of the year. The effects are stored in a table and
joined at scoring time, so the model scales with the number of sellers without having to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.geo import great_circle_km
from marketstrata.functions.measures import zero_if_null
from marketstrata.functions.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivery_days,
    late_flag,
)
from marketstrata.functions.times import calendar_days_between, to_calendar_date
from marketstrata.jobs import job
from marketstrata.learning import evaluation
from marketstrata.learning.evaluation import DEFAULT_CUTOFF, is_before
from marketstrata.learning.stored_model import VersionedModel
from marketstrata.models.access import Models, open_models
from marketstrata.operators.frames import named, explode_rows
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.sources.declarations import ORDERS, PRODUCTS
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import Warehouse

# Pseudo-count per factor: the number of zero-residual deliveries added to shrink its effects toward zero.
_SHRINKAGE = {"seller_id": 3, "customer_state": 20, "purchase_week": 100}

# Default prediction when there is no training data.
_FALLBACK_DELIVERY_DAYS = 10
# Upper bound that keeps predictions finite for extreme inputs.
_MAX_LOG_DAYS = 20.0


def _deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deterministically select one row per key, preferring non-null values."""
    return (
        df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    )


def build_order_features(models: Models) -> DataFrame:
    """Return each order row with its purchase-time features and the labels for training and evaluation."""
    product_weights = _deduplicate_by_key(
        models.staged(PRODUCTS), "product_id", "product_weight_g"
    )
    shipments = (
        lookup_join(models.fct_order_items(), product_weights, "product_id")
        .groupBy("order_id")
        .agg(
            F.min_by(
                "seller_id",
                F.struct(F.isnull("seller_id"), "order_item_id", "seller_id"),
            ).alias("seller_id"),
            F.sum("product_weight_g").alias("grams"),
        )
    )
    orders = lookup_join(models.staged(ORDERS), shipments, "order_id")
    for role, dimension in (
        ("seller", models.dim_sellers()),
        ("customer", models.dim_customers()),
    ):
        addresses = _deduplicate_by_key(
            dimension, f"{role}_id", f"{role}_lat", f"{role}_lng", f"{role}_state"
        )
        orders = lookup_join(orders, addresses, f"{role}_id")
    features = {
        "purchase_week": F.weekofyear(to_calendar_date(PURCHASED_AT)).cast("string"),
        "promised_days": calendar_days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
        "distance_km": great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        ),
        "within_state": F.col("seller_state") == F.col("customer_state"),
    }
    labels = {"delivery_days": delivery_days(), "is_late_delivery": late_flag()}
    return orders.select(
        "order_id",
        PURCHASED_AT,
        "seller_id",
        "customer_state",
        "grams",
        *named(features | labels),
        DELIVERED,
    )


def _log_days(days_col: str) -> Column:
    return F.log1p(F.greatest(F.col(days_col), F.lit(0)))


def _to_numeric_features(*features: Column) -> list[Column]:
    return [zero_if_null(feature.cast("double")) for feature in features]


def _route_features() -> list[Column]:
    distance = F.col("distance_km")
    log_grams = F.log1p(F.greatest("grams", F.lit(0)))
    return _to_numeric_features(
        distance, F.sqrt(distance), distance.isNull(), F.col("within_state"), log_grams
    )


def _risk_features() -> list[Column]:
    slack = F.when(
        F.isnotnull("promised_days"), _log_days("promised_days") - F.col("expected")
    )
    return _to_numeric_features(slack, slack.isNull(), F.col("expected"))


def _build_training_examples(
    df: DataFrame, features: Sequence[Column], prior_labels: list[float]
) -> DataFrame:
    """Convert ``df``, which must have ``label`` and ``weight`` columns, to MLlib input. MLlib scans it several times.

    Adds ``prior_labels`` examples with near-zero weight so a model can be fitted on empty or single-class data.
    """
    prior_examples = df.sparkSession.range(1, numPartitions=1).select(
        F.lit([0.0] * len(features)), F.explode(F.lit(prior_labels)), F.lit(1e-3)
    )
    examples = df.select(F.array(*features).alias("features"), "label", "weight").union(
        prior_examples
    )
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the linear predictor as a column expression, which avoids building a vector for every row."""
    return sum(
        (float(coef) * feature for coef, feature in zip(model.coefficients, features)),
        model.intercept,
    )


@dataclass(frozen=True)
class DurationModel(VersionedModel):
    """Route regression with residual effects, trained on delivered orders from :func:`build_order_features`."""

    name = "delivery_days"

    route: LinearRegressionModel
    effects: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> DurationModel:
        """Fit the route regression, then aggregate its residuals for each seller, state and week."""
        labelled_df = train_df.withColumns(
            {"label": _log_days("delivery_days"), "weight": F.lit(1.0)}
        )
        regression = LinearRegression(
            solver="normal", regParam=1e-6, weightCol="weight"
        )
        features = _route_features()
        route_model = regression.fit(
            _build_training_examples(
                labelled_df, features, [math.log1p(_FALLBACK_DELIVERY_DAYS)]
            )
        )
        route_model.save(f"{folder}/route")

        factor_levels = explode_rows(
            {"factor": factor, "level": F.col(factor)} for factor in _SHRINKAGE
        )
        effects = (
            labelled_df.withColumn(
                "residual", F.col("label") - _linear_predictor(route_model, features)
            )
            .select(factor_levels, "residual")
            .groupBy("factor", "level")
            .agg(
                F.sum("residual").alias("residual_sum"),
                F.count("*").alias("deliveries"),
            )
        )
        effects.write.parquet(f"{folder}/effects")
        return cls(
            route_model,
            train_df.sparkSession.read.schema(effects.schema).parquet(
                f"{folder}/effects"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DurationModel:
        return cls(
            LinearRegressionModel.load(f"{folder}/route"),
            spark.read.parquet(f"{folder}/effects"),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_days``, the predicted median delivery duration."""
        log_days = F.least(F.greatest("expected", F.lit(0.0)), F.lit(_MAX_LOG_DAYS))
        return self.with_expected(rows).select(
            *rows.columns, F.expm1(log_days).alias("predicted_days")
        )

    def with_expected(self, rows: DataFrame, leave_out_own: bool = False) -> DataFrame:
        """Add the ``expected`` log delivery days.

        For training rows, set ``leave_out_own`` to use leave-one-out effects and avoid target leakage.
        """
        scored_df = rows.withColumn(
            "by_route", _linear_predictor(self.route, _route_features())
        )
        expected = F.col("by_route")
        own_residual = (
            (_log_days("delivery_days") - expected) if leave_out_own else F.lit(0.0)
        )
        for factor, shrinkage in _SHRINKAGE.items():
            factor_effects = self.effects.filter(F.col("factor") == factor).select(
                "level", "residual_sum", "deliveries"
            )
            scored_df = lookup_join(
                scored_df,
                factor_effects.toDF(factor, f"{factor}_sum", f"{factor}_count"),
                factor,
            )
            num_deliveries = F.col(f"{factor}_count") - int(leave_out_own)
            expected += zero_if_null(
                (F.col(f"{factor}_sum") - own_residual) / (num_deliveries + shrinkage)
            )
        return scored_df.select(*rows.columns, expected.alias("expected"))


@dataclass(frozen=True)
class LatenessModel(VersionedModel):
    """Logistic regression of late-delivery risk on the slack between promised and expected delivery days."""

    name = "late_delivery"

    duration: DurationModel
    risk: LogisticRegressionModel

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> LatenessModel:
        """Fit the duration model, then the late-delivery classifier.

        Expected days are binned to about 1% and duplicates become weighted rows, so each iteration scans few rows.
        """
        duration_model = DurationModel.fit(train_df, folder)
        binned_df = duration_model.with_expected(train_df, leave_out_own=True).select(
            F.round("expected", 2).alias("expected"),
            "promised_days",
            F.col("is_late_delivery").alias("label"),
        )
        classifier = LogisticRegression(regParam=1e-4, tol=1e-4, weightCol="weight")
        risk_model = classifier.fit(
            _build_training_examples(
                materialize(deduplicate_with_counts(binned_df, "weight")),
                _risk_features(),
                [0.0, 1.0],
            )
        )
        risk_model.save(f"{folder}/risk")
        return cls(duration_model, risk_model)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LatenessModel:
        return cls(
            DurationModel.load(spark, folder),
            LogisticRegressionModel.load(f"{folder}/risk"),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``late_probability``."""
        probability = 1 / (1 + F.exp(-_linear_predictor(self.risk, _risk_features())))
        return self.duration.with_expected(rows).select(
            *rows.columns, probability.alias("late_probability")
        )


def _split_train_test(cutoff: date, models: Models) -> tuple[DataFrame, DataFrame]:
    """Split orders into train (purchased and delivered before the cutoff) and test (purchased on or after it)."""
    features_df = materialize(build_order_features(models))
    is_purchased_before_cutoff = is_before(PURCHASED_AT, cutoff)
    return features_df.filter(
        is_purchased_before_cutoff & is_before(DELIVERED, cutoff)
    ), features_df.filter(~is_purchased_before_cutoff)


def _max_prediction_per_order(scored_df: DataFrame, prediction_col: str) -> DataFrame:
    return (
        scored_df.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(prediction_col).alias(prediction_col))
    )


@job
def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict delivery days for orders purchased on or after the cutoff, to improve delivery estimates."""
    warehouse = warehouse or Warehouse.trial(spark)
    train_df, test_df = _split_train_test(cutoff, open_models(spark, data_dir))
    model = (
        DurationModel.train(train_df, warehouse)
        if retrain
        else DurationModel.latest(warehouse)
    )
    scored_df = materialize(model.predict(test_df))

    actual_days = F.col("delivery_days")
    median_days = train_df.agg(F.percentile_approx(actual_days, 0.5)).scalar()
    metrics_df = scored_df.agg(
        F.count(actual_days).alias("held_out_rows"),
        F.avg(F.abs(F.col("predicted_days") - actual_days)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(median_days - actual_days)).alias("error_of_usual_days"),
    )
    evaluation.log_model_metrics(warehouse, model.name, metrics_df.first().asDict())
    return _max_prediction_per_order(scored_df, "predicted_days")


@job
def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    retrain: bool = True,
) -> DataFrame:
    """Predict the probability of late delivery for orders purchased on or after the cutoff."""
    warehouse = warehouse or Warehouse.trial(spark)
    train_df, test_df = _split_train_test(cutoff, open_models(spark, data_dir))
    model = (
        LatenessModel.train(train_df, warehouse)
        if retrain
        else LatenessModel.latest(warehouse)
    )
    scored_df = materialize(model.predict(test_df))
    metrics = evaluation.compute_ranking_metrics(
        scored_df, "late_probability", "is_late_delivery"
    )
    evaluation.log_model_metrics(warehouse, model.name, metrics)
    return _max_prediction_per_order(scored_df, "late_probability")
