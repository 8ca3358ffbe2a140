"""Predict a product's category from its weight, dimensions and listing attributes.

The model is Gaussian naive Bayes on log-transformed features, with each feature's variance pooled across
categories. Training takes a single aggregation. Missing features are omitted from a product's score,
whereas MLlib's implementation would require imputing them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import safe_divide, weighted_mean
from marketstrata.jobs import job
from marketstrata.learning import evaluation
from marketstrata.learning.stored_model import VersionedModel
from marketstrata.models.access import open_models
from marketstrata.operators.frames import named
from marketstrata.sources.declarations import PRODUCTS
from marketstrata.storage.scratch import materialize, materialize_with_metrics
from marketstrata.storage.warehouse import Warehouse

_CATEGORY_COL = "product_category_name"
_FEATURE_COLUMNS = [field.staged_name for field in PRODUCTS.typed_fields]

# Labelled products whose ID ends in one of these digits are held out for evaluation.
_HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

# Approximate number of category profiles sent to each task. Larger sets are scored in multiple passes.
_CATEGORIES_PER_PASS = 1000
_MIN_VARIANCE = 1e-4


def _size(measure: str) -> Column:
    return F.when(F.col(measure) >= 0, F.log1p(measure))


def _most_likely_category(
    candidates: pd.DataFrame, variances: dict[str, float]
) -> Column:
    """Return the ``cost`` and ``category`` of the lowest-cost candidate.

    ``candidates`` holds each category's product count (``products``) and log-feature means.
    """

    @F.pandas_udf("cost double, category string")
    def predict_batch(log_features: pd.DataFrame) -> pd.DataFrame:
        costs = np.tile(
            -np.log(candidates["products"].to_numpy()), (len(log_features), 1)
        )
        for measure, variance in variances.items():
            deviations = np.subtract.outer(
                log_features[measure].to_numpy(float),
                candidates[measure].to_numpy(float),
            )
            costs += np.nan_to_num(deviations) ** 2 / (2 * variance)
        return pd.DataFrame(
            {
                "cost": costs.min(axis=1),
                "category": candidates["category"].array[costs.argmin(axis=1)],
            }
        )

    return predict_batch(
        F.struct(*(_size(measure).alias(measure) for measure in variances))
    )


@dataclass(frozen=True)
class CategoryModel(VersionedModel):
    """Naive Bayes model storing per-category product counts, log-feature means and sums of squared deviations."""

    name = "product_category"

    profiles: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, folder: str) -> CategoryModel:
        def compute_feature_stats(measure: str) -> Column:
            log_value = _size(measure)
            stats = {
                "mean": F.avg(log_value),
                "scatter": F.var_pop(log_value) * F.count(log_value),
                "known": F.count(log_value),
            }
            return F.struct(*named(stats)).alias(measure)

        by_category = train_df.groupBy(F.col(_CATEGORY_COL).alias("category"))
        by_category.agg(
            F.count("*").alias("products"),
            *map(compute_feature_stats, _FEATURE_COLUMNS),
        ).write.parquet(folder)
        return cls.load(train_df.sparkSession, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryModel:
        return cls(spark.read.parquet(folder))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the most likely category as ``predicted_category``, or null if the model has no categories.

        If a category has no observed values for a feature, the global mean is used.
        """

        def compute_pooled_stats(measure: str) -> Column:
            variance = F.greatest(
                safe_divide(F.sum(f"{measure}.scatter"), F.sum(f"{measure}.known")),
                F.lit(_MIN_VARIANCE),
            )
            stats = {
                "mean": weighted_mean(f"{measure}.mean", f"{measure}.known"),
                "variance": variance,
            }
            return F.struct(*named(stats)).alias(measure)

        pooled_stats = self.profiles.agg(
            F.count("*").alias("categories"),
            *map(compute_pooled_stats, _FEATURE_COLUMNS),
        ).first()
        means = {
            measure: F.coalesce(f"{measure}.mean", F.lit(pooled_stats[measure].mean))
            for measure in _FEATURE_COLUMNS
        }
        variances = {
            measure: pooled_stats[measure].variance for measure in _FEATURE_COLUMNS
        }
        categories = self.profiles.select("category", "products", *named(means))

        scored_df = rows.withColumn(
            "best", F.lit(None).cast("struct<cost double, category string>")
        )
        num_passes = math.ceil(pooled_stats.categories / _CATEGORIES_PER_PASS)
        for pass_index in range(num_passes):
            candidates = categories.where(
                F.pmod(F.xxhash64("category"), num_passes) == pass_index
            ).toPandas()
            if not candidates.empty:
                best_candidate = F.least(
                    "best",
                    _most_likely_category(
                        candidates.sort_values("category"), variances
                    ),
                )
                scored_df = (
                    materialize(scored_df) if pass_index > 0 else scored_df
                ).withColumn("best", best_candidate)
        return scored_df.select(
            *rows.columns, F.col("best.category").alias("predicted_category")
        )


@job
def impute_product_category(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict categories for unlabelled products and for the holdout set used to evaluate the model."""
    warehouse = warehouse or Warehouse.trial(spark)
    products = open_models(spark, data_dir).staged(PRODUCTS).dropna(subset="product_id")
    is_labelled = (F.col(_CATEGORY_COL) != "").eqNullSafe(True)
    is_training_row = is_labelled & ~F.substring("product_id", -1, 1).isin(
        *_HOLDOUT_ID_SUFFIXES
    )

    train_df = products.where(is_training_row)
    model = (
        CategoryModel.train(train_df, warehouse)
        if retrain
        else CategoryModel.latest(warehouse)
    )
    scored_df = model.predict(products.where(~is_training_row))
    predictions, metrics = materialize_with_metrics(
        scored_df.select("product_id", _CATEGORY_COL, "predicted_category"),
        held_out_rows=F.count_if(is_labelled),
        accuracy=F.avg(
            F.when(
                is_labelled,
                (F.col("predicted_category") == F.col(_CATEGORY_COL)).cast("int"),
            )
        ),
    )
    evaluation.log_model_metrics(warehouse, model.name, metrics)
    return predictions
