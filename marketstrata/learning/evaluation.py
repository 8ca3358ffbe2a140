"""Helpers for train/test splits and for computing and logging evaluation metrics."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.times import to_calendar_date
from marketstrata.operators.frames import create_literal_df
from marketstrata.storage.warehouse import AUDIT, Warehouse

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on data from this date onward.
DEFAULT_CUTOFF = date(2018, 10, 1)

MODEL_QUALITY_TABLE = "model_quality"


def is_before(timestamp_col: Column | str, cutoff: date) -> Column:
    """Return whether a wall-clock timestamp is before the start of the ``cutoff`` date."""
    return to_calendar_date(timestamp_col) < F.lit(cutoff)


def compute_ranking_metrics(
    scored_df: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Return the labelled row count and ROC AUC. The AUC is ``None`` unless both classes are present."""
    labelled_df = scored_df.select(score_col, F.col(label_col).cast("double")).dropna()
    num_rows, num_positives = labelled_df.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return {
        "held_out_rows": num_rows,
        "area_under_roc": (
            evaluator.evaluate(labelled_df) if 0 < num_positives < num_rows else None
        ),
    }


def log_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and append them to the audit layer for tracking over time."""
    metric_values = {
        metric: None if value is None else float(value)
        for metric, value in metrics.items()
    }
    log.info("Held-out quality of %s: %s", model_name, metric_values)
    rows = [(model_name, metric, value) for metric, value in metric_values.items()]
    metrics_df = create_literal_df(
        warehouse.spark, rows, "model string, metric string, value double"
    )
    warehouse.table(AUDIT, MODEL_QUALITY_TABLE).append(
        metrics_df.withColumn("measured_at", F.current_timestamp()).coalesce(1)
    )
