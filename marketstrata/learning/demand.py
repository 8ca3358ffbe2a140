"""Forecast daily orders per state as national trend x weekday share x state share.

Small states have too few orders to estimate their own trend or weekly seasonality, so both are fitted nationally.
The full history is used, with exponentially decaying weights and a half-life of twelve weeks.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.functions.orders import PURCHASED_AT
from marketstrata.functions.times import to_calendar_date
from marketstrata.jobs import job
from marketstrata.learning import evaluation
from marketstrata.learning.evaluation import DEFAULT_CUTOFF
from marketstrata.models.access import open_models
from marketstrata.operators.frames import (
    pushdown_barrier,
    named,
    explode_rows,
    union_all,
)
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.sources.declarations import CUSTOMERS, ORDERS
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import Warehouse

DEMAND_MODEL = "daily_orders"
HORIZON_DAYS = 28

_WEEKLY_DECAY = 0.5 ** (1 / 12)


def daily_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Count ``orders`` per ``customer_state`` and purchase ``day``."""
    purchases = stg_orders.select(
        "customer_id", pushdown_barrier(day=to_calendar_date(PURCHASED_AT))
    ).dropna()
    customer_states = deduplicate_with_counts(
        stg_customers.select("customer_id", "customer_state").dropna(), "copies"
    )
    purchases_with_state = lookup_join(
        purchases, customer_states, "customer_id", "inner"
    )
    return purchases_with_state.groupBy("customer_state", "day").agg(
        F.sum("copies").alias("orders")
    )


def _fit_weekly_trend(
    num_weeks: int,
    weighted_orders: float,
    weighted_cross_products: float,
    weighted_squares: float,
) -> tuple[float, float]:
    """Estimate the latest week's order level and weekly growth by weighted ridge regression, including empty weeks.

    The penalty is derived from the residual variance and scales the slope by t^2 / (1 + t^2), where t is its
    t-statistic. A short or noisy history yields almost no growth, while a long, stable one retains the full slope.
    """
    age_weeks = np.arange(num_weeks)
    weights = _WEEKLY_DECAY**age_weeks
    mean_age = weights @ age_weeks / weights.sum()
    mean_orders = weighted_orders / weights.sum()
    centered_cross_products = weighted_cross_products - mean_age * weighted_orders
    slope = centered_cross_products / (weights @ (age_weeks - mean_age) ** 2 or 1.0)
    scaled_explained_ss = slope * centered_cross_products * max(num_weeks - 2, 0)
    residual_ss = max(
        weighted_squares
        - mean_orders * weighted_orders
        - slope * centered_cross_products,
        0.0,
    )
    slope *= scaled_explained_ss / (scaled_explained_ss + residual_ss or 1.0)
    return float(mean_orders - slope * mean_age), float(-slope)


def forecast(
    daily_counts: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily orders per state for ``horizon_days`` from ``start_date``, using only earlier data."""
    days_ago = F.datediff(F.lit(start_date), "day")
    age_weeks = F.floor((days_ago - 1) / 7)
    decayed_orders = F.col("orders") * F.pow(F.lit(_WEEKLY_DECAY), age_weeks)
    history = daily_counts.filter(days_ago > 0)
    weekday_aggs = {
        f"weekday_{day}": F.sum(F.when(F.weekday("day") == day, F.col("orders")))
        for day in range(7)
    }
    aggregations = {
        "orders": F.sum("orders"),
        "weighted": F.sum(decayed_orders),
        **weekday_aggs,
    }
    weekly_totals = history.groupBy(age_weeks.alias("age")).agg(*named(aggregations))
    (
        num_weeks,
        weighted_orders,
        weighted_cross_products,
        weighted_squares,
        *weekday_counts,
    ) = weekly_totals.agg(
        zero_if_null(F.max("age")) + 1,
        *(
            zero_if_null(F.sum(F.col("weighted") * factor))
            for factor in (F.lit(1), F.col("age"), F.col("orders"))
        ),
        *(zero_if_null(F.sum(weekday_col)) + 1 for weekday_col in weekday_aggs),
    ).first()
    level, growth = _fit_weekly_trend(
        num_weeks, weighted_orders, weighted_cross_products, weighted_squares
    )

    def forecast_national_orders(offset: int) -> dict[str, object]:
        day = start_date + timedelta(days=offset)
        weekly_forecast = max(level + growth * (1 + offset // 7), 0.0)
        return {
            "day": day,
            "national": float(
                weekly_forecast * weekday_counts[day.weekday()] / sum(weekday_counts)
            ),
        }

    state_shares = history.groupBy("customer_state").agg(
        (F.sum(decayed_orders) / (weighted_orders or 1.0)).alias("share")
    )
    return state_shares.select(
        "*", explode_rows(map(forecast_national_orders, range(horizon_days)))
    ).select(
        "customer_state",
        "day",
        (F.col("share") * F.col("national")).alias("forecast_orders"),
    )


def compute_forecast_errors(
    daily_counts: DataFrame,
    forecasts: DataFrame,
    start_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> dict[str, float]:
    """Compute the mean absolute error of daily totals for the forecast and for a trailing-mean baseline."""
    offset = F.datediff("day", F.lit(start_date))
    daily_totals = (
        union_all([daily_counts, forecasts])
        .filter(offset.between(-horizon_days, horizon_days - 1))
        .groupBy(offset)
        .agg(zero_if_null(F.sum("orders")), zero_if_null(F.sum("forecast_orders")))
    )
    actual, predicted = np.zeros((2, 2 * horizon_days))
    for day_offset, orders, forecast_orders in daily_totals.collect():
        actual[horizon_days + day_offset], predicted[horizon_days + day_offset] = (
            orders,
            forecast_orders,
        )
    return {
        "held_out_orders": actual[horizon_days:].sum(),
        "mean_absolute_error": np.abs(predicted - actual)[horizon_days:].mean(),
        "error_of_recent_mean": np.abs(
            actual[:horizon_days].mean() - actual[horizon_days:]
        ).mean(),
    }


@job
def forecast_daily_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast daily orders per customer state for the four weeks starting at the cutoff."""
    models = open_models(spark, data_dir)
    daily_counts = materialize(
        daily_orders(models.staged(ORDERS), models.staged(CUSTOMERS))
    )
    forecasts = forecast(daily_counts, cutoff)
    metrics = compute_forecast_errors(daily_counts, forecasts, cutoff)
    evaluation.log_model_metrics(
        warehouse or Warehouse.trial(spark), DEMAND_MODEL, metrics
    )
    return forecasts
