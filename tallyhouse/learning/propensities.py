"""Propensity models for order cancellations and repeat purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    hour,
    least,
    lit,
    when,
)

from tallyhouse.functions.money import amount
from tallyhouse.functions.times import day_of
from tallyhouse.learning.logistic import quantized_log1p, fit_logistic_regression
from tallyhouse.schema import MARKET_CURRENCIES
from tallyhouse.scratch import materialize

_DAY_PARTS = {"night": (0, 5), "morning": (6, 11), "evening": (18, 23)}
_LOOKBACK_DAYS = 56


def predict_cancellation_risk(lines: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on orders placed before ``cutoff_date`` and predict the cancellation ``risk`` of the rest.

    ``cancelled`` is the ground-truth label. Features use only data available at checkout. Lines are
    deduplicated first, because additional versions of a line would leak the label.
    """
    items = (
        lines.dropna(subset=["order_id", "order_ts"])
        .groupBy(
            "order_id", "order_ts", "product_id", "quantity", "unit_price", "country"
        )
        .agg(bool_or(col("status").eqNullSafe("cancelled")).alias("cancelled"))
    )
    orders = materialize(
        items.groupBy("order_id").agg(
            bool_or("cancelled").alias("cancelled"),
            F.min("order_ts").alias("placed_at"),
            F.max(array_position(lit(list(MARKET_CURRENCIES)), col("country"))).alias(
                "market"
            ),
            count("*").alias("items"),
            F.sum("quantity").alias("units"),
            F.sum(amount()).alias("amount"),
        )
    )
    features = {
        **{name: quantized_log1p(col(name)) for name in ("items", "units", "amount")},
        **{
            name: hour("placed_at").between(*hours)
            for name, hours in _DAY_PARTS.items()
        },
        **{
            name: col("market") == index
            for index, name in enumerate(MARKET_CURRENCIES, start=1)
        },
    }
    is_training = day_of("placed_at") < lit(cutoff_date)
    risk = fit_logistic_regression(orders.where(is_training), features, "cancelled")
    return orders.where(~is_training).select(
        "order_id", "cancelled", risk.alias("risk")
    )


def predict_repeat_propensity(
    sales: DataFrame, cutoff_date: date, horizon_days: int = 28
) -> DataFrame:
    """Predict each existing customer's ``propensity`` to buy in the ``horizon_days`` from ``cutoff_date``.

    ``bought_again`` is the ground-truth label. The model is trained on the preceding period,
    whose labels are fully known by ``cutoff_date``.
    """
    purchases = materialize(
        sales.dropna(subset="customer_id")
        .select("customer_id", "sales_date")
        .distinct()
    )
    features = {
        "habit": quantized_log1p(col("recent_purchase_days")),
        "absence": quantized_log1p(least("days_since_last", lit(_LOOKBACK_DAYS))),
        "tenure": quantized_log1p(least("days_since_first", lit(_LOOKBACK_DAYS))),
    }
    training_data = _customer_features_as_of(
        purchases, cutoff_date - timedelta(days=horizon_days), horizon_days
    )
    propensity = fit_logistic_regression(training_data, features, "bought_again")
    return _customer_features_as_of(purchases, cutoff_date, horizon_days).select(
        "customer_id", "bought_again", propensity.alias("propensity")
    )


def _customer_features_as_of(
    purchases: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time customer features and the ``bought_again`` label for the next ``horizon_days``."""
    age = datediff(lit(as_of_date), "sales_date")
    return (
        purchases.groupBy("customer_id")
        .agg(
            count_if(age.between(1, _LOOKBACK_DAYS)).alias("recent_purchase_days"),
            F.min(when(age > 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            bool_or(age.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .where(col("days_since_first") > 0)
    )
