"""A top-down forecast of daily units per product.

Most products' sales are too sparse to estimate weekly seasonality. Total units are therefore
forecast from the overall level and weekday seasonality, then allocated to products by sales share.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, lit, posexplode


@dataclass(frozen=True)
class HalfLives:
    """Exponential decay half-lives, in days, for the overall level, weekday seasonality and product share."""

    level: float = 10
    pattern: float = 90
    share: float = 120


def forecast_units(
    sales: DataFrame,
    start: date,
    horizon_days: int = 14,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Forecast daily units for ``horizon_days`` from ``start``, for each product sold before that date.

    Uses all earlier sales, exponentially weighted according to ``half_lives``.
    """
    age = datediff(lit(start), "sales_date")
    history = sales.where(
        col("product_id").isNotNull() & (col("quantity") > 0) & (age > 0)
    )
    # Safe to collect: at most one row per calendar day.
    units_by_age = dict(history.groupBy(age).agg(F.sum("quantity")).collect())
    week_forecast = _forecast_next_week(units_by_age, half_lives)

    # Decay relative to the latest sale, so the weights cannot all underflow and leave shares undefined.
    min_age = min(units_by_age, default=0)
    weighted_units = F.sum(
        col("quantity") * 0.5 ** ((age - min_age) / half_lives.share)
    )
    total_weighted_units = sum(
        units * 0.5 ** ((lag - min_age) / half_lives.share)
        for lag, units in units_by_age.items()
    )

    shop_units = lit([week_forecast[day % 7] for day in range(horizon_days)])
    return (
        history.groupBy("product_id")
        .agg((weighted_units / total_weighted_units).alias("share"))
        .select(
            "product_id", "share", posexplode(shop_units).alias("ahead", "shop_units")
        )
        .select(
            "product_id",
            date_add(lit(start), "ahead").alias("forecast_date"),
            (col("share") * col("shop_units")).alias("forecast_units"),
        )
    )


def _forecast_next_week(
    units_by_age: Mapping[int, int], half_lives: HalfLives
) -> list[float]:
    """Forecast total units for each of the next seven days from past totals keyed by age in days."""
    ages = np.arange(1, max(units_by_age, default=1) + 1)
    units = np.array([units_by_age.get(age, 0) for age in ages], float)
    if len(units) < 7:
        return [float(units.mean())] * 7
    # Detrend with a centered 7-day moving average so that promotions do not distort the seasonality.
    moving_avg = np.pad(np.convolve(units + 1, np.ones(7) / 7, "valid"), 3, "edge")
    weekday = -ages % 7
    seasonal_weights = 0.5 ** (ages / half_lives.pattern)
    seasonality = np.bincount(
        weekday, seasonal_weights * (units + 1) / moving_avg
    ) / np.bincount(weekday, seasonal_weights)
    level_weights = 0.5 ** (ages / half_lives.level)
    return (
        seasonality * (level_weights @ units) / (level_weights @ seasonality[weekday])
    ).tolist()
