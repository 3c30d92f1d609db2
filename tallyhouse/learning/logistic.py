"""Logistic regression on binned features, fitted on grouped counts instead of individual rows."""

from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
)

from tallyhouse.scratch import materialize_with_metrics

# Round coefficients to remove floating-point noise caused by the summation order across tasks.
_COEFFICIENT_DIGITS = 7


def quantized_log1p(value: Column) -> Column:
    """Return ``ln(1 + value)`` rounded to the nearest 0.25. Null and negative values are treated as zero."""
    return F.round(log1p(greatest(value.cast("double"), lit(0))) * 4) / 4


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label_column: str
) -> Column:
    """Fit a model and return an expression for the probability that ``label_column`` is true.

    The expression can score any DataFrame with the feature inputs. Features must have low
    cardinality; null is treated as zero. Labels are counted per feature combination in one pass,
    and the fit iterates over those counts only. Falls back to the smoothed base rate if there are
    fewer than two classes or all features are constant.
    """
    inputs = {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }
    grouped_counts, metrics = materialize_with_metrics(
        examples.groupBy(*(value.alias(name) for name, value in inputs.items())).agg(
            count("*").alias("_cases"), count_if(label_column).alias("_hits")
        ),
        _cases=F.sum("_cases"),
        _hits=F.sum("_hits"),
        **{name: F.min(name) < F.max(name) for name in inputs},
    )
    num_examples = metrics["_cases"] or 0
    num_positives = metrics["_hits"] or 0
    varying_features = [name for name in inputs if metrics[name]]
    if num_positives in (0, num_examples) or not varying_features:
        return lit((num_positives + 0.5) / (num_examples + 1))

    training_data = VectorAssembler(
        inputCols=varying_features, outputCol="features"
    ).transform(grouped_counts.withColumn("label", col("_hits") / col("_cases")))
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="_cases", regParam=10 / num_examples
    )
    model = regression.fit(training_data)
    intercept, *weights = (
        round(float(coefficient), _COEFFICIENT_DIGITS)
        for coefficient in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (weight * inputs[name] for name, weight in zip(varying_features, weights)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))
