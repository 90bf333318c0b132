"""Weighted linear regression on named column expressions."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

INTERCEPT = "intercept"
# Minimal regularization to keep the fit solvable when terms are constant or collinear.
_L2_PENALTY = 1e-4
# Round to this precision because further digits depend on task completion order.
_DIGITS = 7


def fit_linear(
    df: DataFrame, terms: Mapping[str, Column], label: Column, weight: Column
) -> dict[str, float]:
    """Return the fitted coefficients for each term and ``INTERCEPT``. ``df`` must not be empty."""
    features = array_to_vector(array(*[term.cast("double") for term in terms.values()]))
    training_df = df.select(
        features.alias("features"), label.alias("label"), weight.alias("weight")
    )
    model = LinearRegression(
        solver="normal", regParam=_L2_PENALTY, weightCol="weight"
    ).fit(training_df)
    coefficients = {INTERCEPT: model.intercept, **dict(zip(terms, model.coefficients))}
    return {
        name: round(float(coefficient), _DIGITS)
        for name, coefficient in coefficients.items()
    }


def predict_linear(
    coefficients: Mapping[str, float], terms: Mapping[str, Column]
) -> Column:
    """Return the linear prediction as a native column expression."""
    products = (
        term.cast("double") * coefficients[name] for name, term in terms.items()
    )
    return sum(products, lit(coefficients[INTERCEPT]))
