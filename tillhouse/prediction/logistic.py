"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, lit

# Round for reproducibility: summation order across tasks changes the last digits of the weights between runs.
PROBABILITY_PLACES = 8


def fit_probability(
    training_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    reg_param: float = 0.001,
) -> Column:
    """Fit a logistic regression on a 0/1 label and non-null numeric features, and return the probability expression.

    If either class is absent from the training data, skip fitting and return the Laplace-smoothed positive rate.
    """
    row_count, positive_count = training_df.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    examples = training_df.select(
        col(label_col).alias("label"),
        array_to_vector(array(*feature_cols).cast("array<double>")).alias("features"),
    )
    # With few features, iteratively reweighted least squares converges in a few passes; gradient methods need dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=reg_param, tol=1e-4
    ).fit(examples)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients.toArray(), strict=True)
    )
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), PROBABILITY_PLACES)
