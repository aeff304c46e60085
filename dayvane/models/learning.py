"""Fit small linear models with MLlib and evaluate them against a baseline."""

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-4
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
# Label smoothing keeps logistic regression coefficients finite even under perfect separation.
_PROBABILITY_EPSILON = 1e-3


@dataclass(frozen=True)
class Score:
    """Mean holdout loss of a model and of a naive baseline."""

    n_rows: int
    loss: float | None
    baseline_loss: float | None


@dataclass(frozen=True)
class Model:
    """A fitted model's prediction expression and mean training label."""

    prediction: Column
    mean_label: float


@dataclass(frozen=True)
class Estimates:
    """A model's predictions and its score on the rows that have ground truth."""

    rows: DataFrame
    score: Score


def fit(
    training_df: DataFrame,
    features: list[str],
    label: str,
    family: Literal["gaussian", "binomial"] = "gaussian",
) -> Model:
    """Regress ``label`` on the SQL expressions in ``features``, imputing null features as 0.

    If the label is constant, log a warning and predict that value, or 0 if there are no labels.
    Raise ``ArithmeticError`` if the fit does not converge.
    """
    terms = {
        f"x{i}": f"nvl(double({feature}), 0D)" for i, feature in enumerate(features)
    }
    df = training_df.selectExpr(
        f"double({label}) AS label",
        *(f"{term} AS {name}" for name, term in terms.items()),
    )
    mean_label, has_variance = df.selectExpr(
        "nvl(avg(label), 0)", "min(label) < max(label)"
    ).first()
    if not has_variance:
        logger.warning(
            "nothing to learn %s from; predicting %s throughout", label, mean_label
        )
        return Model(lit(mean_label), mean_label)
    if family == "binomial":
        df = df.withColumn(
            "label",
            col("label") * (1 - 2 * _PROBABILITY_EPSILON) + _PROBABILITY_EPSILON,
        )

    regression = GeneralizedLinearRegression(
        family=family, regParam=_RIDGE_PENALTY, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    model = regression.fit(assembler.transform(df))
    if model.summary.numIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit of {label} did not converge in {_MAX_ITERATIONS} steps"
        )
    weighted_terms = (
        f"{weight}D * {term}"
        for weight, term in zip(model.coefficients, terms.values())
    )
    linear_sql = " + ".join([f"{model.intercept}D", *weighted_terms])
    return Model(
        expr(linear_sql if family == "gaussian" else f"1 / (1 + exp(-({linear_sql})))"),
        mean_label,
    )


def evaluate_estimates(
    name: str, df: DataFrame, loss: str, baseline_loss: str
) -> Estimates:
    """Average the model and baseline SQL loss expressions, ignoring nulls, and log the score."""
    metrics_df = df.selectExpr(
        f"count({loss})", f"avg({loss})", f"avg(double({baseline_loss}))"
    )
    score = Score(*metrics_df.first())
    no_improvement = score.n_rows and score.loss >= score.baseline_loss
    logger.log(
        logging.WARNING if no_improvement else logging.INFO, "%s: %s", name, score
    )
    return Estimates(df, score)
