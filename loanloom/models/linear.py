"""Logistic regression baseline for comparison with the boosted trees."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    expr,
    posexplode_outer,
    stddev_pop,
)

from loanloom.errors import TrainingError
from loanloom.functions.numbers import sigmoid
from loanloom.functions.sql import array_of, finite_or_zero, sum_of
from loanloom.models.boosting import balance
from loanloom.operators.columns import (
    posexplode_array,
    feature_columns,
    require_numeric,
)
from loanloom.operators.labels import filter_labelled_rows
from loanloom.sources.scratch import checkpointed

DEFAULT_PENALTY = 13.0
SEARCH_TOLERANCE = 1e-8
# Newton's method converges quadratically, so the error after a step this small is negligible.
NEWTON_STEP_TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 20


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Logistic regression model over the standardised columns of a model table. Adds a ``probability`` column."""

    formula_json = Param(Params._dummy(), "formula_json", "the intercept and the terms")

    def formula(self) -> dict:
        """Return the ``intercept`` and ``terms``, each with ``feature``, ``mean``, ``deviation`` and ``coefficient``."""
        return json.loads(self.getOrDefault(self.formula_json))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        formula = self.formula()
        products = (
            f"{term['coefficient']!r}D * {_standardise_sql(term)}"
            for term in formula["terms"]
        )
        log_odds = expr(sum_of(products)) + formula["intercept"]
        return dataset.withColumn(
            "probability", array_to_vector(array(sigmoid(-log_odds), sigmoid(log_odds)))
        )


def fit_linear(df: DataFrame, penalty: float = DEFAULT_PENALTY) -> LinearScorer:
    """Minimise the class-weighted sum of log losses plus ``penalty / 2`` times the squared coefficients."""
    labelled_df = filter_labelled_rows(df)
    terms = _compute_feature_moments(labelled_df, feature_columns(df))
    features = array_to_vector(expr(array_of(map(_standardise_sql, terms), "double")))
    examples = checkpointed(balance(labelled_df.withColumn("features", features)))

    # MLlib averages the weighted losses instead of summing them, so the penalty is scaled to match.
    initial_model = LogisticRegression(
        labelCol="flag",
        weightCol="class_weight",
        regParam=penalty / examples.agg(F.sum("class_weight")).first()[0],
        standardization=False,
        tol=SEARCH_TOLERANCE,
    ).fit(examples)
    intercept, *coefficients = _refine_with_newton(
        examples,
        np.r_[initial_model.intercept, initial_model.coefficients.toArray()],
        penalty,
    )
    fitted_terms = [
        term | {"coefficient": coefficient}
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    return LinearScorer()._set(
        formula_json=json.dumps({"intercept": intercept, "terms": fitted_terms})
    )


def _compute_feature_moments(df: DataFrame, feature_cols: Sequence[str]) -> list[dict]:
    require_numeric(df, feature_cols, "the model table")
    exploded_df = posexplode_array(
        df, [], array_of(map(finite_or_zero, feature_cols), "double"), "cell"
    )
    moments = (
        exploded_df.groupBy("position").agg(avg("cell"), stddev_pop("cell")).collect()
    )
    return [
        {"feature": feature_cols[i], "mean": mean, "deviation": stddev}
        for i, mean, stddev in sorted(moments)
    ]


def _standardise_sql(term: dict) -> str:
    """Return the SQL expression for a feature's z-score. Constant features map to 0."""
    if not term["deviation"]:
        return "0D"
    return f"(({finite_or_zero(term['feature'])} - {term['mean']!r}D) / {term['deviation']!r}D)"


def _refine_with_newton(
    examples: DataFrame, solution: np.ndarray, penalty: float
) -> list[float]:
    """Refine the solution with Newton's method, as MLlib's loss-based line search stalls before full precision."""
    num_params = len(solution)
    ridge = np.diag([0.0] + [penalty] * (num_params - 1))
    design_df = examples.withColumn(
        "x", array_prepend(vector_to_array(col("features")), 1.0)
    )
    weighted_value = col("class_weight") * col("value")
    probability = col("chance")
    for _ in range(MAX_NEWTON_STEPS):
        log_odds = expr(
            sum_of(
                f"{coefficient!r}D * x[{i}]"
                for i, coefficient in enumerate(solution.tolist())
            )
        )
        derivatives_df = (
            design_df.withColumn("chance", sigmoid(log_odds))
            .select("*", posexplode_outer("x").alias("position", "value"))
            .withColumn("curvature", weighted_value * probability * (1 - probability))
            .groupBy("position")
            .agg(
                F.sum(weighted_value * (probability - col("flag"))),
                expr(
                    array_of(
                        (f"sum(curvature * x[{i}])" for i in range(num_params)),
                        "double",
                    )
                ),
            )
        )
        _, gradient, hessian = zip(*sorted(derivatives_df.collect()))
        step = np.linalg.lstsq(hessian + ridge, gradient + ridge @ solution)[0]
        solution = solution - step
        if np.abs(step).max() <= NEWTON_STEP_TOLERANCE:
            return solution.tolist()
    raise TrainingError("the linear model did not converge; a larger penalty will help")
