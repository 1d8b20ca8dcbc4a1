"""Logistic regression scorecard, fitted with Spark ML and applied as a plain column expression."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loangauge.session import cached, materialize

log = logging.getLogger(__name__)

# L2 regularisation strength. It is divided by the example count, so its effect shrinks as the training set grows.
PRIOR_STRENGTH = 10.0

# Round coefficients so that scores are reproducible; further decimals depend on task completion order.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class Scorecard:
    """A logistic model whose log-odds are ``intercept`` plus the weighted sum of the features."""

    intercept: float
    weights: Mapping[str, float]

    def estimate(self) -> Column:
        """Return the predicted outcome for each row, from 0 to 1."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_and_score(
    df: DataFrame,
    features: Sequence[str],
    outcome: Column,
    to_score: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Train on rows with a non-null ``outcome`` and return the rows matching ``to_score`` with their ``estimate``.

    The outcome is a flag or a proportion from 0 to 1, and the features must be numeric and non-null. A single
    pass losslessly aggregates examples with identical features into one weighted example, while the rows to
    score retain their ``keep`` columns. With low-cardinality features, fit cost is independent of portfolio size.
    """
    labelled = df.withColumns({"label": outcome.cast("double"), "to_score": to_score})
    aggregated = materialize(
        labelled.filter("to_score OR label IS NOT NULL")
        .groupBy(
            *features,
            "to_score",
            *(F.when(F.col("to_score"), F.col(name)).alias(name) for name in keep)
        )
        .agg(F.count("label").alias("weight"), F.avg("label").alias("label"))
    )
    with cached(aggregated.filter(F.col("weight") > 0)) as examples:
        scorecard = fit_scorecard(examples, features)
    log.info("Learned %s", scorecard)
    return aggregated.filter("to_score").select(
        *keep, scorecard.estimate().alias("estimate")
    )


def fit_scorecard(examples: DataFrame, features: Sequence[str]) -> Scorecard:
    """Fit a scorecard to examples with ``label`` and ``weight`` columns.

    If the label is constant, return an intercept-only model that predicts its smoothed mean.
    """
    count, positives, label_varies = examples.agg(
        F.sum("weight"),
        F.sum(F.col("weight") * F.col("label")),
        F.min("label") < F.max("label"),
    ).first()
    if not label_varies:
        count, positives = count or 0, positives or 0
        return Scorecard(math.log((positives + 0.5) / (count - positives + 0.5)), {})

    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=PRIOR_STRENGTH / count, tol=1e-4
    )
    model = regression.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            examples
        )
    )
    intercept, *weights = (
        round(float(value), WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    return Scorecard(intercept, dict(zip(features, weights)))
