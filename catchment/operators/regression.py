"""Linear regression: least-squares fitting in one aggregation, scoring with column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.sources.tables import create_small_dataframe

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12

_MODEL_SCHEMA = "training_rows bigint, intercept double, weights map<string,double>"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. The intercept is None if fitting failed."""

    training_rows: int
    intercept: float | None
    weights: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the value predicted from the feature columns, or null if the model is unfitted."""
        terms = (weight * F.col(name) for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept).cast("double"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame."""
        row = (self.training_rows, self.intercept, list(self.weights.items()))
        return create_small_dataframe(spark, [row], _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, df: DataFrame) -> "LinearModel":
        """Deserialize a model from the output of :meth:`to_table`."""
        return cls(*df.first())


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    """Regress ``target`` on non-null features, with an intercept and no regularization.

    Spark aggregates the rows to means and covariances; only that small system is solved on the
    driver. Constant or collinear features have no unique solution and give an unfitted model.
    """
    columns = [*features, target]
    row_count, has_variance, means, covariances = df.agg(
        F.count("*"),
        F.array(*(F.min(name) < F.max(name) for name in features)),
        F.array(*map(F.avg, columns)),
        F.array(
            *(F.covar_pop(feature, name) for feature in features for name in columns)
        ),
    ).first()
    unfitted_model = LinearModel(row_count, None, {})
    if not all(has_variance):
        return unfitted_model

    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    stddevs = np.sqrt(np.diag(cov_matrix))
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _SINGULARITY_TOLERANCE:
        return unfitted_model
    weights = np.linalg.solve(correlations, cov_matrix[:, -1] / stddevs) / stddevs
    intercept = float(means[-1] - weights @ means[:-1])
    return LinearModel(row_count, intercept, dict(zip(features, weights.tolist())))
