"""Correlation, variance inflation and logistic regression on weight-of-evidence (WoE) columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from oddsmith.model.bins import mark_rare_levels
from oddsmith.operators.evidence import WoeEncoder
from oddsmith.operators.separation import is_separated
from oddsmith.runtime import materialize

INTERCEPT = "const"
MAX_ITERATIONS = 200
TOLERANCE = 1e-8
SMALLEST_P_VALUE = 1e-9
# Correlation matrix eigenvalues below this threshold are treated as zero, indicating collinearity.
RANK_TOLERANCE = 1e-11
MIN_UNEXPLAINED_SHARE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when a finite estimate exists but the fit fails to converge to it."""


@dataclass(frozen=True)
class CorrelationMatrix:
    """Pearson correlation matrix. Constant features are excluded because their correlations are undefined."""

    features: list[str]
    matrix: np.ndarray

    def absolute(self, first: str, second: str) -> float | None:
        """Return the absolute correlation of two features, or None if either is constant."""
        if first not in self.features or second not in self.features:
            return None
        return min(abs(float(self._among([first, second])[0, 1])), 1.0)

    def independent(self, features: Sequence[str]) -> bool:
        """Return whether the features are non-constant and linearly independent."""
        if not set(features) <= set(self.features):
            return False
        return bool(np.linalg.eigvalsh(self._among(features))[0] > RANK_TOLERANCE)

    def variance_inflation(self, feature: str, predictors: Sequence[str]) -> float:
        """Return the VIF, ``1 / (1 - R^2)``, of a feature regressed on the other predictors, which may be collinear."""
        others = [
            name for name in predictors if name != feature and name in self.features
        ]
        if feature not in self.features or not others:
            return 1.0
        submatrix = self._among([feature, *others])
        r_squared = (
            submatrix[0, 1:]
            @ np.linalg.pinv(submatrix[1:, 1:], rcond=RANK_TOLERANCE, hermitian=True)
            @ submatrix[1:, 0]
        )
        return 1 / min(max(1 - float(r_squared), MIN_UNEXPLAINED_SHARE), 1.0)

    def _among(self, features: Sequence[str]) -> np.ndarray:
        indices = [self.features.index(name) for name in features]
        return self.matrix[np.ix_(indices, indices)]


def encode(
    loans: DataFrame, encoders: Sequence[WoeEncoder], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` and each feature's WoE value as ``woe_<feature>``."""
    woe_columns = [
        encoder.column().alias(f"woe_{encoder.feature}") for encoder in encoders
    ]
    return mark_rare_levels(loans, [encoder.bins for encoder in encoders]).select(
        *keep, *woe_columns
    )


def correlations(
    encoded: DataFrame, encoders: Sequence[WoeEncoder], weight: Column | None = None
) -> CorrelationMatrix:
    """Compute the encoded training sample's correlation matrix in one pass, collecting one row per feature.

    The encoders already store each column's mean, so centered cross products can be summed directly.
    """
    non_constant = [encoder for encoder in encoders if not encoder.is_constant]
    if not non_constant:
        return CorrelationMatrix([], np.empty((0, 0)))
    column_names = [f"x{i}" for i in range(len(non_constant))]
    centered = encoded.select(
        lit(1) if weight is None else weight,
        *[col(f"woe_{encoder.feature}") - encoder.mean for encoder in non_constant],
    ).toDF("weight", *column_names)
    rows = (
        centered.select("*", posexplode(array(*column_names)).alias("place", "x"))
        .groupBy("place")
        .agg(*[expr(f"sum(x * {name} * weight)") for name in column_names])
        .collect()
    )
    cross_products = np.array([row[1:] for row in sorted(rows)])
    norms = np.sqrt(cross_products.diagonal())
    return CorrelationMatrix(
        [encoder.feature for encoder in non_constant],
        cross_products / np.outer(norms, norms),
    )


@dataclass(frozen=True)
class Term:
    """A fitted coefficient with its Wald test."""

    name: str
    coef: float
    std_err: float

    @property
    def z(self) -> float:
        """The Wald z-statistic."""
        return self.coef / self.std_err

    @property
    def p_value(self) -> float:
        """The two-sided p-value of ``z``, reported as 0 when below ``SMALLEST_P_VALUE``."""
        tail_probability = math.erfc(abs(self.z) / math.sqrt(2))
        return tail_probability if tail_probability >= SMALLEST_P_VALUE else 0.0


@dataclass(frozen=True)
class LogisticFit:
    """The intercept and feature terms of a fitted logistic regression."""

    intercept: Term
    slopes: tuple[Term, ...]

    @property
    def terms(self) -> tuple[Term, ...]:
        """All terms, starting with the intercept."""
        return (self.intercept, *self.slopes)


class DesignMatrix:
    """The training sample grouped by covariate pattern (distinct WoE values), with ``n`` and ``bads`` counts.

    Binned features have a finite number of patterns, so the table size is bounded regardless of the
    loan count. A binomial fit on the grouped data has the same likelihood as a loan-level fit.
    """

    def __init__(self, sample: DataFrame, encoders: Sequence[WoeEncoder], target: str):
        encoded = encode(sample, encoders, keep=[target])
        pattern_counts = encoded.groupBy(encoded.columns[1:]).agg(
            count("*").alias("n"), F.sum(target).alias("bads")
        )
        self.patterns = materialize(pattern_counts)
        self.sample_rows = max((encoder.sample_rows for encoder in encoders), default=0)
        self.correlations = correlations(self.patterns, encoders, col("n"))
        self._overlapping: set[str] = set()

    def has_estimate(self, features: Sequence[str]) -> bool:
        """Return whether a unique finite estimate exists. If so, one also exists for any non-empty feature subset."""
        if not features or not self.correlations.independent(features):
            return False
        if not self._overlapping.issuperset(features):
            if is_separated(self.patterns, [f"woe_{name}" for name in features]):
                return False
            self._overlapping = set(features)
        return True

    def fit(self, features: Sequence[str]) -> LogisticFit | None:
        """Return the unpenalized maximum-likelihood fit, or None if no unique finite estimate exists."""
        if not self.has_estimate(features):
            return None
        feature_vector = array_to_vector(array(*[f"woe_{name}" for name in features]))
        # MLlib initializes heavily weighted patterns near their observed default rate and diverges if a large
        # pattern has only one class. Weighting by sample share instead of count starts all patterns near 0.5.
        training_df = self.patterns.select(
            feature_vector.alias(
                "features", metadata={"ml_attr": {"num_attrs": len(features)}}
            ),
            (col("bads") / col("n")).alias("label"),
            (col("n") / self.sample_rows).alias("share"),
        ).persist()
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="share", maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        try:
            return _build_logistic_fit(
                estimator.fit(training_df), features, self.sample_rows
            )
        finally:
            training_df.unpersist()


def _build_logistic_fit(
    model: GeneralizedLinearRegressionModel, features: Sequence[str], row_count: int
) -> LogisticFit:
    """Extract the terms of a share-weighted model, rescaling standard errors to ``row_count`` observations."""
    summary = model.summary
    if summary.numIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The fit on {features} has not settled after {MAX_ITERATIONS} iterations."
        )
    try:
        *std_errs, intercept_std_err = (
            std_err / math.sqrt(row_count)
            for std_err in summary.coefficientStandardErrors
        )
    except UnsupportedOperationException as error:
        raise ConvergenceError(
            f"The information matrix of {features} is singular within rounding."
        ) from error
    slopes = tuple(map(Term, features, model.coefficients.toArray().tolist(), std_errs))
    return LogisticFit(Term(INTERCEPT, model.intercept, intercept_std_err), slopes)
