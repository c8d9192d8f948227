"""Detect complete or quasi-complete separation, under which logistic regression has no finite estimate.

Each covariate pattern contributes its vector with a positive sign if it has bads and a negative sign if it has
goods, so a pattern with both classes contributes twice. The classes are separated if some direction has a
non-negative dot product with every signed vector and a positive one with their sum (Albert and Anderson 1984).
By Farkas's lemma, either such a direction exists or a non-negative linear combination of the vectors cancels
their sum. The non-negative least squares (NNLS) residual determines which case holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, zeroifnull

from oddsmith.functions.literals import sql_literal

VECTORS_PER_PASS = 2_000
# Norms and unit-vector dot products smaller than this are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-9


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def compute_nnls_residual(start: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the minimum-norm ``start + weights @ vectors`` over non-negative weights (Lawson and Hanson 1974)."""
    weights, residual = np.zeros(len(vectors)), start
    while (norm := np.linalg.norm(residual)) > NUMERICAL_TOLERANCE and (
        gradient := vectors @ residual
    ).min() < -NUMERICAL_TOLERANCE * norm:
        passive_set = weights > 0
        passive_set[gradient.argmin()] = True
        while (unconstrained := np.linalg.lstsq(vectors[passive_set].T, -start)[0]).min(
            initial=1
        ) < 0:
            current = weights[passive_set]
            step_sizes = np.where(
                unconstrained < 0,
                current / np.maximum(current - unconstrained, np.finfo(float).tiny),
                np.inf,
            )
            weights[passive_set] = current + step_sizes.min() * (
                unconstrained - current
            )
            blocking_index = np.flatnonzero(passive_set)[step_sizes.argmin()]
            passive_set[blocking_index], weights[blocking_index] = False, 0.0
        weights[passive_set] = unconstrained
        if np.linalg.norm(new_residual := start + weights @ vectors) >= norm:
            break
        residual = new_residual
    return residual


def is_separated(patterns: DataFrame, columns: Sequence[str]) -> bool:
    """Return whether ``columns`` separate bads from goods.

    ``patterns`` must also contain ``n`` and ``bads``, and ``columns`` plus an intercept must be linearly
    independent. Only the classes present in a pattern matter, not its loan count. The patterns stay
    distributed: each pass collects the vectors with the most negative dot product against the current
    direction, until there are no violations or the residual is zero.
    """
    column_names = [f"z{i}" for i in range(len(columns) + 1)]
    signs = expr(
        "explode(array_compact(array(IF(bads > 0, 1D, NULL), IF(bads < n, -1D, NULL))))"
    )
    components = [col("sign"), *[col("sign") * col(name) for name in columns]]
    # The two vectors of a pattern with both classes cancel, so only single-class patterns contribute to the sum.
    signed_df, single_class_df = (
        df.withColumn("sign", signs).select(*components).toDF(*column_names)
        for df in (patterns, patterns.filter("bads IN (0, n)"))
    )
    mean = np.array(
        single_class_df.agg(*[zeroifnull(avg(name)) for name in column_names]).first()
    )
    residual, vectors = mean, np.empty((0, len(column_names)))
    while (norm := np.linalg.norm(residual)) > NUMERICAL_TOLERANCE:
        dot_product = expr(
            " + ".join(
                f"{name} * {sql_literal(float(coef))}"
                for name, coef in zip(column_names, _normalize_vectors(residual))
            )
        )
        violations = (
            signed_df.filter(dot_product < -100 * NUMERICAL_TOLERANCE)
            .orderBy(dot_product)
            .take(VECTORS_PER_PASS)
        )
        if not violations:
            return True
        is_first_pass = not len(vectors)
        vectors = np.vstack([vectors, _normalize_vectors(np.array(violations))])
        residual = compute_nnls_residual(_normalize_vectors(mean), vectors)
        if not is_first_pass and np.linalg.norm(residual) >= norm:
            raise ArithmeticError(
                "Rounding hides whether the features separate bads from goods."
            )
    return False
