"""Compute the top eigenpairs of a covariance matrix using only matrix-block products.

Implements Chebyshev-filtered subspace iteration (Zhou and Saad, 2007). Each product requires a full
pass over the data, so the goal is to minimise their number. A polynomial that is small on the
unwanted part of the spectrum and grows fastest above it separates close eigenvalues in far fewer
products than power iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Round-off error of a product, relative to the largest eigenvalue. Limits the attainable accuracy.
ROUNDOFF_TOLERANCE = 1e-13

_FIRST_DEGREE = 3
_MAX_DEGREE = 24
# Maximum amplification of the leading direction; above this, the others are lost to round-off.
_MAX_GAIN = 1e12
# Minimum relative gap between the damped interval and the requested eigenvalues, enforced even if
# all Ritz values in the block are equal.
_MIN_GAP = 0.02
_PRODUCTS_BEFORE_EXPANSION = 60


@dataclass(frozen=True)
class RitzPairs:
    """The best eigenpair approximations within a subspace, in descending order of eigenvalue."""

    values: np.ndarray
    vectors: np.ndarray
    products: np.ndarray
    """The covariance matrix multiplied by ``vectors``."""

    @classmethod
    def of(cls, multiply: Multiply, block: np.ndarray) -> "RitzPairs":
        """Orthonormalise ``block`` with QR and apply Rayleigh-Ritz, using one matrix product."""
        basis = np.linalg.qr(block).Q
        products = multiply(basis)
        projected = basis.T @ products
        values, rotation = np.linalg.eigh((projected + projected.T) / 2)
        return cls(
            values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]
        )

    @property
    def residuals(self) -> np.ndarray:
        """The residual norm of each pair, which is also its backward error."""
        return np.linalg.norm(self.products - self.vectors * self.values, axis=0)


def compute_top_eigenpairs(
    multiply: Multiply,
    initial_block: np.ndarray,
    n_pairs: int,
    tolerance: float,
    max_products: int,
    max_columns: int,
) -> tuple[RitzPairs, int]:
    """Iterate until the top ``n_pairs`` converge; return the Ritz pairs and the product count.

    A pair has converged when its residual is at most ``tolerance`` times its eigenvalue, or within
    round-off error. Extra columns in ``initial_block`` widen the gap to the damped part of the
    spectrum. If convergence is still slow, the block size is doubled, up to ``max_columns``.
    """
    pairs = RitzPairs.of(multiply, initial_block)
    n_products = 1
    low = np.inf
    max_degree = _FIRST_DEGREE
    expand_at = _PRODUCTS_BEFORE_EXPANSION
    while True:
        values, residuals = pairs.values, pairs.residuals
        roundoff = ROUNDOFF_TOLERANCE * abs(values[0])
        thresholds = np.maximum(tolerance * values[:n_pairs], roundoff)
        is_unconverged = residuals[:n_pairs] > thresholds
        if not is_unconverged.any():
            return pairs, n_products
        if n_products >= max_products:
            raise ArithmeticError(
                f"the components are not certified after {n_products} passes"
            )
        # If this overestimates the smallest eigenvalue, the next Ritz values correct it.
        low = max(min(low, (values - residuals).min()), 0.0)
        high = min(
            values[-1], values[n_pairs - 1] - _MIN_GAP * (values[n_pairs - 1] - low)
        )
        high = max(high, low + roundoff)

        active = slice(is_unconverged.argmax(), n_pairs)
        target_degree = _choose_degree(
            values[active], residuals[active] / thresholds[active], low, high
        )
        degree = min(target_degree, max_degree, max_products - n_products)
        block = apply_chebyshev_filter(multiply, pairs, low, high, degree, active.start)
        n_products = n_products + degree
        max_degree = min(2 * max_degree, _MAX_DEGREE)
        if n_products >= expand_at:
            block = _expand_block(block, max_columns)
            expand_at = n_products + _PRODUCTS_BEFORE_EXPANSION
        pairs = RitzPairs.of(multiply, block)


def apply_chebyshev_filter(
    multiply: Multiply,
    pairs: RitzPairs,
    low: float,
    high: float,
    degree: int,
    n_locked: int = 0,
) -> np.ndarray:
    """Filter the Ritz vectors with the Chebyshev polynomial bounded by 1 on ``[low, high]``.

    The first ``n_locked`` vectors are left unchanged and projected out of the others at every step,
    so a dominant eigenvalue doesn't limit the degree. The first step reuses the stored products.
    """
    centre = (high + low) / 2
    radius = (high - low) / 2
    locked, previous = np.hsplit(pairs.vectors, [n_locked])

    def deflate(block: np.ndarray) -> np.ndarray:
        return block - locked @ (locked.T @ block)

    block = deflate(pairs.products[:, n_locked:] - centre * previous) / radius
    for _ in range(degree - 1):
        previous, block = block, deflate(
            2 * (multiply(block) - centre * block) / radius - previous
        )
    return np.hstack([locked, block])


def _choose_degree(
    values: np.ndarray, residual_ratios: np.ndarray, low: float, high: float
) -> int:
    """Estimate the lowest degree that shrinks the residuals by factors of ``residual_ratios``."""
    growth = np.arccosh(np.maximum((2 * values - high - low) / (high - low), 1 + 1e-9))
    required_degrees = np.log(np.maximum(4 * residual_ratios, 1)) / growth
    return max(
        1, int(min(np.ceil(required_degrees.max()), np.log(_MAX_GAIN) / growth[0]))
    )


def _expand_block(block: np.ndarray, max_columns: int) -> np.ndarray:
    dimension, n_columns = block.shape
    n_extra = min(2 * n_columns, max_columns, dimension) - n_columns
    return np.hstack(
        [block, np.random.default_rng(n_columns).normal(size=(dimension, n_extra))]
    )
