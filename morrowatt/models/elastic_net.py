"""Elastic-net regression of load on standardized lags, computed from an area's per-fold moments.

The objective is  mse / 2 + alpha * ratio * sum|w| + alpha * (1 - ratio) * sum(w^2) / 2.
"""

from dataclasses import dataclass

import numpy as np

from morrowatt.models.moments import Moments

_MAX_PASSES = 1_000
_SWEEPS_PER_PASS = 4
_TOLERANCE = 1e-11


@dataclass(frozen=True)
class PenaltyGrid:
    """Search grid of `steps` penalties per L1 ratio, decreasing from the smallest that zeroes all weights."""

    l1_ratios: tuple[float, ...] = (0.2, 0.4, 0.6)
    steps: int = 100
    weakest_share: float = 0.001
    folds: int = 3


class PenaltyPath:
    """Regularization path for one area. The moments' last column is the load; the rest are lags."""

    def __init__(self, folds: list[Moments], grid: PenaltyGrid):
        std = np.sqrt(Moments.pooled(folds).covariance.diagonal())
        scale = np.append(np.where(std[:-1] > 0, std[:-1], 1.0), 1.0)
        self.folds = [fold.divided_by(scale) for fold in folds]
        self.whole = Moments.pooled(self.folds)

        covariance = self.whole.covariance[:-1, -1]
        has_variance = (std[:-1] > 0) & (std[-1] > 0)
        self.correlation = np.ma.array(
            covariance / (std[-1] or 1.0), mask=~has_variance
        )
        max_l1 = np.abs(covariance).max()
        self.can_fit = len(folds) == grid.folds and max_l1 > _TOLERANCE * std[-1]

        self.l1_ratio = np.repeat(grid.l1_ratios, grid.steps)
        self.step = np.tile(np.arange(grid.steps), len(grid.l1_ratios))
        self.l1 = max_l1 * grid.weakest_share ** (self.step / max(grid.steps - 1, 1))
        self.alpha = self.l1 / self.l1_ratio

    def weights(
        self, train_moments: Moments, grid_points: slice = slice(None)
    ) -> np.ndarray:
        """Return the fitted lag weights, one row per grid point."""
        covariance = train_moments.covariance
        l1 = self.l1[grid_points]
        return solve_elastic_net(
            covariance[:-1, :-1], covariance[:-1, -1], l1, self.alpha[grid_points] - l1
        )

    def cv_errors(self) -> np.ndarray:
        """Return the cross-validation MSE for each grid point, averaged over the folds."""
        errors = []
        for held_out in self.folds:
            train_moments = Moments.pooled(
                fold for fold in self.folds if fold is not held_out
            )
            residual_coefs = np.column_stack(
                [-self.weights(train_moments), np.ones(len(self.l1))]
            )
            variance = np.einsum(
                "pi,ij,pj->p", residual_coefs, held_out.covariance, residual_coefs
            )
            errors.append(
                variance.clip(min=0)
                + (residual_coefs @ (held_out.mean - train_moments.mean)) ** 2
            )
        return np.mean(errors, axis=0)


def solve_elastic_net(
    gram: np.ndarray, target: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """For each (l1, l2) pair, return the w that minimises w'Gw/2 - t'w + l1 * |w| + l2 * w'w/2.

    Coordinate descent finds the signs of the weights quickly, but converges slowly on their values
    because the lags are highly collinear. Each pass therefore ends with an active-set linear solve.
    """
    solutions = np.zeros((len(l1), len(target)))
    pending = np.arange(len(l1))
    for _ in range(_MAX_PASSES):
        pending_l1, pending_l2 = l1[pending], l2[pending]
        weights = _run_coordinate_descent(
            gram, target, pending_l1, pending_l2, solutions[pending]
        )
        solutions[pending] = weights = _solve_active_set(
            gram, target, pending_l1, pending_l2, weights
        )

        neg_gradient = target - weights @ gram - pending_l2[:, None] * weights
        kkt_violation = np.abs(
            neg_gradient - pending_l1[:, None] * np.sign(weights)
        ) - pending_l1[:, None] * (weights == 0)
        pending = pending[kkt_violation.max(axis=1) > _TOLERANCE * np.abs(target).max()]
        if not len(pending):
            return solutions
    raise ArithmeticError(f"The elastic net did not converge in {_MAX_PASSES} passes")


def _run_coordinate_descent(gram, target, l1, l2, weights) -> np.ndarray:
    """Run a fixed number of coordinate descent sweeps, keeping each lag's weights contiguous in memory."""
    weights_by_lag, neg_l1 = weights.T.copy(), -l1
    off_diagonal = gram - np.diag(gram.diagonal())
    curvatures = gram.diagonal()[:, None] + l2
    coordinates = list(zip(weights_by_lag, target, off_diagonal, curvatures))
    for lag_weights, lag_target, cross_terms, curvature in (
        coordinates * _SWEEPS_PER_PASS
    ):
        residual_cov = lag_target - cross_terms.dot(weights_by_lag)
        np.divide(
            residual_cov - np.minimum(np.maximum(residual_cov, neg_l1), l1),
            curvature,
            out=lag_weights,
        )
    return weights_by_lag.T.copy()


def _solve_active_set(gram, target, l1, l2, weights) -> np.ndarray:
    """Step towards the optimum for the current signs, stopping at the first zero crossing."""
    signs = np.sign(weights)
    active = signs != 0
    diagonal = np.maximum(l2, _TOLERANCE)[:, None, None] * np.eye(len(gram))
    lhs = gram * (active[:, :, None] & active[:, None, :]) + diagonal
    rhs = (target - l1[:, None] * signs) * active
    optimum = np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
    sign_flips = optimum * signs < 0
    max_steps = np.divide(
        weights, weights - optimum, out=np.ones_like(weights), where=sign_flips
    )
    step = max_steps.min(axis=1, keepdims=True)
    return np.where(
        sign_flips & (max_steps == step), 0.0, weights + step * (optimum - weights)
    )
