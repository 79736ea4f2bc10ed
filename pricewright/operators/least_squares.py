"""Solvers for linear model weights from a covariance matrix, run as a cheap final step after Spark aggregation."""

import numpy as np

# Correlation matrix eigenvalues below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12
# Keeps the sparse fit's linear system nonsingular when two active features are duplicates.
_RIDGE_FLOOR = 1e-10
_OPTIMALITY_TOLERANCE = 1e-9


def _correlations(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, standard deviations and correlation matrix of the non-constant columns."""
    non_constant = np.flatnonzero(np.diag(covariance) > 0)
    std = np.sqrt(np.diag(covariance)[non_constant])
    return (
        non_constant,
        std,
        covariance[np.ix_(non_constant, non_constant)] / np.outer(std, std),
    )


def least_squares_weights(covariance: np.ndarray, label_cov: np.ndarray) -> np.ndarray:
    """Return ordinary least squares weights for features on any scale.

    Weight is shared among collinear features, and constant features get a weight of 0.
    """
    non_constant, std, correlation = _correlations(covariance)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    rank_mask = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    component_weights = (
        (label_cov[non_constant] / std)
        @ eigenvectors[:, rank_mask]
        / eigenvalues[rank_mask]
    )
    weights = np.zeros(len(covariance))
    weights[non_constant] = eigenvectors[:, rank_mask] @ component_weights / std
    return weights


def penalized_weights(
    covariance: np.ndarray,
    label_cov: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimise the elastic net objective MSE / 2 + sum(l1 |w|) + sum(l2 w^2) / 2.

    Uses the active-set method of Osborne, Presnell and Turlach (2000), which reaches the exact minimum
    in few iterations, whereas coordinate descent converges slowly on nearly collinear features.
    """
    non_constant, std, correlation = _correlations(covariance)
    hessian = correlation + np.diag(l2[non_constant] / std**2 + _RIDGE_FLOOR)
    scaled_label_cov = label_cov[non_constant] / std
    scaled_l1 = l1[non_constant] / std
    scaled_weights = (
        np.zeros(len(non_constant))
        if warm_start is None
        else warm_start[non_constant] * std
    )
    signs = np.sign(scaled_weights)
    tolerance = _OPTIMALITY_TOLERANCE * np.abs(scaled_label_cov).max(initial=0)

    for _ in range(100 * (len(non_constant) + 1)):
        active = np.flatnonzero(signs)
        solution = np.linalg.solve(
            hessian[np.ix_(active, active)],
            (scaled_label_cov - scaled_l1 * signs)[active],
        )
        sign_flips = np.flatnonzero(solution * signs[active] < 0)
        if len(sign_flips):
            # Step towards the solution until the first weight reaches 0, then drop that feature from the active set.
            steps = scaled_weights[active[sign_flips]] / (
                scaled_weights[active[sign_flips]] - solution[sign_flips]
            )
            scaled_weights[active] += steps.min() * (solution - scaled_weights[active])
            drop_index = active[sign_flips[steps.argmin()]]
            scaled_weights[drop_index] = signs[drop_index] = 0
            continue
        scaled_weights[active] = solution
        negative_gradient = scaled_label_cov - hessian @ scaled_weights
        kkt_violations = np.where(signs == 0, np.abs(negative_gradient) - scaled_l1, 0)
        if kkt_violations.max(initial=0) <= tolerance:
            weights = np.zeros(len(covariance))
            weights[non_constant] = scaled_weights / std
            return weights
        signs[kkt_violations.argmax()] = np.sign(
            negative_gradient[kkt_violations.argmax()]
        )
    raise ArithmeticError("The penalised fit did not converge")
