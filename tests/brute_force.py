"""Single-machine reference implementations of the models and metrics, used to validate the distributed ones."""

from __future__ import annotations

import numpy as np
import pandas as pd


def standardize(df: pd.DataFrame, reference: pd.DataFrame) -> pd.DataFrame:
    return (
        (df - reference.mean()) / reference.std(ddof=0).where(reference.nunique() > 1)
    ).fillna(0.0)


def cluster_cost(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == c] - points[labels == c].mean(axis=0)) ** 2).sum()
        for c in np.unique(labels)
    )


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm. Return labels, centroids and the iteration count, including the final unchanged pass."""
    previous_labels, n_iterations = None, 0
    while n_iterations < 300:
        labels = np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        ).argmin(axis=0)
        clusters = [points[labels == c] for c in range(len(centroids))]
        centroids = np.array(
            [
                members.mean(axis=0) if len(members) else centroid
                for members, centroid in zip(clusters, centroids, strict=True)
            ]
        )
        n_iterations += 1
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return labels, centroids, n_iterations


def best_kmeans_cost(points: np.ndarray, k: int, n_starts: int) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(n_starts):
        centroids = [points[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = np.min(
                [((points - centroid) ** 2).sum(axis=1) for centroid in centroids],
                axis=0,
            )
            centroids.append(
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
            )
        costs.append(cluster_cost(points, run_lloyd(points, np.array(centroids))[0]))
    return min(costs)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels, strict=True)):
        distances = np.linalg.norm(points - point, axis=1)
        if n_others := (labels == label).sum() - 1:
            intra_dist = distances[labels == label].sum() / n_others
            inter_dist = min(
                distances[labels == other].mean()
                for other in np.unique(labels)
                if other != label
            )
            scores[i] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1.0)
    return scores


def mean_silhouettes(points: np.ndarray, clusterings: list[np.ndarray]) -> list[float]:
    """Return the mean silhouette score for each clustering of a large set of 2D points. Labels must be zero-based."""
    complex_points = points @ [1, 1j]
    memberships = [np.eye(labels.max() + 1)[labels] for labels in clusterings]
    stacked = np.hstack(memberships)
    distance_sums = np.vstack(
        [
            np.abs(chunk[:, None] - complex_points) @ stacked
            for chunk in np.array_split(complex_points, len(complex_points) // 50)
        ]
    )
    means = []
    for is_member, cluster_sums in zip(
        memberships,
        np.hsplit(distance_sums, np.cumsum([m.shape[1] for m in memberships])[:-1]),
    ):
        sizes = is_member.sum(axis=0)
        n_others = is_member @ sizes - 1
        intra_dist = (cluster_sums * is_member).sum(axis=1) / np.maximum(n_others, 1)
        inter_dist = np.where(is_member, np.inf, cluster_sums / sizes).min(axis=1)
        means.append(
            np.mean(
                (n_others > 0)
                * (inter_dist - intra_dist)
                / np.maximum(intra_dist, inter_dist)
            )
        )
    return means


def fit_balanced_logistic(
    train: pd.DataFrame, target: pd.Series, test: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Fit class-balanced L2 logistic regression on scaled features. Return coefficients and `test` probabilities."""
    x = np.column_stack([np.ones(len(train)), standardize(train, train)])
    y = target.to_numpy(int)
    weights = len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * train.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(200):
        probs = 0.5 + 0.5 * np.tanh(x @ beta / 2)
        hessian = x.T @ (x * (weights * probs * (1 - probs))[:, None]) + penalty
        beta -= 0.5 * np.linalg.solve(
            hessian, x.T @ (weights * (probs - y)) + penalty @ beta
        )
    return beta[1:], 0.5 + 0.5 * np.tanh(
        (beta[0] + standardize(test, train).to_numpy() @ beta[1:]) / 2
    )


def fit_least_squares(train: pd.DataFrame, target: pd.Series):
    """Fit ordinary least squares and return a prediction function for DataFrames with the columns of `train`."""
    coefficients = np.linalg.lstsq(
        standardize(train, train), target - target.mean(), rcond=1e-9
    )[0]
    return (
        lambda df: target.mean()
        + standardize(df[train.columns], train).to_numpy() @ coefficients
    )


def scores(y_true: pd.Series, y_pred: pd.Series) -> dict[str, float]:
    tn, fp, fn, tp = (
        ((y_true == actual) & (y_pred == predicted)).sum()
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return {
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
        "accuracy": (y_true == y_pred).mean(),
        "balanced_accuracy": (y_true == y_pred).groupby(y_true).mean().mean(),
        "precision": tp / max(tp + fp, 1),
        "recall": tp / max(tp + fn, 1),
        "f1": 2 * tp / max(2 * tp + fp + fn, 1),
    }


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
