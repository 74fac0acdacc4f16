"""NumPy and pandas reference implementations used to verify the statistics computed by the Spark jobs."""

import numpy as np
import pandas as pd


def sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds, dtype=float)))


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each positive row's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return (
        float(
            np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
        )
        if labels.any()
        else 0.0
    )


def add_split_column(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add a time-based ``split`` column, which is empty for rows missing an event time or label."""
    event_times = pdf.event_time
    train_end, valid_end = event_times.quantile([0.70, 0.85])
    split = np.select(
        [event_times < train_end, event_times < valid_end, event_times >= valid_end],
        ["train", "valid", "test"],
        "",
    )
    return pdf.assign(split=np.where(pdf.label.isna(), "", split))


def standardize_features(
    pdf: pd.DataFrame, feature_cols: list[str], train_mask: pd.Series
) -> pd.DataFrame:
    values = pdf[feature_cols].astype(float)
    medians = values[train_mask].dropna(axis="columns", how="all").median()
    values = values[medians.index].fillna(medians)
    return (values - values[train_mask].mean()) / values[train_mask].std(
        ddof=0
    ).replace(0, 1)


def fit_logistic_regression(
    features, targets, weights, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit by IRLS with step size 0.5 and return the coefficients (intercept last) and the objective value."""
    design_matrix = np.c_[features, np.ones(len(features))]
    targets = np.asarray(targets, dtype=float)
    ridge = np.diag([l2_penalty] * (design_matrix.shape[1] - 1) + [0.0])
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(150):
        p = sigmoid(design_matrix @ coefs)
        gradient = design_matrix.T @ (weights * (p - targets)) + ridge @ coefs
        coefs -= (
            np.linalg.solve(
                design_matrix.T * (weights * p * (1 - p)) @ design_matrix + ridge,
                gradient,
            )
            / 2
        )
    log_odds = design_matrix @ coefs
    loss = np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))
    return coefs, loss + coefs @ ridge @ coefs / 2


def fit_balanced_logistic_regression(
    pdf: pd.DataFrame, feature_cols: list[str], train_mask: pd.Series, c: float = 1.0
):
    """Fit a class-balanced logistic regression and return each row's log-odds and the objective value."""
    features = standardize_features(pdf, feature_cols, train_mask)
    labels = pdf.label[train_mask].to_numpy()
    weights = 0.5 / np.where(labels == 1, labels.mean(), 1 - labels.mean())
    coefs, objective = fit_logistic_regression(
        features[train_mask], labels, weights, 1 / c
    )
    return features.to_numpy() @ coefs[:-1] + coefs[-1], objective


def platt(valid_scores, valid_labels, scores) -> np.ndarray:
    num_positives = np.sum(valid_labels == 1)
    num_negatives = np.sum(valid_labels == 0)
    targets = np.where(
        valid_labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (num_negatives + 2),
    )
    (slope, intercept), _ = fit_logistic_regression(valid_scores, targets, 1.0, 0.0)
    return sigmoid(slope * np.asarray(scores) + intercept)


def isotonic(valid_scores, valid_labels, scores) -> np.ndarray:
    counts_by_score = (
        pd.Series(np.asarray(valid_labels))
        .groupby(np.asarray(valid_scores))
        .agg(["sum", "count"])
    )
    pools = []
    for num_positives, num_rows in counts_by_score.to_numpy():
        pools.append(np.array([num_positives, num_rows, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools[-2:] = [pools[-2] + pools[-1]]
    fitted = np.concatenate(
        [
            np.full(int(num_scores), num_positives / num_rows)
            for num_positives, num_rows, num_scores in pools
        ]
    )
    return np.interp(scores, counts_by_score.index, fitted)
