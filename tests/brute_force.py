"""Plain Python reference implementations of the library's logic, written for clarity and small inputs."""

import json
import math
import re
from datetime import datetime

import numpy as np

WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)


def normalize_text(text):
    return text and re.sub(
        f"[{WHITESPACE_CHARS}]+", " ", re.sub("[\u200c\u200e\u200f]", "", text)
    ).strip(" ")


def number(text):
    text = (text or "").strip(WHITESPACE_CHARS)
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ) and math.isfinite(float(text)):
        return float(text)
    return None


def moment(text):
    pattern = r"(\d{4})([-/])(\d\d?)\2(\d\d?)(?:[ T](\d\d):(\d\d):(\d\d))?"
    match = re.fullmatch(pattern, (text or "").strip(WHITESPACE_CHARS), re.ASCII)
    if not match or not 1678 <= int(match[1]) <= 2261:
        return None
    try:
        return datetime(*(int(part) for part in match.groups("0") if part.isdigit()))
    except ValueError:
        return None


def is_json(text):
    try:
        json.loads(text or "", parse_constant=int)
    except ValueError:
        return False
    return True


def parse_json_object(text):
    return as_object(json.loads(text)) if is_json(text) else None


def as_object(value):
    return value if isinstance(value, dict) else None


def as_text(value):
    return value if isinstance(value, str) else None


def as_number(value):
    return float(value) if isinstance(value, int | float) else number(as_text(value))


def segment(p_churn):
    return "High" if p_churn >= 0.7 else "Mid" if p_churn >= 0.4 else "Low"


def level(score):
    return (
        None
        if score is None
        else "Low" if score <= 3 else "Medium" if score <= 7 else "High"
    )


def majority_vote(votes):
    return max(votes, key=votes.count)


def top_features_by_magnitude(values, names):
    return [
        name
        for _, name in sorted(
            zip(values, names, strict=True), key=lambda pair: -abs(pair[0])
        )
    ][:3]


def roc_auc(scores, labels):
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def macro_recall(rows):
    labels = {row["label"] for row in rows}
    return np.mean(
        [
            np.mean(
                [row["predicted"] == label for row in rows if row["label"] == label]
            )
            for label in labels
        ]
    )


def isotonic(scores, outcomes):
    """Fit isotonic regression with the max-min formula, and return the distinct scores and their fitted values."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    sums, counts = (
        np.concatenate([[0], np.bincount(inverse, weights).cumsum()])
        for weights in (outcomes, None)
    )

    def compute_fitted_value(i):
        return max(
            min((sums[i + 1 :] - sums[start]) / (counts[i + 1 :] - counts[start]))
            for start in range(i + 1)
        )

    return unique_scores, [compute_fitted_value(i) for i in range(len(unique_scores))]


def is_quantile_estimate(estimate, values, quantile):
    """Check that a quantile estimate is within the data range and has a rank error of at most 0.1% plus one rank."""
    values, tolerance = np.array(values), 0.001 * len(values) + 1
    is_close = (
        (values < estimate).sum() - tolerance
        <= quantile * len(values)
        <= (values <= estimate).sum() + tolerance
    )
    return is_close and values.min() <= estimate <= values.max()
