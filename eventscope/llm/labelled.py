"""Folds and samples of labelled documents, for the classifiers."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a row's doc_id falls in a fold, by CRC-32 of its decimal text.

    A null doc_id is in no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(checksum % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    held_out: Column, per_class: int) -> DataFrame:
    """``(doc_id, text, label, stands_for)`` of ``per_class`` rows per label.

    The rows are chosen by hash of doc_id among those with a text and a label
    of 0 or 1 that are not held out; a label with fewer rows gives them all.
    Each row stands for ``stands_for`` labelled rows of its kind.
    """
    usable = labels.filter(~held_out).select(
        "doc_id", F.col(label).cast("int").alias("label")).distinct()
    found = {row["label"]: row["count"] for row in usable.filter(
        "label IN (0, 1)").groupBy("label").count().collect()}
    chosen = reduce(DataFrame.unionAll, [
        usable.filter(F.col("label") == value).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(per_class).withColumn(
            "stands_for", F.lit(max(1.0, found.get(value, 0) / per_class)))
        for value in (0, 1)])
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(
        F.broadcast(chosen), "doc_id")  # at most 2 * per_class rows


def fit_logistic(features: np.ndarray, labels: np.ndarray,
                 stands_for: np.ndarray, ridge: float = 1e-3,
                 steps: int = 50) -> np.ndarray:
    """Weights of a ridge-penalised logistic model, the intercept last.

    A row counts as the ``stands_for`` rows that it was sampled from, so
    probabilities hold for the natural mix of labels.  Without rows the model
    gives every text probability 0.
    """
    if not len(labels):
        return np.array([0.0] * features.shape[1] + [-np.inf])
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    penalty = ridge * stands_for.sum() * np.eye(len(weights))
    penalty[-1, -1] = 1e-3
    for _ in range(steps):
        fitted = probability(features, weights)
        slope = design.T @ (stands_for * (fitted - labels)) + penalty @ weights
        spread = stands_for * fitted * (1 - fitted)
        curve = (design * spread[:, None]).T @ design + penalty
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-8:
            break
    return weights


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 under the weights of ``fit_logistic``."""
    level = np.maximum(features @ weights[:-1] + weights[-1], -700)
    return 1 / (1 + np.exp(-level))
