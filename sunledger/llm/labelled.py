"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.corpus import select_texts

_L2_PENALTY = 0.01
_NEWTON_STEPS = 50


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct (`text`, `label`) pairs by hashing the id.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1, null ids and ids with
    conflicting labels are ignored. If an id has several texts, the lexicographic maximum is used.
    """
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduped = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduped.select("text", "label").distinct()


@dataclass(frozen=True)
class PlattCalibrator:
    """A logistic model that maps a few features to the probability of label 1 (Platt, 1999).

    Features are clipped to the `limits` seen during fitting, so an outlier, such as the length
    of a very long text, cannot dominate the other features.
    """

    weights: np.ndarray
    intercept: float
    limits: tuple[np.ndarray | float, np.ndarray | float] = (-np.inf, np.inf)

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
        """Fit on smoothed labels to keep the weights finite. With no examples, predict 0.5."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        n_positive = np.sum(labels == 1)
        n_negative = np.sum(labels == 0)
        targets = np.where(
            labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        std[std < 1e-9] = 1
        design = np.column_stack([np.ones(len(labels)), (features - mean) / std])
        coefs = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(design @ coefs)
            hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(
                hessian, design.T @ (probs - targets) + _L2_PENALTY * coefs
            )
            coefs -= step / max(1, np.abs(step).max())
        weights = coefs[1:] / std
        limits = features.min(axis=0), features.max(axis=0)
        return cls(weights, coefs[0] - mean @ weights, limits)

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (
            np.sum(np.clip(features, *self.limits) * self.weights, axis=1)
            + self.intercept
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
