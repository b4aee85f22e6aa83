"""Shared training utilities: bounded, deterministic sampling of labelled rows, and an optimizer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm.columns import row_digest, text_or_empty

Weights = dict[str, np.ndarray]


def sample_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by content hash. A prefilter passes only about twice that many to the sort."""
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    return (
        df.filter(_sampling_key(df) < fraction)
        .orderBy(_sampling_key(df))
        .limit(max_rows)
    )


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample with ``sample_rows``, then cap the total size of ``text`` at ``max_bytes`` by dropping rows."""
    window = Window.orderBy(_sampling_key(df)).rowsBetween(Window.unboundedPreceding, 0)
    sample_df = sample_rows(df, max_rows).withColumn(
        "_bytes", F.octet_length(text_or_empty())
    )
    cumulative_df = sample_df.filter(F.col("_bytes") <= max_bytes).withColumn(
        "_bytes", F.sum("_bytes").over(window)
    )
    return cumulative_df.filter(F.col("_bytes") <= max_bytes).drop("_bytes")


def collect_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect the result of ``sample_texts`` to the driver as an Arrow table."""
    return sample_texts(df, max_rows, max_bytes).toArrow()


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Draw normal weights scaled by 1 / sqrt(fan-in), so that a product along the last axis preserves variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam (Kingma and Ba, 2015) with gradient clipping and a learning rate that decays to zero over ``steps``."""

    def __init__(self, weights: Weights, rate: float, steps: int):
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.mean = {name: np.zeros_like(value) for name, value in weights.items()}
        self.square = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights) -> None:
        rate = self.rate * min(1.0, 2 * (1 - self.taken / self.steps))
        self.taken += 1
        rate *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        for name, gradient in gradients.items():
            gradient = gradient / max(norm, 1.0)
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.01 * (np.square(gradient) - self.square[name])
            self.weights[name] -= (
                rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-6)
            )


def _sampling_key(df: DataFrame) -> Column:
    return F.shiftrightunsigned(row_digest(df)["high"], 11) / float(1 << 53)
