"""Test analytic gradients against finite differences, Viterbi against exhaustive search, and sample size limits."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from feedsift.llm import attention_gru, lstm_crf
from feedsift.llm.training import collect_sample
from tests.llm.corpus import documents


def assert_gradients(loss_fn, params, gradients):
    for name, param in params.items():
        for index in np.ndindex(param.shape):
            param[index] += 1e-6
            loss_plus = loss_fn()
            param[index] -= 2e-6
            loss_minus = loss_fn()
            param[index] += 1e-6
            assert gradients[name][index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            ), (name, index)


def test_lstm_crf_gradients():
    rng = np.random.default_rng(0)
    shapes = {
        "characters": (2, 4),
        "gates": (2, 8, 5),
        "tags": (2, 3, 2),
        "tag_bias": (3,),
        "transitions": (3, 3),
    }
    weights = {name: 0.5 * rng.standard_normal(shape) for name, shape in shapes.items()}
    batch = rng.integers(4, size=(6, 3)), rng.integers(3, size=(6, 3))
    _, gradients = lstm_crf.loss_and_gradients(weights, *batch)
    assert_gradients(
        lambda: lstm_crf.loss_and_gradients(weights, *batch)[0], weights, gradients
    )


def test_attention_gru_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in attention_gru.init_weights(rng, 3, 2).items()
    }
    batch = (
        rng.standard_normal((5, 3, 2)),
        np.arange(5)[:, None] < [5, 3],
        np.array([1.0, 0.0]),
    )
    _, gradients, d_inputs = attention_gru.compute_loss_and_gradients(weights, *batch)
    assert_gradients(
        lambda: attention_gru.compute_loss_and_gradients(weights, *batch)[0],
        weights | {"inputs": batch[0]},
        gradients | {"inputs": d_inputs},
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_prefilter_agree_with_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    scores = 2 * rng.standard_normal((12, 3)) + [2, 0, 0]
    transitions = rng.standard_normal((3, 3))
    starts = np.array([0, 1, 7])
    lengths = np.array([1, 6, 5])

    def find_best_path(start, length):
        def score_path(path):
            return (
                scores[start + np.arange(length), path].sum()
                + transitions[[0, *path], [*path, 0]].sum()
            )

        return max(itertools.product(range(3), repeat=length), key=score_path)

    expected = np.concatenate(list(map(find_best_path, starts, lengths)))
    assert (
        lstm_crf.viterbi(scores, starts, lengths, transitions).tolist()
        == expected.tolist()
    )
    assert not expected[
        ~lstm_crf.may_be_tagged(scores[:, :, None], transitions)[:, 0]
    ].any()


def test_sample_respects_row_and_size_limits_regardless_of_partitioning(spark):
    docs = documents(spark, ["x" * 5_000, *(f"{i:010d}" for i in range(500))])
    sample = collect_sample(docs, 40, 1_000)
    assert len(sample) == 40 and sample == collect_sample(
        docs.repartition(7), 40, 1_000
    )
    assert len(collect_sample(docs, 1_000, 250)) == 25
