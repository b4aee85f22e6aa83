"""NumPy implementation of a bidirectional GRU (Cho et al., 2014) with attention pooling (Yang et al., 2016).

Inputs have shape (time, feature, window). ``mask`` has shape (time, window) and is true for words and false for
padding. Every window must contain at least one word.
"""

from __future__ import annotations

import numpy as np

from feedsift.llm.training import Weights, random_weights, sigmoid


def init_weights(
    rng: np.random.Generator, input_size: int, hidden_size: int
) -> Weights:
    return {
        "input": random_weights(rng, 2, 3 * hidden_size, input_size),
        "recurrent": 0.5 * random_weights(rng, 2, 3 * hidden_size, hidden_size),
        "attention": random_weights(rng, 2 * hidden_size),
        "output": random_weights(rng, 2 * hidden_size),
        "bias": np.zeros(1, np.float32),
    }


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window."""
    attention, token_logits = _compute_attention(
        weights, _concat_directions(_forward(weights, inputs, None)), mask
    )
    return (attention * token_logits).sum(axis=0) + weights["bias"]


def compute_loss_and_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the mean logistic loss and its gradients with respect to the weights and the inputs."""
    cache: list[tuple[np.ndarray, ...]] = []
    states = _forward(weights, inputs, cache)
    outputs = _concat_directions(states)
    attention, token_logits = _compute_attention(weights, outputs, mask)
    pooled = (attention * token_logits).sum(axis=0)
    logit = pooled + weights["bias"]
    loss = np.mean(np.logaddexp(0, logit) - targets * logit)

    d_logit = ((sigmoid(logit) - targets) / len(targets)).astype(inputs.dtype)
    d_token_logits = attention * d_logit
    d_scores = d_token_logits * (token_logits - pooled)
    d_outputs = (
        d_token_logits[:, None] * weights["output"][:, None]
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_fwd, d_bwd = np.split(d_outputs, 2, axis=1)
    d_x_proj, d_h_proj = _backward(
        weights, states, cache, np.stack([d_fwd, d_bwd[::-1]], axis=1)
    )
    d_inputs = weights["input"].swapaxes(1, 2) @ d_x_proj
    gradients = {
        "input": (d_x_proj @ _stack_directions(inputs).swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_h_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        "attention": np.einsum("tfw,tw->f", outputs, d_scores),
        "output": np.einsum("tfw,tw->f", outputs, d_token_logits),
        "bias": d_logit.sum(keepdims=True),
    }
    return float(loss), gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_directions(inputs: np.ndarray) -> np.ndarray:
    return np.stack([inputs, inputs[::-1]], axis=1)


def _concat_directions(states: np.ndarray) -> np.ndarray:
    return np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)


def _forward(weights: Weights, inputs: np.ndarray, cache: list | None) -> np.ndarray:
    """Return the initial hidden state and the state after each step, with shape (time, direction, feature, window)."""
    hidden_size = weights["recurrent"].shape[2]
    states = np.zeros((len(inputs) + 1, 2, hidden_size, inputs.shape[2]), inputs.dtype)
    for step, x in enumerate(_stack_directions(inputs)):
        x_proj = weights["input"] @ x
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, : 2 * hidden_size] + h_proj[:, : 2 * hidden_size])
        update = gates[:, :hidden_size]
        reset = gates[:, hidden_size:]
        candidate_proj = h_proj[:, 2 * hidden_size :]
        candidate = np.tanh(x_proj[:, 2 * hidden_size :] + reset * candidate_proj)
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if cache is not None:
            cache.append((update, reset, candidate_proj, candidate))
    return states


def _compute_attention(
    weights: Weights, outputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weights (a masked softmax over each window) and the per-token logits."""
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), weights["output"] @ outputs


def _backward(
    weights: Weights, states: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    d_x_proj = []
    d_h_proj = []
    d_state = np.zeros_like(states[0])
    for step, (update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_update = d_state * (states[step] - candidate) * update * (1 - update)
        d_reset = d_candidate * candidate_proj * reset * (1 - reset)
        d_x_proj.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
        d_h_proj.append(
            np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
        )
        d_state = d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_h_proj[-1]
    return np.stack(d_x_proj[::-1]), np.stack(d_h_proj[::-1])
