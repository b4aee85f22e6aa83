"""NumPy implementation of a bidirectional LSTM with a linear-chain CRF output layer (Lample et al., 2016).

Arrays have shape (time, direction, feature, window), so one time step for both directions and hundreds of windows is
a single matrix multiplication over contiguous memory. Tag 0 means outside any span.
"""

from __future__ import annotations

import numpy as np

from feedsift.llm.training import Weights


def compute_emissions(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Compute emission scores of shape (time, tag, window) from character IDs of shape (time, window)."""
    states, _, _ = _forward(weights, char_ids, remember=False)
    return _project_to_tags(weights, states)


def loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss and its gradients, averaged over windows.

    The loss is the CRF negative log-likelihood of ``tags`` plus a per-position cross-entropy. The second term makes
    the emissions alone confident on untagged text, so decoding can skip it.
    """
    states, gates, cells = _forward(weights, char_ids, remember=True)
    emissions = _project_to_tags(weights, states)
    likelihoods = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -30)
    )
    likelihoods /= likelihoods.sum(axis=1, keepdims=True)
    log_partition, marginals, expected_transitions = _forward_backward(
        likelihoods, np.exp(weights["transitions"])
    )
    one_hot_tags = (tags[:, None] == np.arange(emissions.shape[1])[:, None]).astype(
        emissions.dtype
    )
    observed_transitions = _sum_outer_products(one_hot_tags[:-1], one_hot_tags[1:])
    emission_log_likelihood = np.log((likelihoods * one_hot_tags).sum(axis=1)).sum()
    loss = (
        log_partition
        - 2 * emission_log_likelihood
        - (observed_transitions * weights["transitions"]).sum()
    )

    d_emissions = marginals + likelihoods - 2 * one_hot_tags
    gradients = _backward(
        weights,
        char_ids,
        states,
        gates,
        cells,
        np.stack([d_emissions, d_emissions[::-1]], axis=1),
    )
    gradients |= {
        "transitions": expected_transitions - observed_transitions,
        "tag_bias": d_emissions.sum(axis=(0, 2)),
    }
    return float(loss) / char_ids.shape[1], {
        name: value / char_ids.shape[1] for name, value in gradients.items()
    }


def may_be_tagged(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that could have a nonzero tag on the best path.

    The mask is false where the emission score of tag 0 leads by more than any adjacent transitions could offset.
    """
    max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)
    return (emissions[:, 1:] + max_gain[1:, None]).max(axis=1) >= emissions[:, 0]


def viterbi(
    emissions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> np.ndarray:
    """Decode a batch of segments from (position, tag) emissions, assuming tag 0 before and after each segment."""
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = emissions[starts] + transitions[0]
    backpointers = np.zeros(emissions.shape, np.int16)
    for step, count in enumerate(active_counts[1:], start=1):
        path_scores = best_scores[:count, :, None] + transitions
        backpointers[starts[:count] + step] = path_scores.argmax(axis=1)
        best_scores[:count] = path_scores.max(axis=1) + emissions[starts[:count] + step]
    tags = np.zeros(len(emissions), np.int16)
    tags[starts + lengths - 1] = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, 0, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def _forward(
    weights: Weights, char_ids: np.ndarray, remember: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return the step inputs (hidden state, character embedding, 1), gates and cell states.

    Gates and cell states are cached for every step only if ``remember`` is true.
    """
    (n_steps, n_windows), (_, gate_size, input_size) = (
        char_ids.shape,
        weights["gates"].shape,
    )
    hidden_size = gate_size // 4
    dtype = weights["gates"].dtype
    states = np.empty((n_steps + 1, 2, input_size, n_windows), dtype)
    states[0, :, :hidden_size], states[:, :, -1] = 0, 1
    char_ids = char_ids.astype(np.intp, order="C")
    for feature, values in enumerate(weights["characters"], start=hidden_size):
        states[:n_steps, 0, feature] = states[n_steps - 1 :: -1, 1, feature] = (
            values.take(char_ids)
        )
    gates = np.empty((n_steps if remember else 1, 2, gate_size, n_windows), dtype)
    cells = np.zeros((n_steps + 1 if remember else 1, 2, hidden_size, n_windows), dtype)
    scratch = np.empty_like(cells[0])
    for step in range(n_steps):
        gate = gates[step * remember]
        cell = cells[(step + 1) * remember]
        np.tanh(np.matmul(weights["gates"], states[step], out=gate), out=gate)
        # sigmoid(2x) = (tanh(x) + 1) / 2; the factor of two in the argument is absorbed into the weights.
        sigmoid_gates = gate[:, : 3 * hidden_size]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        np.multiply(cells[step * remember], gate[:, :hidden_size], out=cell)
        cell += np.multiply(
            gate[:, hidden_size : 2 * hidden_size],
            gate[:, 3 * hidden_size :],
            out=scratch,
        )
        np.multiply(
            np.tanh(cell, out=scratch),
            gate[:, 2 * hidden_size : 3 * hidden_size],
            out=states[step + 1, :, :hidden_size],
        )
    return states, gates, cells


def _project_to_tags(weights: Weights, states: np.ndarray) -> np.ndarray:
    hidden_size = weights["tags"].shape[2]
    emissions = weights["tags"][0] @ states[1:, 0, :hidden_size]
    emissions += weights["tags"][1] @ states[:0:-1, 1, :hidden_size]
    emissions += weights["tag_bias"][:, None]
    return emissions


def _forward_backward(
    likelihoods: np.ndarray, exp_transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, tag marginals and expected transition counts."""
    alpha = likelihoods.copy()
    beta = np.ones_like(likelihoods)
    scales = np.ones_like(likelihoods[:, :1])
    for step in range(1, len(alpha)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        scales[step] = alpha[step].sum(axis=0)
        alpha[step] /= scales[step]
    scaled = likelihoods / scales
    for step in range(len(alpha) - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (scaled[step] * beta[step])
    return (
        np.log(scales).sum(),
        alpha * beta,
        exp_transitions * _sum_outer_products(alpha[:-1], (scaled * beta)[1:]),
    )


def _backward(
    weights: Weights,
    char_ids: np.ndarray,
    states: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    d_emissions: np.ndarray,
) -> Weights:
    (n_steps, n_windows), hidden_size = char_ids.shape, cells.shape[2]
    forget_gate, input_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells[1:])
    dh_dc = output_gate * (1 - tanh_cells**2)
    sigmoid_grads = [
        2 * gate * (1 - gate) * operand
        for gate, operand in (
            (forget_gate, cells[:-1]),
            (input_gate, candidate),
            (output_gate, tanh_cells),
        )
    ]
    d_gates = np.stack([*sigmoid_grads, input_gate * (1 - candidate**2)], axis=2)
    d_outputs = weights["tags"].swapaxes(1, 2) @ d_emissions
    recurrent_weights = weights["gates"][:, :, :hidden_size].swapaxes(1, 2).copy()
    d_hidden = np.zeros_like(cells[0])
    d_cell = np.zeros_like(cells[0])
    for step in range(n_steps - 1, -1, -1):
        d_hidden += d_outputs[step]
        d_cell += d_hidden * dh_dc[step]
        d_gate = d_gates[step]
        d_gate[:, :2] *= d_cell[:, None]
        d_gate[:, 2] *= d_hidden
        d_gate[:, 3] *= d_cell
        d_cell *= forget_gate[step]
        d_hidden = recurrent_weights @ d_gate.reshape(2, -1, n_windows)

    d_gates = d_gates.reshape(gates.shape)
    d_inputs = weights["gates"][:, :, hidden_size:-1].swapaxes(1, 2) @ d_gates
    d_inputs = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)
    vocab_size = weights["characters"].shape[1]
    return {
        "gates": _sum_outer_products(d_gates, states[:-1]),
        "tags": _sum_outer_products(d_emissions, states[1:, :, :hidden_size]),
        "characters": np.array(
            [
                np.bincount(char_ids.ravel(), grad.ravel(), vocab_size)
                for grad in d_inputs
            ],
            gates.dtype,
        ),
    }


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two arrays' feature vectors over time steps and windows."""
    return (left @ right.swapaxes(-1, -2)).sum(axis=0)
