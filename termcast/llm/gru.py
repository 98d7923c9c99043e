"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

A batch of windows is an integer array of shape [step, window] that indexes an embedding matrix whose last row is the
padding vector. Hidden states have shape [direction, unit, window], so one operation updates both directions.
"""

from typing import NamedTuple

import numpy as np

WINDOW_BATCH_SIZE = 1024


class Network(NamedTuple):
    """GRU parameters. `entry`, `bias` and `recurrent` stack the update gate, reset gate and candidate rows in order."""

    entry: np.ndarray
    bias: np.ndarray
    recurrent: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def init_network(n_inputs: int, n_units: int, rng: np.random.Generator) -> Network:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return Network(
        entry=sample_normal(n_inputs**-0.5, 2, 3 * n_units, n_inputs),
        bias=sample_normal(0, 2, 3 * n_units, 1),
        recurrent=sample_normal(0.5 * n_units**-0.5, 2, 3 * n_units, n_units),
        attention=sample_normal(0.1, 2 * n_units),
        output=sample_normal(0, 2 * n_units),
        offset=sample_normal(0, 1),
    )


def logits(network: Network, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the logit for each window. Every window must contain at least one non-padding token."""
    states, _ = _run(network, embeddings, windows, remember=False)
    return (
        network.output
        @ _attention_pool(network, states, windows == len(embeddings) - 1)[0]
        + network.offset
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def compute_gradients(
    network: Network, embeddings: np.ndarray, windows: np.ndarray, labels: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradients of the mean cross-entropy loss with respect to the parameters and the embeddings."""
    states, cache = _run(network, embeddings, windows, remember=True)
    pooled, weights = _attention_pool(network, states, windows == len(embeddings) - 1)
    d_logit = (
        (sigmoid(network.output @ pooled + network.offset) - labels) / len(labels)
    ).astype(embeddings.dtype)
    d_weights = (network.output @ states) * d_logit
    d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_states = (
        network.output[:, None] * (weights * d_logit)[:, None]
        + network.attention[:, None] * d_scores[:, None]
    )

    n_units = network.recurrent.shape[2]
    d_entry, d_bias, d_recurrent = (np.zeros_like(param) for param in network[:3])
    d_inputs = np.zeros((*windows.shape, embeddings.shape[1]), embeddings.dtype)
    d_state = 0
    for step in reversed(range(len(windows))):
        inputs, prev_state, gates, candidate_proj, candidate = cache[step]
        update = gates[:, :n_units]
        reset = gates[:, n_units:]
        d_state = d_state + np.stack(
            [d_states[step, :n_units], d_states[-1 - step, n_units:]]
        )
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_gates = (
            np.hstack(
                [d_state * (candidate - prev_state), d_candidate * candidate_proj]
            )
            * gates
            * (1 - gates)
        )
        d_input_proj = np.hstack([d_gates, d_candidate])
        d_hidden_proj = np.hstack([d_gates, d_candidate * reset])
        d_entry += d_input_proj @ inputs
        d_bias += d_input_proj.sum(axis=2, keepdims=True)
        d_recurrent += d_hidden_proj @ prev_state.mT
        d_forward, d_backward = d_input_proj.mT @ network.entry
        d_inputs[step] += d_forward
        d_inputs[-1 - step] += d_backward
        d_state = d_state * (1 - update) + network.recurrent.mT @ d_hidden_proj

    d_embeddings = np.zeros_like(embeddings)
    np.add.at(d_embeddings, windows, d_inputs)
    d_attention = np.einsum("suw,sw->u", states, d_scores)
    return (
        Network(
            d_entry,
            d_bias,
            d_recurrent,
            d_attention,
            pooled @ d_logit,
            d_logit.sum(keepdims=True),
        ),
        d_embeddings,
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the network's parameters in place."""

    def __init__(self, network: Network):
        self._network, self._steps = network, 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in network
        ]

    def step(self, gradients: Network, lr: float) -> None:
        self._steps += 1
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            self._network, gradients, self._moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-6)
            )


def _run(
    network: Network, embeddings: np.ndarray, windows: np.ndarray, remember: bool
) -> tuple[np.ndarray, list]:
    """Return both directions' hidden states as [step, unit, window] and, if `remember`, the activations for backprop."""
    n_units = network.recurrent.shape[2]
    state = np.zeros((2, n_units, windows.shape[1]), embeddings.dtype)
    states = np.empty((len(windows), 2 * n_units, windows.shape[1]), embeddings.dtype)
    cache = []
    for step, token_ids in enumerate(np.stack([windows, windows[::-1]], axis=1)):
        inputs = embeddings.take(token_ids, axis=0)
        input_proj = network.entry @ inputs.mT + network.bias
        hidden_proj = network.recurrent @ state
        gates = sigmoid(input_proj[:, : 2 * n_units] + hidden_proj[:, : 2 * n_units])
        candidate_proj = hidden_proj[:, 2 * n_units :]
        candidate = np.tanh(
            input_proj[:, 2 * n_units :] + gates[:, n_units:] * candidate_proj
        )
        if remember:
            cache.append((inputs, state, gates, candidate_proj, candidate))
        state = state + gates[:, :n_units] * (candidate - state)
        states[step, :n_units], states[-1 - step, n_units:] = state
    return states, cache


def _attention_pool(
    network: Network, states: np.ndarray, is_padding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = np.where(is_padding, -np.inf, network.attention @ states)
    weights = np.exp(scores - scores.max(axis=0))
    weights /= weights.sum(axis=0)
    return np.einsum("suw,sw->uw", states, weights), weights
