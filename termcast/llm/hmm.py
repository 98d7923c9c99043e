"""A discrete hidden Markov model with forward and backward passes vectorised across sequences."""

from typing import NamedTuple

import numpy as np

from termcast.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, with shapes [state], [state, next state] and [state, symbol]."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        """Stack the start, transition and emission arrays column-wise, with one row per state."""
        return np.column_stack(self)

    @staticmethod
    def from_stacked(matrix: np.ndarray) -> "Hmm":
        return Hmm(
            matrix[:, 0], matrix[:, 1 : 1 + len(matrix)], matrix[:, 1 + len(matrix) :]
        )


def init_model(unigram: np.ndarray, n_states: int, seed: int) -> Hmm:
    """Initialise an HMM with high self-transition probabilities and randomly perturbed unigram emissions per state."""
    noise = np.random.default_rng(seed).lognormal(size=(n_states, len(unigram)))
    transition = 0.95 * np.eye(n_states) + 0.05 / n_states
    return Hmm(np.full(n_states, 1 / n_states), transition, _normalise(unigram * noise))


def reestimate_model(counts: Hmm, unigram: np.ndarray) -> Hmm:
    """Run the M-step. Emissions are smoothed towards `unigram`, weighted by each state's distinct symbol count."""
    n_distinct = np.minimum(counts.emission, 1).sum(axis=1, keepdims=True) + 1
    return Hmm(
        *map(
            _normalise,
            (
                counts.start + 1,
                counts.transition + 1,
                counts.emission + n_distinct * unigram,
            ),
        )
    )


def log_likelihoods(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each sequence's exact log10 likelihood by summing the logs of the forward pass's scaling factors."""
    order, starts, batch_sizes = _schedule_by_length(offsets)
    log_probs = np.zeros(len(order))
    prior = model.start[None]
    emission_t = np.ascontiguousarray(model.emission.T)
    ones = np.ones_like(model.transition)
    transition = np.ascontiguousarray(model.transition)
    for step, batch_size in enumerate(batch_sizes.tolist()):
        alpha = emission_t.take(symbols[step:].take(starts[:batch_size]), axis=0)
        alpha *= prior[:batch_size]
        scale = alpha.dot(ones)
        log_probs[:batch_size] += np.log10(scale[:, 0])
        prior = (alpha / scale).dot(transition)
    return log_probs[np.argsort(order)]


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Run the E-step: return the expected start, transition and emission counts for the given sequences."""
    start, transition_t, emission_t = (
        np.ascontiguousarray(param.T, np.float32) for param in model
    )
    transition = transition_t.T.copy()
    ones = np.ones_like(transition_t)
    _, starts, batch_sizes = _schedule_by_length(offsets)
    bounds = lengths_to_offsets(batch_sizes).tolist()
    steps = [slice(low, high) for low, high in zip(bounds, bounds[1:])]
    symbols_by_step = symbols.take(
        starts.take(concat_ranges(0, batch_sizes)) + segment_ids(batch_sizes)
    ).astype(np.intp)

    # Forward pass: divide `emission_probs` by each step's scaling factor and store the scaled alpha in `posterior`.
    emission_probs = emission_t.take(symbols_by_step, axis=0)
    prior = start[None]
    posterior = np.empty_like(emission_probs)
    for step in steps:
        step_probs = emission_probs[step]
        prior = prior[: len(step_probs)]
        step_probs /= (step_probs * prior).dot(ones)
        prior = np.multiply(step_probs, prior, out=posterior[step]).dot(transition)

    weighted_beta = emission_probs[:0]
    transition_sums = np.zeros(transition.shape)
    for step in reversed(steps):
        active_alpha = posterior[step][: len(weighted_beta)]
        beta = weighted_beta.dot(transition_t)
        transition_sums += active_alpha.T.dot(weighted_beta)
        active_alpha *= beta
        weighted_beta = emission_probs[step]
        weighted_beta[: len(beta)] *= beta

    emission_counts = np.array(
        [
            np.bincount(symbols_by_step, weights, len(emission_t))
            for weights in posterior.T
        ]
    )
    return Hmm(
        posterior[: batch_sizes[:1].sum()].sum(axis=0, dtype=np.float64),
        transition_sums * transition,
        emission_counts,
    )


def _schedule_by_length(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sequence indices by descending length, their start offsets, and the active sequence count per step."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    return (
        order,
        offsets[:-1][order],
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1],
    )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
