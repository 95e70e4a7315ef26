"""A hidden Markov model over word classes: expected counts and exact likelihoods.

Sequences of any length are advanced side by side, one token per step.  All
probabilities are rescaled at every step, and the scales give the likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Training reads sequences in stretches, which bounds what a step must remember.
STRETCH = 256
STRETCHES_AT_ONCE = 2048


@dataclass
class Model:
    """start (K), moves (K, K) and emits (classes, K) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


@dataclass
class Counts:
    """Expected counts in the shape of a Model, ``usual`` ones of all states, and ln likelihood."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    likelihood: float = 0.0

    @staticmethod
    def zero(model: Model) -> Counts:
        return Counts(*(np.zeros(x.shape) for x in (model.start, model.moves, model.emits)))


def _side_by_side(sequences: list[np.ndarray]):
    """Longest first: (order, all tokens, each sequence's first place, sequences still running at each step)."""
    sizes = np.array([len(s) for s in sequences])
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    return order, np.concatenate([sequences[i] for i in order]).astype(np.int64), np.cumsum(sizes) - sizes, running


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """ln probability of each sequence, by the scaled forward recursion; none may be empty."""
    if not sequences:
        return np.zeros(0)
    order, tokens, first, running = _side_by_side(sequences)
    total, ahead = np.zeros(len(first)), np.broadcast_to(model.start, (len(first), len(model.start)))
    for t, n in enumerate(running.tolist()):
        state = ahead[:n] * model.emits[tokens[first[:n] + t]]
        scale = state.sum(1)
        total[:n] += np.log(scale)
        ahead = (state / scale[:, None]) @ model.moves
    out = np.empty(len(total))
    out[order] = total
    return out


def add_expected(model: Model, sequences: list[np.ndarray], counts: Counts) -> None:
    """Add the expected counts of whole sequences (Baum-Welch's E step).

    A stretch that continues a sequence starts from the states' usual shares.
    """
    stretches = [(s[a : a + STRETCH], a == 0) for s in sequences for a in range(0, len(s), STRETCH)]
    stretches.sort(key=lambda x: -len(x[0]))
    usual = np.linalg.matrix_power(model.moves, 64)[0]
    single = Model(*(x.astype(np.float32) for x in (model.start, model.moves, model.emits)))
    for a in range(0, len(stretches), STRETCHES_AT_ONCE):
        part = stretches[a : a + STRETCHES_AT_ONCE]
        fresh = np.array([f for _, f in part])
        _, tokens, first, running = _side_by_side([s for s, _ in part])
        begin = np.where(fresh[:, None], single.start, usual.astype(np.float32))
        steps = []
        ahead = begin
        for t, n in enumerate(running.tolist()):
            emitted = single.emits[tokens[first[:n] + t]]
            state = ahead[:n] * emitted
            scale = state.sum(1, keepdims=True)
            state /= scale
            counts.likelihood += float(np.log(scale).sum())
            steps.append((state, emitted / scale))
            ahead = state @ single.moves
        shares, places = [], []
        behind = np.ones((0, len(model.start)), np.float32)
        moved = np.zeros_like(single.moves)
        for t in range(len(running) - 1, -1, -1):
            state, emitted = steps[t]
            later = np.ones_like(state)
            if len(behind):
                moved += state[: len(behind)].T @ behind
                later[: len(behind)] = behind @ single.moves.T
            shares.append(state * later)
            places.append(tokens[first[: len(state)] + t])
            behind = emitted * later
        counts.start += shares[-1][fresh].sum(0)
        counts.moves += moved * single.moves
        share, place = np.concatenate(shares), np.concatenate(places)
        for k in range(share.shape[1]):
            counts.emits[:, k] += np.bincount(place, share[:, k], len(counts.emits))


def maximised(counts: Counts, usual: np.ndarray) -> Model:
    """The model that the counts make likeliest, with a little of the classes' ``usual`` shares in each state."""
    start, moves = counts.start + 0.1, counts.moves + 0.1
    emits = counts.emits + 50 * usual[:, None]
    return Model(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def first_guess(sample: list[np.ndarray], usual: np.ndarray, states: int, rounds: int = 15) -> Model:
    """A model fitted on a small sample, from sequences that differ most as the first states."""
    rng = np.random.default_rng(3)
    shares = usual[:, None] * rng.uniform(0.5, 1.5, (len(usual), states))
    if sample:
        roots = np.zeros((min(len(sample), 400), len(usual)), np.float32)
        for i, sequence in enumerate(sample[: len(roots)]):
            roots[i] = np.sqrt(np.bincount(sequence, minlength=len(usual)) / len(sequence))
        chosen, nearest = [0], roots @ roots[0]
        while len(chosen) < min(states, len(roots)):
            chosen.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, roots @ roots[chosen[-1]])
        for k, i in enumerate(chosen):
            shares[:, k] += roots[i] ** 2
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Model(np.full(states, 1 / states), stay, shares / shares.sum(0))
    for _ in range(rounds if sample else 0):
        counts = Counts.zero(model)
        add_expected(model, sample, counts)
        model = maximised(counts, usual)
    return model
