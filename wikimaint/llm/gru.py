"""A small gated recurrent network in numpy that predicts classes and words of tokens.

One softmax over the state gives a token's class, a second one its word among
those of the class. Words are numbered in order of their classes, and ``first``
tells where the words of each class begin, with their number at its end.

Documents run side by side in lanes. Their state is carried from window to
window until they end, so a document's likelihood covers all of it, while
gradients stop at the window's edge (truncated backpropagation through time).
States lie between -1 and 1, which keeps the exponentials in range as they are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np

HIDDEN = 16
# More lanes mean larger arrays; beyond this, those of all tasks of a machine no
# longer fit its caches.
LANES = 512
WINDOW = 16
# The learning rate falls with the root of the steps beyond these.
STEADY_STEPS = 50
# Tokens that lanes hold before they run with some lanes empty.
MOST_HELD = 1 << 22

Weights = dict[str, np.ndarray]


def initial_weights(classes: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    return {k: (rng.normal(size=s) * scale).astype(np.float32) for k, s, scale in (
        ("input", (classes, 3 * HIDDEN), 0.1), ("gates", (HIDDEN, 2 * HIDDEN), HIDDEN ** -0.5),
        ("memory", (HIDDEN, HIDDEN), HIDDEN ** -0.5), ("output", (HIDDEN, classes), 0.1), ("bias", (classes,), 0.0))}


def windows(runs: Iterable[tuple[np.ndarray, np.ndarray]], end: int, width: int
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(lanes, inputs, targets, fresh, documents)`` of consecutive windows over ``width`` lanes.

    ``runs`` gives tokens and document bounds of one run of documents after the
    other. ``lanes`` names the lanes that take part; the other arrays have the
    shape (steps, lanes). A document starts with ``end`` as input and a ``fresh``
    state. When a lane runs out, new documents are dealt to the shortest lanes, the
    longest first; so a very long document keeps one lane busy while the others
    go on. ``documents`` counts through all runs.
    """
    held = [np.zeros((3, 0), np.int64) for _ in range(width)]  # input or -1, target, document
    runs, count, more = iter(runs), 0, True
    while True:
        sizes = np.array([lane.shape[1] for lane in held])
        if more and sizes.min() < WINDOW and sizes.sum() < MOST_HELD:
            run = next(runs, None)
            more = run is not None
            if more:
                codes, bounds = run
                rows = np.stack([np.append(-1, codes)[:-1], codes,
                                 np.repeat(np.arange(count, count + len(bounds) - 1), np.diff(bounds))])
                rows[0, bounds[:-1]] = -1
                count += len(bounds) - 1
                shortest = [(size, k) for k, size in enumerate(sizes.tolist())]
                heapq.heapify(shortest)
                dealt: list[list[np.ndarray]] = [[lane] for lane in held]
                for i in np.argsort(bounds[:-1] - bounds[1:], kind="stable").tolist():
                    size, k = shortest[0]
                    dealt[k].append(rows[:, bounds[i]:bounds[i + 1]])
                    heapq.heapreplace(shortest, (size + int(bounds[i + 1] - bounds[i]), k))
                held = [np.concatenate(parts, axis=1) if len(parts) > 1 else parts[0] for parts in dealt]
            continue
        active = np.flatnonzero(sizes)
        if not len(active):
            return
        least = int(sizes[active].min())
        steps = least - least % WINDOW or least
        block = np.stack([held[k][:, :steps] for k in active.tolist()], axis=2)
        for k in active.tolist():
            held[k] = held[k][:, steps:]
        for at in range(0, steps, WINDOW):
            before, codes, documents = block[:, at:at + WINDOW]
            fresh = before < 0
            yield active, np.where(fresh, end, before), codes, fresh, documents


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def forward(w: Weights, state: np.ndarray, inputs: np.ndarray, fresh: np.ndarray, keep: bool) -> tuple:
    """States after each step of a window and, with ``keep``, what gradients need."""
    h, states, kept = state, [], []
    for x, new in zip(w["input"][inputs], fresh):
        if new.any():
            h = np.where(new[:, None], np.float32(0), h)
        gate = _sigmoid(x[:, :2 * HIDDEN] + h @ w["gates"])
        update, reset = gate[:, :HIDDEN], gate[:, HIDDEN:]
        memory = np.tanh(x[:, 2 * HIDDEN:] + (reset * h) @ w["memory"])
        if keep:
            kept.append((h, update, reset, memory))
        h = memory + update * (h - memory)
        states.append(h)
    return np.stack(states), kept


def class_shares(w: Weights, states: np.ndarray, classes: np.ndarray, learn: bool = False
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of one class after each state and, with ``learn``,
    the probabilities of all."""
    logits = states @ w["output"]
    logits += w["bias"]
    picked = logits[np.arange(len(classes)), classes]
    share = np.exp(logits, out=logits)
    total = share.sum(1)
    if learn:
        share /= total[:, None]
    return picked - np.log(total), share


def within_classes(w: Weights, states: np.ndarray, classes: np.ndarray, words: np.ndarray, first: np.ndarray,
                   learn: bool = False) -> tuple[np.ndarray, np.ndarray, Weights]:
    """Natural log probability of each word in its class after each of ``states``;
    with ``learn`` also the gradients of the summed loss by states and weights."""
    out, above = np.zeros(len(words), states.dtype), np.zeros_like(states)
    g = {k: np.zeros_like(w[k]) for k in ("words", "word_bias")} if learn else {}
    order = np.argsort(classes, kind="stable")
    cuts = np.searchsorted(classes[order], np.arange(len(first)))
    for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(first) > 1)).tolist():
        rows, own = order[cuts[k]:cuts[k + 1]], slice(first[k], first[k + 1])
        h, pick = states[rows], (np.arange(len(rows)), words[rows] - first[k])
        logits = h @ w["words"][own].T
        logits += w["word_bias"][own]
        picked = logits[pick]
        share = np.exp(logits, out=logits)
        total = share.sum(1, keepdims=True)
        out[rows] = picked - np.log(total[:, 0])
        if learn:
            share /= total
            share[pick] -= 1
            g["words"][own], g["word_bias"][own] = share.T @ h, share.sum(0)
            above[rows] = share @ w["words"][own]
    return out, above, g


def gradients(w: Weights, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray,
              words: np.ndarray | None = None, first: np.ndarray | None = None) -> tuple[Weights, np.ndarray, float]:
    """Gradient of the mean loss of one window, its last state and that loss;
    with ``words`` the loss is that of words, else that of classes alone."""
    states, kept = forward(w, state, inputs, fresh, True)
    steps, width = targets.shape
    flat = states.reshape(steps * width, HIDDEN)
    logp, error = class_shares(w, flat, targets.ravel(), True)
    loss = -float(logp.mean())
    error[np.arange(steps * width), targets.ravel()] -= 1
    error /= steps * width
    g = {"output": flat.T @ error, "bias": error.sum(0)}
    above = error @ w["output"].T
    if words is not None:
        logp, more, own = within_classes(w, flat, targets.ravel(), words.ravel(), first, True)
        loss -= float(logp.mean())
        above += more / (steps * width)
        g |= {k: v / (steps * width) for k, v in own.items()}
    above = above.reshape(steps, width, HIDDEN)
    h, update, reset, memory = (np.stack(parts) for parts in zip(*kept))
    # What does not depend on later steps is computed for all steps at once.
    d_into_memory, d_into_update = (1 - update) * (1 - memory * memory), (h - memory) * update * (1 - update)
    held, d_into_reset = reset * h, h * reset * (1 - reset)
    back, into = np.zeros((width, HIDDEN), h.dtype), np.empty((steps, width, 3 * HIDDEN), h.dtype)
    for t in range(steps - 1, -1, -1):
        dh, own = above[t] + back, into[t]
        d_memory = np.multiply(dh, d_into_memory[t], out=own[:, 2 * HIDDEN:])
        d_inner = d_memory @ w["memory"].T
        np.multiply(dh, d_into_update[t], out=own[:, :HIDDEN])
        np.multiply(d_inner, d_into_reset[t], out=own[:, HIDDEN:2 * HIDDEN])
        back = dh * update[t] + d_inner * reset[t] + own[:, :2 * HIDDEN] @ w["gates"].T
        back[fresh[t]] = 0
    into = into.reshape(steps * width, -1)
    g["gates"] = h.reshape(-1, HIDDEN).T @ into[:, :2 * HIDDEN]
    g["memory"] = held.reshape(-1, HIDDEN).T @ into[:, 2 * HIDDEN:]
    chosen = np.zeros((steps * width, len(w["bias"])), np.float32)
    chosen[np.arange(steps * width), inputs.ravel()] = 1
    g["input"] = chosen.T @ into
    return g, states[-1], loss


class Trainer:
    """Adam steps on one window after another, at a falling rate."""

    def __init__(self, weights: Weights, rate: float):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.rate, self.steps = rate, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, runs: Iterable[tuple[np.ndarray, np.ndarray]], end: int, first: np.ndarray) -> None:
        """Learn from runs of words and document bounds."""
        state = np.zeros((LANES, HIDDEN), np.float32)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for lanes, before, own, fresh, _ in windows(runs, end, LANES):
            g, state[lanes], _ = gradients(self.w, state[lanes], owner[before], owner[own], fresh, own, first)
            self.steps += 1
            rate = self.rate / (1 + self.steps / STEADY_STEPS) ** 0.5
            fix = (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
            for k, own in g.items():
                self.first[k] += 0.1 * (own - self.first[k])
                self.second[k] += 0.01 * (own * own - self.second[k])
                self.w[k] -= rate * fix * self.first[k] / (np.sqrt(self.second[k]) + 1e-7)


def document_scores(w: Weights, runs: Iterable[tuple[np.ndarray, np.ndarray]], documents: int, end: int,
                    first: np.ndarray) -> np.ndarray:
    """Natural log probability of the words of each of all ``documents`` in ``runs``."""
    out = np.zeros(documents)
    state = np.zeros((LANES, HIDDEN), np.float32)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for lanes, before, own, fresh, document in windows(runs, end, LANES):
        states, _ = forward(w, state[lanes], owner[before], fresh, False)
        state[lanes] = states[-1]
        flat, targets = states.reshape(-1, HIDDEN), owner[own].ravel()
        logp = class_shares(w, flat, targets)[0] + within_classes(w, flat, targets, own.ravel(), first)[0]
        out += np.bincount(document.ravel(), logp, documents)
    return out
