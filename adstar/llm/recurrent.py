"""A gated recurrent language model over word numbers, in numpy.

The output is factored: first the class of the next word, then the word within its class.
Words beyond the vocabulary form a last class of their own. Documents run side by side in
streams; the state is carried from window to window and starts anew with each document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

HIDDEN = 16
CLASSES = 64
CLASS_WORDS = 64
VOCABULARY = CLASSES * CLASS_WORDS
RARE = VOCABULARY
"""The number of every word beyond the vocabulary."""
START = VOCABULARY + 1
"""What a document's first word follows."""

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray, seed: int = 1) -> Weights:
    """Small random weights, and biases that predict words by their ``counts`` (the rare last)."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    counts = counts + 0.5
    words = counts[:VOCABULARY].reshape(CLASSES, CLASS_WORDS)
    by_class = np.append(words.sum(1), counts[RARE])
    return {
        "inputs": draw(VOCABULARY + 2, HIDDEN),
        "gates": draw(HIDDEN, 3 * HIDDEN),
        "gate_bias": np.zeros(3 * HIDDEN, np.float32),
        "state": draw(HIDDEN, 3 * HIDDEN),
        "classes": draw(HIDDEN, CLASSES + 1),
        "class_bias": np.log(by_class / by_class.sum()).astype(np.float32),
        "words": draw(CLASSES, HIDDEN, CLASS_WORDS),
        "word_bias": np.log(words / words.sum(1, keepdims=True)).astype(np.float32),
    }


def windows(
    documents: list[np.ndarray], width: int, steps: int, previous: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Lay documents end to end in ``width`` streams of about equal length and give ``steps`` words of each at a time.

    Each window is four (step, stream) arrays: the previous word, the next word, the document (-1
    where a stream has ended), and whether the state starts anew. Streams that have ended leave
    the later windows; the longest come first. ``previous`` names the word before each document
    where it is the later part of one. Memory follows the number of words, not the longest text.
    """
    loads = [(0, k) for k in range(max(1, min(width, len(documents))))]
    placed: list[list[int]] = [[] for _ in loads]
    for d in sorted(range(len(documents)), key=lambda d: -len(documents[d])):
        at, k = loads[0]
        placed[k].append(d)
        heapq.heapreplace(loads, (at + len(documents[d]), k))
    loads.sort(reverse=True)
    order = np.array([d for _, k in loads for d in placed[k]])
    lengths = np.array([len(documents[d]) for d in order])
    starts = np.cumsum(lengths) - lengths
    after = np.concatenate([documents[d] for d in order]).astype(np.int32)
    before = np.roll(after, 1)
    before[starts] = START if previous is None else previous[order]
    fresh = np.zeros(len(after), bool)
    fresh[starts] = True
    owner = np.repeat(order.astype(np.int32), lengths)
    sizes = np.array([size for size, _ in loads])
    begins = np.cumsum(sizes) - sizes
    for at in range(0, sizes[0], steps):
        live = np.count_nonzero(sizes > at)
        place = np.arange(at, min(at + steps, sizes[0]))[:, None]
        inside = place < sizes[:live]
        index = np.where(inside, begins[:live] + place, 0)
        yield before[index], after[index], np.where(inside, owner[index], -1), fresh[index]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def chances(x: np.ndarray, scale: np.ndarray | np.float32) -> np.ndarray:
    """The softmax of each row times ``scale``. Overwrites ``x``."""
    np.exp(np.minimum(x, 80, out=x), out=x)
    x *= (scale / (x @ np.ones(x.shape[1], x.dtype)))[:, None]
    return x


def log_chance(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The column ``at`` of each row's log softmax. Overwrites ``x``."""
    own = x[np.arange(len(at)), at]
    return own - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype))


def by_class(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words of each class, without the rare."""
    classes = words // CLASS_WORDS
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        if edges[c] < edges[c + 1]:
            yield c, order[edges[c] : edges[c + 1]]


def log_likelihoods(w: Weights, documents: list[np.ndarray], width: int = 256, window: int = 64) -> np.ndarray:
    """Natural log probability of each whole document."""
    total = np.zeros(len(documents))
    if not documents:
        return total
    inputs = w["inputs"] @ w["gates"] + w["gate_bias"]
    h = np.zeros((min(width, len(documents)), HIDDEN), np.float32)
    for before, after, owner, fresh in windows(documents, width, window):
        h = h[: before.shape[1]]
        states = []
        for previous, new_text in zip(before, fresh, strict=True):
            h[new_text] = 0
            a, g = inputs[previous], h @ w["state"]
            gates = sigmoid(a[:, : 2 * HIDDEN] + g[:, : 2 * HIDDEN])
            new = np.tanh(a[:, 2 * HIDDEN :] + gates[:, :HIDDEN] * g[:, 2 * HIDDEN :])
            h = new + gates[:, HIDDEN:] * (h - new)
            states.append(h.copy())
        live = owner.ravel() >= 0
        own, words = owner.ravel()[live], after.ravel()[live]
        states = np.concatenate(states)[live]
        scores = states @ w["classes"]
        scores += w["class_bias"]
        logs = log_chance(scores, words // CLASS_WORDS)
        for c, rows in by_class(words):
            scores = states[rows] @ w["words"][c]
            scores += w["word_bias"][c]
            logs[rows] += log_chance(scores, words[rows] % CLASS_WORDS)
        total += np.bincount(own, logs, len(total))
    return total


class Trainer:
    """Truncated backpropagation through time with Adam steps."""

    def __init__(self, weights: Weights, rate: float = 0.015):
        self.w = {k: v.copy() for k, v in weights.items()}
        self.rate, self.steps = rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def learn(self, documents: list[np.ndarray], width: int = 512, window: int = 16, longest: int = 1000) -> None:
        """One pass. Longer documents are learned in parts, so that no stream waits for one.

        A later part starts with an empty state but follows the word before it.
        """
        cuts = [(d, k) for d in documents for k in range(0, len(d), longest)]
        previous = np.array([d[k - 1] if k else START for d, k in cuts], np.int32)
        h = np.zeros((min(width, len(cuts)), HIDDEN), np.float32)
        for before, after, owner, fresh in windows([d[k : k + longest] for d, k in cuts], width, window, previous):
            h = self.step(before, after, owner >= 0, fresh, h[: before.shape[1]])

    def step(self, before: np.ndarray, after: np.ndarray, live: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> np.ndarray:
        """One window: forward, backward, update. Returns the state it ends with."""
        w, H = self.w, HIDDEN
        x = w["inputs"][before]
        a = x @ w["gates"] + w["gate_bias"]
        tape = []
        for k in range(len(before)):
            keep = ~fresh[k][:, None]
            h = h * keep
            g = h @ w["state"]
            r, z = sigmoid(a[k, :, :H] + g[:, :H]), sigmoid(a[k, :, H : 2 * H] + g[:, H : 2 * H])
            new = np.tanh(a[k, :, 2 * H :] + r * g[:, 2 * H :])
            tape.append((keep, h, g[:, 2 * H :], r, z, new))
            h = new + z * (h - new)
            tape[-1] += (h,)
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        states = np.stack([t[-1] for t in tape])
        flat, words, on = states.reshape(-1, H), after.ravel(), live.ravel()
        scale = np.float32(1 / max(on.sum(), 1))
        d = chances(flat @ w["classes"] + w["class_bias"], on * scale)
        d[np.arange(len(words)), words // CLASS_WORDS] -= on * scale
        grad["classes"], grad["class_bias"] = flat.T @ d, d.sum(0)
        back = d @ w["classes"].T
        for c, rows in by_class(np.where(on, words, RARE)):
            own = flat[rows]
            d = chances(own @ w["words"][c] + w["word_bias"][c], scale)
            d[np.arange(len(rows)), words[rows] % CLASS_WORDS] -= scale
            grad["words"][c], grad["word_bias"][c] = own.T @ d, d.sum(0)
            back[rows] += d @ w["words"][c].T
        back = back.reshape(states.shape)
        later = np.zeros_like(h)
        da = np.empty_like(a)
        for k in range(len(tape) - 1, -1, -1):
            keep, old, gn, r, z, new, _ = tape[k]
            dh = back[k] + later
            dn = dh * (1 - z) * (1 - new * new)
            dz = dh * (old - new) * z * (1 - z)
            dr = dn * gn * r * (1 - r)
            dg = np.concatenate([dr, dz, dn * r], 1)
            da[k] = np.concatenate([dr, dz, dn], 1)
            grad["state"] += old.T @ dg
            later = (dh * z + dg @ w["state"].T) * keep
        flat_a = da.reshape(-1, 3 * H)
        grad["gates"], grad["gate_bias"] = x.reshape(-1, H).T @ flat_a, flat_a.sum(0)
        order = np.argsort(before, axis=None, kind="stable")
        inputs, first = np.unique(before.ravel()[order], return_index=True)
        grad["inputs"][inputs] = np.add.reduceat((flat_a @ w["gates"].T)[order], first)
        self.steps += 1
        for k, g in grad.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = self.rate / (1 - 0.9**self.steps) * math.sqrt(1 - 0.99**self.steps)
            w[k] -= size * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
        return h
