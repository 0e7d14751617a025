"""A small gated recurrent network over token numbers, with its training in numpy.

A token's probability is that of its class times its share of the class, so each
step weighs some hundred candidates instead of the whole vocabulary.  Words too
rare for weights of their own are classes without members.  Texts run side by
side in lanes.  The state of a lane goes on from window to window until its text
ends; gradients stop at the edge of a window.
"""

from __future__ import annotations

import heapq

import numpy as np

#: Words in one class of the output.
CLASS_WORDS = 32

#: Steps in one window, and texts that run side by side.
WINDOW = 32
LANES = 256

#: Tokens that a lane has at least in training.
LANE_TOKENS = 4_096


def in_lanes(texts: list[np.ndarray], end: int, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts packed into lanes of similar length, longest first.

    Returns matrices of steps by lanes: the token before, the token to come and
    its text's number, -1 past the end of a lane, and the number of lanes that
    are in use at each step.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    heap = [(0, lane) for lane in range(min(lanes, len(texts)))]
    members: list[list[int]] = [[] for _ in heap]
    for i in order:
        size, lane = heapq.heappop(heap)
        members[lane].append(i)
        heapq.heappush(heap, (size + len(texts[i]) + 1, lane))
    sizes = np.zeros(len(heap), dtype=np.int64)
    for size, lane in heap:
        sizes[lane] = size
    by_size = np.argsort(-sizes, kind="stable")
    steps = int(sizes.max(initial=0))
    before, after = (np.full((steps, len(heap)), end, dtype=np.int32) for _ in range(2))
    owner = np.full((steps, len(heap)), -1, dtype=np.int32)
    for column, lane in enumerate(by_size.tolist()):
        at = 0
        for i in members[lane]:
            n = len(texts[i])
            before[at + 1 : at + 1 + n, column] = texts[i]
            after[at : at + n, column] = texts[i]
            owner[at : at + 1 + n, column] = i
            at += n + 1
    return before, after, owner, (owner >= 0).sum(axis=1)


def _share(
    given: np.ndarray, weights: np.ndarray, chosen: np.ndarray, slope: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-share of each row's chosen candidate.

    With ``slope``, the gradient of ``weights`` is put there and that of
    ``given`` is returned.
    """
    scores = given @ weights.T
    if np.abs(weights).sum(axis=1).max() > 80:  # states are within 1, so no score overflows otherwise
        np.minimum(scores, 80, out=scores)
    found = scores[np.arange(len(chosen)), chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones(len(weights), dtype=np.float32)
    found = found - np.log(total)
    if slope is None:
        return found, None
    portion = 1 / total[:, None]
    slope[:] = scores.T @ (given * portion)
    order = np.argsort(chosen, kind="stable")
    seen, first = np.unique(chosen[order], return_index=True)
    slope[seen] -= np.add.reduceat(given[order], first, axis=0)
    return found, (scores @ weights) * portion - weights[chosen]


class GatedModel:
    """The network's weights, as parts of one vector."""

    def __init__(self, words: int, others: int, hidden: int, weights: np.ndarray | None = None) -> None:
        self.hidden, self.words = hidden, -(-words // CLASS_WORDS) * CLASS_WORDS
        self.classes = self.words // CLASS_WORDS
        shapes = {
            "tokens": (self.words + others, 3 * hidden),
            "state": (hidden, 3 * hidden),
            "class_weights": (self.classes + others, hidden + 1),
            "word_weights": (self.words, hidden + 1),
        }
        size = sum(int(np.prod(s)) for s in shapes.values())
        self.weights = np.zeros(size, dtype=np.float32) if weights is None else weights
        self.part: dict[str, np.ndarray] = {}
        at = 0
        for name, shape in shapes.items():
            self.part[name] = self.weights[at : at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))

    def start(self, word_counts: np.ndarray, other_counts: np.ndarray, seed: int = 1) -> None:
        """Small random weights, and last columns that give each token its share of the counts."""
        draw = np.random.default_rng(seed)
        for name in ("tokens", "state", "class_weights", "word_weights"):
            self.part[name][:] = draw.normal(0, 0.1, self.part[name].shape)
        counts = np.full(self.words, 1e-9)
        counts[: len(word_counts)] = word_counts
        by_class = counts.reshape(-1, CLASS_WORDS).sum(axis=1)
        self.part["word_weights"][:, -1] = np.log(counts / np.repeat(by_class, CLASS_WORDS))
        self.part["class_weights"][:, -1] = np.log(
            np.concatenate([by_class, other_counts]) / (counts.sum() + other_counts.sum())
        )

    def class_of(self, tokens: np.ndarray) -> np.ndarray:
        return np.where(tokens < self.words, tokens // CLASS_WORDS, tokens - self.words + self.classes)

    def _steps(self, before: np.ndarray, starts: np.ndarray, state: np.ndarray, kept: list | None) -> np.ndarray:
        """The states after each step of a window; ``kept`` collects what training needs."""
        h, h2 = self.hidden, 2 * self.hidden
        states = np.empty((*before.shape, h), dtype=np.float32)
        inputs = self.part["tokens"][before]
        for t in range(len(before)):
            state = state * ~starts[t][:, None]
            past = state @ self.part["state"]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (inputs[t, :, :h2] + past[:, :h2]))
            new = np.tanh(inputs[t, :, h2:] + gates[:, :h] * past[:, h2:])
            if kept is not None:
                kept.append((state, past[:, h2:], gates, new))
            state = states[t] = new + gates[:, h:] * (state - new)
        return states

    def _outputs(self, states: np.ndarray, after: np.ndarray, slope: GatedModel | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each token to come; with ``slope``, also the gradient of the states."""
        classes = self.class_of(after)
        order = np.argsort(classes, kind="stable")
        after, classes = after[order], classes[order]
        given = np.ones((len(order), self.hidden + 1), dtype=np.float32)
        given[:, :-1] = states[order]
        edges = np.searchsorted(classes, np.arange(len(self.part["class_weights"]) + 1)).tolist()
        found, back = _share(given, self.part["class_weights"], classes, slope and slope.part["class_weights"])
        if slope is not None:
            slope.part["word_weights"][:] = 0
        for c, (low, high) in enumerate(zip(edges[: self.classes], edges[1:], strict=False)):
            if low < high:
                members, some = slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS), slice(low, high)
                within, more = _share(
                    given[some],
                    self.part["word_weights"][members],
                    after[some] - c * CLASS_WORDS,
                    slope and slope.part["word_weights"][members],
                )
                found[some] += within
                if slope is not None:
                    back[some] += more
        unsorted = np.empty_like(order)
        unsorted[order] = np.arange(len(order))
        return found[unsorted], None if slope is None else back[unsorted, :-1]

    def log_probabilities(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """The natural logarithm of each text's probability, its end included."""
        before, after, owner, used = in_lanes(texts, end)
        starts = np.ones(owner.shape, dtype=bool)
        starts[1:] = owner[1:] != owner[:-1]
        total = np.zeros(len(texts))
        state = np.zeros((LANES, self.hidden), dtype=np.float32)
        waiting, size = [], 0
        for at in range(0, len(before), WINDOW):
            window = slice(at, at + WINDOW), slice(0, int(used[at]))
            states = self._steps(before[window], starts[window], state[: used[at]], None)
            state = states[-1]
            real = owner[window] >= 0
            waiting.append((states[real], after[window][real], owner[window][real]))
            size += len(waiting[-1][0])
            if size >= WINDOW * LANES or at + WINDOW >= len(before):
                reached, tokens, owners = (np.concatenate(c) for c in zip(*waiting, strict=True))
                total += np.bincount(owners, weights=self._outputs(reached, tokens, None)[0], minlength=len(total))
                waiting, size = [], 0
        return total

    def learn(self, texts: list[np.ndarray], end: int, adam: Adam) -> None:
        """Train on every token of ``texts``, one update per window.

        The texts are put one after the other and cut into lanes of equal
        length.  Few texts make few lanes, for more updates.
        """
        after = np.concatenate([part for text in texts for part in (text, [end])]).astype(np.int32)
        lanes = min(LANES, 1 + len(after) // LANE_TOKENS)
        steps = -(-len(after) // lanes)
        before, starts, real = np.full(lanes * steps, end, np.int32), np.ones(lanes * steps, bool), np.zeros(lanes * steps, bool)
        before[1 : len(after)] = after[:-1]
        starts[1 : len(after)] = False
        starts[np.cumsum([len(text) + 1 for text in texts[:-1]], dtype=np.int64)] = True
        real[: len(after)] = True
        after = np.pad(after, (0, len(real) - len(after)))
        before, after, starts, real = (c.reshape(lanes, steps).T for c in (before, after, starts, real))
        slope = GatedModel(self.words, len(self.part["tokens"]) - self.words, self.hidden)
        state = np.zeros((lanes, self.hidden), dtype=np.float32)
        for at in range(0, steps, WINDOW):
            window = slice(at, at + WINDOW)
            kept: list = []
            states = self._steps(before[window], starts[window], state, kept)
            state = states[-1]
            learned = real[window]
            back = np.zeros_like(states)
            back[learned] = self._outputs(states[learned], after[window][learned], slope)[1]
            self._backwards(before[window], starts[window], kept, back, slope)
            adam.update(self.weights, slope.weights / max(1, int(learned.sum())))

    def _backwards(self, before: np.ndarray, starts: np.ndarray, kept: list, back: np.ndarray, slope: GatedModel) -> None:
        """Gradients of the recurrent weights, from those of the states of a window."""
        h, h2 = self.hidden, 2 * self.hidden
        inputs = np.empty((*before.shape, 3 * h), dtype=np.float32)
        slope.part["state"][:] = 0
        carried = np.zeros_like(back[0])
        for t in range(len(before) - 1, -1, -1):
            state, past, gates, new = kept[t]
            reset, keep = gates[:, :h], gates[:, h:]
            carried = carried + back[t]
            on_new = carried * (1 - keep) * (1 - new * new)
            inputs[t, :, :h] = on_new * past * reset * (1 - reset)
            inputs[t, :, h:h2] = carried * (state - new) * keep * (1 - keep)
            inputs[t, :, h2:] = on_new
            on_past = inputs[t].copy()
            on_past[:, h2:] *= reset
            slope.part["state"][:] += state.T @ on_past
            carried = (carried * keep + on_past @ self.part["state"].T) * ~starts[t][:, None]
        tokens = before.ravel()
        order = np.argsort(tokens, kind="stable")
        seen, first = np.unique(tokens[order], return_index=True)
        slope.part["tokens"][:] = 0
        slope.part["tokens"][seen] = np.add.reduceat(inputs.reshape(len(tokens), -1)[order], first, axis=0)


class Adam:
    """Gradient steps scaled by running means of the gradient and its square."""

    def __init__(self, size: int, rate: float) -> None:
        self.rate, self.times = rate, 0
        self.mean, self.square = (np.zeros(size, dtype=np.float32) for _ in range(2))

    def update(self, weights: np.ndarray, slope: np.ndarray) -> None:
        self.times += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        rate = self.rate * np.sqrt(1 - 0.99**self.times) / (1 - 0.9**self.times)
        weights -= np.float32(rate) * self.mean / (np.sqrt(self.square) + np.float32(1e-8))
