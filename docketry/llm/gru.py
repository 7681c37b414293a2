"""A gated recurrent language model in numpy, with an output softmax factored by classes of tokens.

Tokens are numbers from the most frequent down.  A token's probability is that of its class times its
own within the class, so a prediction costs two small softmaxes.  Training goes back a fixed number of
steps, while the state is carried on from window to window until a text ends (token 0).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

END = 0
#: Size of the state, steps of back-propagation, texts trained side by side, learning rate and passes.
STATE, STEPS, LANES, RATE, PASSES = 16, 32, 64, 0.1, 2
#: Predictions that are worked out at once, and the largest exponent among them.
CHUNK, LARGEST = 8_192, np.float32(60)


def class_borders(counts: np.ndarray, classes: int) -> np.ndarray:
    """Where each class of tokens starts, and the last ends: classes have equal sums of root frequencies."""
    mass = np.cumsum(np.sqrt(counts.astype(np.float64) + 1))
    starts = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes, side="right")
    return np.unique(np.concatenate([[0], starts, [len(counts)]]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(1) / (np.float32(1) + np.exp(np.minimum(-x, LARGEST)))


def _chances(x: np.ndarray) -> np.ndarray:
    """Softmax of each row."""
    x = np.exp(np.minimum(x, LARGEST))
    return x / (x @ np.ones((x.shape[1], 1), np.float32))


def _log_chance(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The logarithm of the wanted entry of each row's softmax."""
    x = np.minimum(x, LARGEST, out=x)
    picked = x[np.arange(len(x)), wanted]
    return picked - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], np.float32))


@dataclass
class RecurrentModel:
    """The weights: ``inputs`` by token, ``memory`` from state to gates, ``outputs`` by token and class."""

    borders: np.ndarray
    weights: dict[str, np.ndarray]
    slopes: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def untrained(cls, counts: np.ndarray, classes: int, seed: int = 7) -> RecurrentModel:
        """A model that predicts each token by its count, whatever came before."""
        draw, n = np.random.default_rng(seed), len(counts)
        borders = class_borders(counts, classes)
        noise = lambda *shape: draw.normal(0, 0.08, shape).astype(np.float32)
        mass = np.add.reduceat(counts + 0.5, borders[:-1])
        within = (counts + 0.5) / np.repeat(mass, np.diff(borders))
        return cls(
            borders,
            {
                "inputs": noise(n, 3 * STATE),
                "memory": noise(STATE, 3 * STATE),
                "outputs": np.zeros((n, STATE), np.float32),
                "bias": np.log(within).astype(np.float32),
                "class_outputs": np.zeros((len(borders) - 1, STATE), np.float32),
                "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            },
        )

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next state, and what its derivative needs."""
        given, held = self.weights["inputs"][tokens], state @ self.weights["memory"]
        gates = _sigmoid(given[:, : 2 * STATE] + held[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(given[:, 2 * STATE :] + reset * held[:, 2 * STATE :])
        return fresh + keep * (state - fresh), (tokens, state, keep, reset, fresh, held[:, 2 * STATE :])

    def _by_class(self, wanted: np.ndarray):
        """Each class that occurs among the tokens, with its first and last token and the rows of its tokens."""
        own = np.searchsorted(self.borders, wanted, side="right") - 1
        order = np.argsort(own, kind="stable")
        ends = np.searchsorted(own[order], np.arange(len(self.borders)))
        groups = [(self.borders[i], self.borders[i + 1], order[ends[i] : ends[i + 1]]) for i in np.unique(own)]
        return own, groups

    def log_chances(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The natural log-probability of each wanted token after its state."""
        w = self.weights
        own, groups = self._by_class(wanted)
        chances = _log_chance(states @ w["class_outputs"].T + w["class_bias"], own)
        for at, to, rows in groups:
            if to - at > 1:
                chances[rows] += _log_chance(states[rows] @ w["outputs"][at:to].T + w["bias"][at:to], wanted[rows] - at)
        return chances

    def text_chances(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log-probability of each token of whole texts; text ``i`` starts at ``first[i]``.

        Texts run side by side, the longest first, and keep their states from window to window.
        """
        found = np.zeros(len(tokens), np.float32)
        order = np.argsort(first[:-1] - first[1:], kind="stable")
        starts, sizes = first[:-1][order], np.diff(first)[order]
        before = np.concatenate([[END], tokens[:-1]])
        before[first[:-1][np.diff(first) > 0]] = END
        # How many texts are longer than each number of steps.
        running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        states, at = np.zeros((len(order), STATE), np.float32), 0
        while at < len(running):
            held, places, n = [], [], 0
            while at < len(running) and n < CHUNK:
                where = starts[: running[at]] + at
                states = self.step(before[where], states[: running[at]])[0]
                held.append(states)
                places.append(where)
                n += len(where)
                at += 1
            where = np.concatenate(places)
            found[where] = self.log_chances(np.concatenate(held), tokens[where])
        return found

    def _descend(self, name: str, slope: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        """AdaGrad, for all rows of a weight or the given ones."""
        if name not in self.slopes:
            self.slopes[name] = np.full(self.weights[name].shape, 1e-6, np.float32)
        seen = self.slopes[name]
        seen[rows] += slope**2
        self.weights[name][rows] -= RATE * slope / np.sqrt(seen[rows])

    def _train_outputs(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Improve the predictions, and return the derivative of the loss by the states."""
        w, n = self.weights, len(wanted)
        own, groups = self._by_class(wanted)
        off = _chances(states @ w["class_outputs"].T + w["class_bias"])
        off[np.arange(n), own] -= 1
        push = off @ w["class_outputs"]
        self._descend("class_outputs", off.T @ states / n)
        self._descend("class_bias", off.sum(axis=0) / n)
        for at, to, rows in groups:
            if to - at > 1:
                own_states, span = states[rows], slice(at, to)
                off = _chances(own_states @ w["outputs"][span].T + w["bias"][span])
                off[np.arange(len(rows)), wanted[rows] - at] -= 1
                push[rows] += off @ w["outputs"][span]
                self._descend("outputs", off.T @ own_states / n, span)
                self._descend("bias", off.sum(axis=0) / n, span)
        return push / n

    def train_window(self, tokens: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Learn each next token of ``tokens`` (texts by steps), and return the state at the end."""
        steps, states = [], []
        for i in range(tokens.shape[1] - 1):
            state = np.where((tokens[:, i] == END)[:, None], np.float32(0), state)
            state, known = self.step(tokens[:, i], state)
            steps.append(known)
            states.append(state)
        push = self._train_outputs(np.concatenate(states), tokens[:, 1:].T.ravel()).reshape(len(steps), len(tokens), STATE)
        memory, back = np.zeros_like(self.weights["memory"]), np.float32(0)
        given = []
        for i in range(len(steps) - 1, -1, -1):
            inputs, before, keep, reset, fresh, held = steps[i]
            back = back + push[i]
            at_fresh = back * (1 - keep) * (1 - fresh**2)
            at_keep = back * (before - fresh) * keep * (1 - keep)
            at_reset = at_fresh * held * reset * (1 - reset)
            at_held = np.concatenate([at_keep, at_reset, at_fresh * reset], axis=1)
            given.append((inputs, np.concatenate([at_keep, at_reset, at_fresh], axis=1)))
            memory += before.T @ at_held
            back = (back * keep + at_held @ self.weights["memory"].T) * (inputs != END)[:, None]
        rows, place = np.unique(np.concatenate([i for i, _ in given]), return_inverse=True)
        slope = np.zeros((len(rows), 3 * STATE), np.float32)
        np.add.at(slope, place, np.concatenate([s for _, s in given]))
        self._descend("inputs", slope, rows)
        self._descend("memory", memory)
        return state

    def train(self, rows: np.ndarray, seed: int = 7, passes: int = PASSES, lanes_at_once: int = LANES) -> None:
        """Learn from rows of consecutive tokens, of which each overlaps the next window by one."""
        draw = np.random.default_rng(seed)
        for _ in range(passes):
            order = draw.permutation(len(rows))
            for at in range(0, len(order), lanes_at_once):
                lanes = rows[order[at : at + lanes_at_once]]
                state = np.zeros((len(lanes), STATE), np.float32)
                for i in range(0, rows.shape[1] - 1, STEPS):
                    state = self.train_window(lanes[:, i : i + STEPS + 1], state)
