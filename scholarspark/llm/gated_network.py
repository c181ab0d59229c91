"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word's input joins a word vector and the summed vectors of its character runs, looked up
in two tables. Two recurrent passes, one from either end, read a window of words; attention
weighs their states, and the weighted sum gives one log-odds per window.
"""

from __future__ import annotations

import numpy as np

from scholarspark.llm.words import Words

WORD_ROWS = CHAR_ROWS = 1 << 20
INPUT, STATE = 4, 6  # two columns of either table
RUN = 4  # bytes in a character run


def input_rows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the word table for each word, rows of the character table for each run of
    ``RUN`` bytes inside a word, and where each word's runs begin."""
    folded = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint32)
    n = max(len(folded) - RUN + 1, 0)
    runs = np.zeros(n, np.uint32)
    for k in range(RUN):
        runs = runs * np.uint32(0x01000193) + folded[k : k + n]
    runs = (runs * np.uint32(2654435761)) >> np.uint32(12)
    counts = np.maximum(words.end - words.begin - RUN + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(words.begin - first[:-1], counts) + np.arange(first[-1])
    return (words.hashes >> np.uint64(44)).astype(np.int64), runs[at].astype(np.int64), first


def sum_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the given starts; an empty stretch gives zero."""
    out = np.zeros((len(first) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


def look_up(word_table: np.ndarray, char_table: np.ndarray, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Inputs of all words, from what ``input_rows`` returns."""
    word, runs, first = rows
    return np.hstack([word_table[word], sum_runs(char_table[runs], first)])


class Network:
    """Parameters by name; ``word`` and ``char`` are the input tables."""

    def __init__(self, parameters: dict[str, np.ndarray] | None = None, seed: int = 1):
        if parameters is None:
            draw = np.random.default_rng(seed)
            small = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
            parameters = {}
            for way in "fb":
                parameters |= {f"in_{way}": small(INPUT, 3 * STATE), f"own_{way}": small(STATE, 3 * STATE), f"bias_{way}": small(3 * STATE) * 0}
            parameters |= {"attend": small(2 * STATE), "out": small(2 * STATE), "shift": np.zeros(1, np.float32)}
        self.p = parameters

    def inputs(self, rows: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        return look_up(self.p["word"], self.p["char"], rows)

    def entries(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each input adds to the gates of either direction; a last row of zeros
        stands for places after the end of a text."""
        none = np.zeros((1, 3 * STATE), np.float32)
        return tuple(np.vstack([x @ self.p[f"in_{way}"] + self.p[f"bias_{way}"], none]) for way in "fb")

    def _pass(self, entry: np.ndarray, index: np.ndarray, valid: np.ndarray, way: str, keep: bool):
        """States (time, window, state) of one direction, and what its gradient needs."""
        own = self.p[f"own_{way}"]
        steps = range(index.shape[0]) if way == "f" else range(index.shape[0] - 1, -1, -1)
        state = np.zeros((index.shape[1], STATE), np.float32)
        states, kept = np.empty((*index.shape, STATE), np.float32), {}
        for t in steps:
            a, b = entry[index[t]], state @ own
            gates = 0.5 + 0.5 * np.tanh(0.5 * (a[:, : 2 * STATE] + b[:, : 2 * STATE]))
            move, reset = gates[:, :STATE] * valid[t][:, None], gates[:, STATE:]
            new = np.tanh(a[:, 2 * STATE :] + reset * b[:, 2 * STATE :])
            if keep:
                kept[t] = (state, gates, move, reset, new, b[:, 2 * STATE :])
            state = state + move * (new - state)
            states[t] = state
        return states, kept

    def forward(self, entries: tuple[np.ndarray, np.ndarray], index: np.ndarray, keep: bool = False):
        """Log-odds of each window. ``index`` (time, window) points into ``entries``."""
        valid = (index < len(entries[0]) - 1).astype(np.float32)
        (forth, kept_f), (back, kept_b) = (self._pass(e, index, valid, way, keep) for e, way in zip(entries, "fb"))
        states = np.concatenate([forth, back], axis=2)
        notice = np.where(valid > 0, states @ self.p["attend"], -1e9)
        notice = np.exp(notice - notice.max(axis=0)) * valid
        notice /= notice.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", notice, states)
        odds = pooled @ self.p["out"] + self.p["shift"][0]
        return (odds, (valid, states, notice, pooled, kept_f, kept_b)) if keep else odds

    def gradients(self, x: np.ndarray, index: np.ndarray, slope: np.ndarray, kept) -> dict[str, np.ndarray]:
        """Gradients of all parameters but the two tables, when the loss changes by
        ``slope`` per unit of each window's log-odds."""
        valid, states, notice, pooled, *passes = kept
        g = {"out": pooled.T @ slope, "shift": np.array([slope.sum()])}
        d_pooled = slope[:, None] * self.p["out"]
        d_notice = np.einsum("bs,tbs->tb", d_pooled, states)
        d_score = notice * (d_notice - (notice * d_notice).sum(axis=0))
        g["attend"] = np.einsum("tb,tbs->s", d_score, states)
        d_states = notice[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        padded = np.vstack([x, np.zeros((1, INPUT), np.float32)])
        for way, steps, part in zip("fb", passes, (slice(0, STATE), slice(STATE, None))):
            own, entry = self.p[f"own_{way}"], self.p[f"in_{way}"]
            g |= {f"own_{way}": np.zeros_like(own), f"in_{way}": np.zeros_like(entry), f"bias_{way}": np.zeros(3 * STATE)}
            carried = np.zeros((index.shape[1], STATE))
            for t in reversed(list(steps)):
                state, gates, move, reset, new, b = steps[t]
                d = carried + d_states[t][:, part]
                d_new = d * move * (1 - new**2)
                d_move = d * (new - state) * valid[t][:, None] * gates[:, :STATE] * (1 - gates[:, :STATE])
                d_reset = d_new * b * reset * (1 - reset)
                d_entry = np.hstack([d_move, d_reset, d_new]) * valid[t][:, None]
                d_own = np.hstack([d_move, d_reset, d_new * reset])
                g[f"own_{way}"] += state.T @ d_own
                g[f"in_{way}"] += padded[index[t]].T @ d_entry
                g[f"bias_{way}"] += d_entry.sum(axis=0)
                carried = d * (1 - move) + d_own @ own.T
        return g
